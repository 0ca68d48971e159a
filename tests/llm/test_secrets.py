"""The automaton misses no text that the patterns match, and the spans equal those of a plain search."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from gridbook.llm.secrets import RULES, accepted_blocks, compile_screens, find_secrets, scan_documents, screened, spans_in
from tests.llm.conftest import texts_of


def test_automaton_accepts_where_a_screen_matches():
    screens = ["ab+c", "(?i:k[ey]{2,3}):? *x", "q?zz"]
    automaton = compile_screens(screens)
    rng = random.Random(3)
    for _ in range(300):
        text = "".join(rng.choice("abckeyKEY: xzq\n") for _ in range(rng.randint(0, 30)))
        found = len(accepted_blocks(automaton, np.frombuffer(text.encode(), np.uint8))) > 0 if text else False
        assert found == any(re.search(s, text) for s in screens), text
    with pytest.raises(ValueError):
        compile_screens(["é"])


def test_matches_across_blocks_are_found():
    # Made-up credentials at every distance from a block's end, some longer than a block.
    automaton = compile_screens([r.screen for r in RULES])
    texts = [("x" * n + 'Api_Key = "' + "ab" * 9 + '"' + "y" * 50) for n in range(2030, 2060)] + ["g" * 2000 + "token" + " " * 5000 + "=abcdef"]
    texts += [None, "", "plain"] * 5
    flags = screened(automaton, pa.array(texts, pa.string()))
    assert flags.tolist()[:31] == [True] * 31
    assert screened(automaton, pa.array(texts, pa.string()).slice(31)).tolist()[-9:] == [False] * 9


def test_spans_of_a_made_up_text():
    text = 'é password: "hunter22" TOKEN=abc secret=0123456789abcdef0123456789 AKIA' + "A1" * 9 + " -----BEGIN RSA PRIVATE KEY-----"
    assert spans_in(text, RULES) == [("assign", 2, 21), ("assign", 33, 66), ("hex", 40, 66), ("access", 67, 89), ("private_key", 90, 121)]


def test_documents(spark, small):
    rows = {r.doc_id: r for r in scan_documents(spark, small).collect()}
    texts = texts_of(spark, small)
    assert len(rows) == len(texts)
    for doc_id, text in texts:
        spans = [s for s in spans_in(text, RULES) if s[0] != "private_key"]
        r = rows[doc_id]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s[0] == k for s in spans) for k in ("assign", "access", "hex"))
        assert r.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()


def test_odd_rows(spark):
    # Invented values.
    df = spark.createDataFrame([(1, None, "a"), (1, "", "b"), (None, "passwd=abcdef1", "c"), (2, "z" * 300_000 + " token: abcdef", "d")],
                               "doc_id long, text string, secrets string")
    got = sorted((r.doc_id or 0, [tuple(s) for s in r.secrets]) for r in find_secrets(df).collect())
    assert got == [(0, [("assign", 0, 14)]), (1, []), (1, []), (2, [("assign", 300_001, 300_014)])]
    assert find_secrets(df.limit(0)).count() == 0
