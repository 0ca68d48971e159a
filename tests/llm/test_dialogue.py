"""Conversation repair: the agenda against all edit sequences, and whole conversations. All turns are made up for the tests."""

import hashlib
import itertools
import random
import re

from gridbook.llm.dialogue import cheapest_edits, conversation_digests, plan_repairs, repaired_turns


def every_repair(signs):
    """(cost, edits) of every sequence of edits with at most two insertions in one place that gives a legal conversation."""
    found = []
    for edits in itertools.product(*[["D"] if s == "-" else ["K", "R", "D"] for s in signs]):
        for inserts in itertools.product(range(3), repeat=len(signs) + 1):
            audit = "".join("I" * n + e for n, e in zip(inserts, [*edits, ""], strict=True))
            free = "".join("." * n + {"K": s.lower(), "R": ".", "D": "", "": ""}[e] for n, e, s in zip(inserts, [*edits, ""], [*signs, ""], strict=True))
            # A dot may be either role, so it fits wherever u or a is due.
            if re.fullmatch(r"(s?([u.][a.])+)?", free):
                cost = sum({"K": 0, "R": 2, "D": 3}[e] + (e != "D" and s.isupper()) for e, s in zip(edits, signs, strict=True)) + 2 * sum(inserts)
                found.append((cost, audit))
    return min(found)


def test_cheapest_of_all_edit_sequences():
    some = random.Random(5)
    cases = ["", "a", "s", "-", "ss", "uu"] + ["".join(some.choice("suaxSUA-") for _ in range(some.randint(1, 4))) for _ in range(60)]
    for signs in cases:
        best = every_repair(signs)
        assert all(cheapest_edits(signs, piece) == best for piece in (1, 2, 512)), signs


def test_long_conversations_do_not_depend_on_the_piece():
    some = random.Random(6)
    for _ in range(5):
        signs = "".join(some.choice("uauauasUA-x") for _ in range(700))
        assert cheapest_edits(signs, 64) == cheapest_edits(signs, 1000)


SCHEMA = "conv_id long, turn long, role string, text string, mark int"


def test_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind.", 0), (1, 1, "user", "Hi there!", 0), (1, 3, "assistant", "Hello", 0), (1, 4, "assistant", " \n", 0),
            (2, 5, "assistant", "Yes.", 0), (3, 1, "user", "Same.", 0), (3, 1, "user", "Same.", 0), (3, 2, "user", "Same.", 0), (3, 3, "assistant", "So.", 0),
            (None, None, None, None, 0), (4, None, "tool", "x.", 0)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    plans = plan_repairs(df)
    found = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert found[1] == (1, 1, 0, 1, 1, 4, "KKKD")
    assert found[2] == (0, 0, 0, 0, 0, 2, "IK")
    assert found[3] == (0, 0, 2, 0, 2, 6, "KDDK")
    assert found[None] == (0, 1, 0, 0, 0, 3, "D")
    assert found[4] == (0, 0, 0, 0, 0, 3, "D")
    turns = repaired_turns(df, plans)
    texts = {}
    for r in sorted(turns.collect(), key=lambda r: (r.conv_id, r.place)):
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert texts == {1: ["system:Be kind.", "user:Hi there!", "assistant:Hello"], 2: ["user:", "assistant:Yes."], 3: ["user:Same.", "assistant:So."]}
    digests = {r.conv_id: r.repaired_sha256 for r in conversation_digests(turns).collect()}
    assert digests == {c: hashlib.sha256("\n".join(t).encode()).hexdigest() for c, t in texts.items()}


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    plans = plan_repairs(df)
    assert plans.count() == 0 and repaired_turns(df, plans).count() == 0
