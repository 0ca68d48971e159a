"""Near-duplicate documents against all pairs of shingle sets."""

import random

import numpy as np
import pytest

from gridbook.llm import minhash
from gridbook.llm.minhash import group_documents, near_duplicates, without_near_duplicates
from tests.llm.conftest import texts_of


def shingles(text, n):
    words = "".join(c.lower() if c.isascii() else c for c in text)
    for blank in "\t\n\v\f\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i: i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_force(texts, n, percent=80):
    sets = {i: shingles(t, n) for i, t in texts}
    component = {i: i for i in sets}

    def top(i):
        while component[i] != i:
            i = component[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            small, large = sorted((len(sets[a]), len(sets[b])))
            if small and 100 * small >= percent * large and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                component[y] = x
    return {i: (len(s), top(i)) for i, s in sets.items()}


def test_documents(spark, small):
    rows = group_documents(spark, small).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force(texts_of(spark, small), 2)
    assert any(not r.kept for r in rows)


def test_edited_copies(spark):
    """Made-up documents: groups of copies with some words changed."""
    rng = random.Random(4)
    texts = []
    for group in range(40):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([3, 8, 30, 200]))]
        for _ in range(rng.choice([1, 2, 3, 12])):
            changed = [f"w{rng.randrange(3000)}" if rng.random() < 0.02 else w for w in words]
            texts.append((len(texts), " ".join(changed)))
    df = spark.createDataFrame(texts, "doc_id long, text string")
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(df).collect()} == brute_force(texts, 5)


def test_documents_that_meet_only_through_a_third(spark):
    """Made-up documents: a text with the largest id, and before it the text without its first and without its last fifth.

    Both are 80 per cent similar to the text and 60 to each other, so some of them share no bucket.
    """
    rng = random.Random(5)
    texts = []
    for group in range(150):
        words = [f"w{rng.randrange(10 ** 9)}" for _ in range(104)]
        texts += [(3 * group + k, " ".join(part)) for k, part in enumerate([words[20:], words[:-20], words])]
    df = spark.createDataFrame(texts, "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(df).collect()} == {i: i - i % 3 for i, _ in texts}


@pytest.mark.parametrize("near_copies", [1, 60])
def test_alike_documents_among_many_that_share_a_passage(spark, near_copies):
    """Made-up documents: passages of 100 words, each in 300 documents that are unlike but for the two or more with few words of their own."""
    rng = random.Random(6)
    word = lambda: f"w{rng.randrange(10 ** 9)}"
    texts, expected = [], {}
    for _ in range(4):
        passage = " ".join(word() for _ in range(100))
        places = sorted(rng.sample(range(300), near_copies + 1))
        first = len(texts) + places[0]
        for at in range(300):
            expected[len(texts)] = first if at in places else len(texts)
            texts.append((len(texts), " ".join([passage, *[word() for _ in range(9 if at in places else 20)]])))
    df = spark.createDataFrame(texts, "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(df, words=2).collect()} == expected


def test_odd_rows(spark):
    long = "one two three four five six seven " * 4000
    rows = [(5, "A b\tc d e f", "x"), (3, "a b c d e F", "y"), (3, "a b c d e F", "y"), (7, None, "z"), (8, " \n", "z"), (9, "", "z"), (None, "a b c d e f", "n"), (11, long, "p"), (12, long + "x", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, component string")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in near_duplicates(df).collect())
    assert got == [(0, 2, None), (3, 2, 3), (3, 2, 3), (5, 2, 3), (7, 0, 7), (8, 0, 8), (9, 0, 9), (11, 7, 11), (12, 8, 11)]
    kept = without_near_duplicates(df)
    assert kept.columns == df.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 3, 7, 8, 9, 11]
    assert near_duplicates(df.limit(0)).count() == 0


def test_parity_sketches_never_differ_in_more_bits_than_the_sets_in_shingles():
    rng = np.random.default_rng(3)
    for size in (1, 20, 400, 3000):
        a = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        b = np.unique(np.r_[a[size // 5:], rng.integers(0, 1 << 63, size // 4, dtype=np.uint64)])
        bits = np.bitwise_count((minhash.parity_sketch(a) ^ minhash.parity_sketch(b)).view(np.uint64)).sum()
        assert bits <= len(np.setxor1d(a, b))
