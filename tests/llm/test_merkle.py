"""Merkle proofs against a plain tree built over the same rows."""

import hashlib

import pytest

from gridbook.llm.merkle import leaf_digest, missing_nodes, prove


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(groups):
    """{(group, place): (subroot, root, proof)} by climbing from every leaf; ``groups`` are lists of leaves in order."""

    def tree(leaves):
        siblings, level, at = [[] for _ in leaves], leaves, list(range(len(leaves)))
        while len(level) > 1:
            for leaf, i in enumerate(at):
                siblings[leaf] += [level[j] for j in range(i // 3 * 3, min(i // 3 * 3 + 3, len(level))) if j != i]
            level = [sha("".join(level[i:i + 3])) for i in range(0, len(level), 3)]
            at = [i // 3 for i in at]
        return level[0], siblings

    trees = [tree(g) for g in groups]
    root, above = tree([t[0] for t in trees])
    return {(g, i): (t[0], root, sha("".join(s + above[g]))) for g, t in enumerate(trees) for i, s in enumerate(t[1])}


@pytest.mark.parametrize(("levels", "source_levels"), [(1, 1), (2, 0), (6, 4)])
def test_proofs_match_a_plain_tree(spark, levels, source_levels):
    sizes = {None: 5, "": 1, "B": 1, "a": 40, "ä": 28, "z": 9, **{f"s{i:02}": i % 4 + 1 for i in range(14)}}
    names = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    rows = [(i * 10 ** 12, s, sha(f"{s}/{i}"), sha("changed") if i % 2 else None) for s in names for i in range(sizes[s])]
    expected = plain_tree([[r[2] for r in rows if r[1] == s] for s in names])
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, leaf string, presented string, tree int")
    found = {r.leaf: r for r in prove(df.repartition(5), levels, source_levels).collect()}
    assert len(found) == len(rows)
    for g, s in enumerate(names):
        for place, (doc_id, _, leaf, presented) in enumerate(r for r in rows if r[1] == s):
            r = found[leaf]
            assert (r.doc_id, r.subroot, r.root, r.proof_sha256) == (doc_id, *expected[g, place])
            assert r.verified == (presented is None) == (r.folded_root == r.root)


def test_missing_nodes_are_the_fewest():
    assert list(missing_nodes(range(9), 27)) == [(2, 1), (2, 2)]
    assert list(missing_nodes([4], 10)) == [(0, 3), (0, 5), (1, 0), (1, 2), (2, 1)]
    assert list(missing_nodes([9], 10)) == [(2, 0)]
    assert list(missing_nodes([0], 1)) == []


def test_odd_rows(spark):
    schema = "doc_id long, source string, leaf string, presented string"
    assert prove(spark.createDataFrame([], schema)).count() == 0
    row, = prove(spark.createDataFrame([(None, None, "ab", None)], schema)).collect()
    assert (row.doc_id, row.subroot, row.root, row.folded_root, row.proof_sha256, row.verified) == (None, "ab", "ab", "ab", sha(""), True)
    twice = prove(spark.createDataFrame([(2 ** 60 + 1, "a", "ab", "ab"), (2 ** 60 + 1, "a", "ab", "cd")], schema)).collect()
    assert {(r.doc_id, r.verified) for r in twice} == {(2 ** 60 + 1, True), (2 ** 60 + 1, False)}


def test_row_digest(spark):
    df = spark.createDataFrame([(7, "é", None), (None, "", "a:b")], "a long, b string, c string")
    digests = [r[0] for r in df.select(leaf_digest(df.a, df.b, df.c)).collect()]
    assert digests == [sha("1:72:é-"), sha("-0:3:a:b")]
