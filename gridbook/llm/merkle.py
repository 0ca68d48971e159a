"""Merkle manifest of a dataset: one root digest for all rows, and a proof for each row.

Every source has a tree over its rows, and a top tree joins the sources' roots.  A run of
up to three nodes makes their parent.  Rows are proved in chunks: a chunk works out the
smallest set of nodes that all its proofs need and that its own rows do not give, fetches
these in one join, derives the shared nodes once, and expands the proofs of its rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridbook.functions.ids import ranked
from gridbook.session import stored

ARITY = 3
TOP = -1  # number of the tree over all sources
NODES = "tree bigint, size bigint, level int, place bigint, digest string, is_root boolean"


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of a row: ``-`` for each NULL, else the UTF-8 length of the value, a colon and the value."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def joined_digest(parts: Iterable[str]) -> str:
    """SHA-256 over the digests of a run, as text."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels_above(digests: list[str], at_most: int | None = None) -> list[list[str]]:
    """The given nodes and the levels above them: up to the single root, or exactly ``at_most`` of them."""
    levels = [digests]
    while len(levels[-1]) > 1 if at_most is None else len(levels) <= at_most:
        levels.append([joined_digest(levels[-1][i:i + ARITY]) for i in range(0, len(levels[-1]), ARITY)])
    return levels


def missing_nodes(places: Iterable[int], size: int) -> Iterator[tuple[int, int]]:
    """(level, place) of the fewest nodes that prove the leaves at ``places`` of a tree with ``size`` leaves."""
    known, level = set(places), 0
    while size > 1:
        parents = {p // ARITY for p in known}
        for parent in sorted(parents):
            yield from ((level, c) for c in range(parent * ARITY, min((parent + 1) * ARITY, size)) if c not in known)
        known, size, level = parents, -(-size // ARITY), level + 1


class Paths:
    """The ways from known leaves of one tree to its root, with nodes that leaves share derived once."""

    def __init__(self, leaves: dict[int, str], fetched: dict[tuple[int, int], str], size: int):
        self.levels, known = [], leaves
        while size > 1:
            level = len(self.levels)
            runs = {p: [known[c] if c in known else fetched[level, c] for c in range(p * ARITY, min((p + 1) * ARITY, size))]
                    for p in {c // ARITY for c in known}}
            self.levels.append(runs)
            known, size = {p: joined_digest(run) for p, run in runs.items()}, -(-size // ARITY)
        self.root = next(iter(known.values()))
        self.above: tuple | None = None  # steps from this root on, where it is a leaf of another tree
        self._steps: dict[tuple[int, int], tuple] = {}

    def steps(self, place: int, level: int = 0) -> tuple | None:
        """(siblings before, siblings after, steps of the parent), linked up to the last root."""
        if level == len(self.levels):
            return self.above
        if (level, place) not in self._steps:
            run, at = self.levels[level][place // ARITY], place % ARITY
            self._steps[level, place] = ("".join(run[:at]), "".join(run[at + 1:]), self.steps(place // ARITY, level + 1))
        return self._steps[level, place]


def folded(digest: str, steps: tuple | None) -> tuple[str, str]:
    """The root that follows from a leaf and its proof, and all siblings of the proof in one text."""
    siblings = []
    while steps:
        before, after, steps = steps
        siblings += (before, after)
        digest = joined_digest((before, digest, after))
    return digest, "".join(siblings)


def _grown(nodes: DataFrame, level: int, levels: int) -> DataFrame:
    """The given nodes of one level with up to ``levels`` levels above them; ``is_root`` marks the last node of a tree."""
    width = ARITY ** levels

    def grow(table: pa.Table) -> pa.Table:
        rows = table.sort_by("place").to_pylist()
        tree, size, first = rows[0]["tree"], rows[0]["size"], rows[0]["place"]
        whole = -(-size // ARITY ** level) <= width
        found = levels_above([r["digest"] for r in rows], None if whole else levels)
        out = [(tree, size, level + up, first // ARITY ** up + i, d, whole and up == len(found) - 1)
               for up, digests in enumerate(found) for i, d in enumerate(digests)]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), _types(), strict=True)], names=_names())

    return nodes.groupBy("tree", F.floor(F.col("place") / width).alias("block")).applyInArrow(grow, NODES)


def _names() -> list[str]:
    return ["tree", "size", "level", "place", "digest", "is_root"]


def _types() -> list[pa.DataType]:
    return [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.string(), pa.bool_()]


def _whole_trees(nodes: DataFrame, level: int, biggest: int, levels: int) -> list[DataFrame]:
    """Stored nodes of all levels from ``level`` up; the largest tree has ``biggest`` nodes there."""
    tables = []
    while True:
        tables.append(stored(_grown(nodes, level, levels), "merkle-nodes"))
        if biggest <= ARITY ** levels:
            return tables
        level, biggest = level + levels, -(-biggest // ARITY ** levels)
        nodes = tables[-1].where((F.col("level") == level) & ~F.col("is_root"))


def prove(leaves: DataFrame, levels: int = 6, source_levels: int = 4) -> DataFrame:
    """Prove every row of ``leaves`` (doc_id, source, leaf, presented) against the root over all of them.

    ``leaf`` is the digest of the row when the manifest was made, ``presented`` that of the copy
    to be checked (NULL: the same).  Rows of a source are ordered by doc_id (NULL first), sources by
    their UTF-8 bytes (NULL first, as a source of its own).  Returns doc_id, leaf, subroot (of the
    source), root, proof_sha256 (of all siblings on the way up), folded_root (from the copy and the
    siblings) and verified.  Equal rows are leaves each; an empty table gives no rows.  Other columns are ignored.

    A chunk holds ``3 ** levels`` leaves of a larger source, or ``3 ** source_levels`` smaller sources.
    """
    width, group = ARITY ** levels, ARITY ** source_levels
    placed = ranked(leaves.select("doc_id", "source", "leaf", "presented"), ["source", "doc_id", "leaf"])
    sources = ranked(placed.groupBy("source").agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("size")), ["source"], "tree")
    n_sources, biggest = sources.agg(F.count(F.lit(1)), F.coalesce(F.max("size"), F.lit(0))).first()
    s = sources.select(F.col("source").alias("named"), "first", "size", "tree")
    large = F.col("size") > width
    chunked = (placed.join(s, F.col("source").eqNullSafe(F.col("named"))).withColumn("place", F.col("rank") - F.col("first"))
               .select("doc_id", "leaf", "presented", "tree", "size", "place", F.when(large, F.col("tree")).otherwise(F.lit(TOP)).alias("chunk_tree"),
                       F.floor(F.when(large, F.col("place") / width).otherwise(F.col("tree") / group)).alias("chunk")))
    chunk = ["chunk_tree", "chunk"]

    def survey(table: pa.Table) -> pa.Table:
        """The chunk's highest nodes, and (without digest) the nodes that its proofs need from elsewhere."""
        out, trees = [], _by_tree(table)
        key = (table["chunk_tree"][0].as_py(), table["chunk"][0].as_py())
        for tree, (size, places) in trees.items():
            digests = [leaf for _, leaf in sorted(places.items())]
            if size > width:
                out.append((tree, size, levels, key[1], levels_above(digests, levels)[-1][0], False, *key))
            else:
                out.append((TOP, n_sources, 0, tree, levels_above(digests)[-1][0], True, *key))
            out += [(tree, size, level, place, None, False, *key) for level, place in missing_nodes(places, size)]
        out += [(TOP, n_sources, level, place, None, False, *key) for level, place in missing_nodes(trees, n_sources)]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), [*_types(), pa.int64(), pa.int64()], strict=True)],
                                    names=[*_names(), *chunk])

    surveyed = stored(chunked.groupBy(*chunk).applyInArrow(survey, f"{NODES}, chunk_tree bigint, chunk bigint"), "merkle-survey")
    given = surveyed.where(F.col("digest").isNotNull()).select(*_names())
    inner = _whole_trees(given.where(F.col("tree") != TOP), levels, -(-biggest // width), levels)
    roots = [t.where("is_root").select(F.lit(TOP).cast("bigint").alias("tree"), F.lit(n_sources).cast("bigint").alias("size"), F.lit(0).alias("level"),
                                       F.col("tree").alias("place"), "digest", "is_root") for t in inner]
    top = _whole_trees(reduce(DataFrame.unionByName, roots, given.where(F.col("tree") == TOP)), 0, n_sources, levels)
    # A table repeats the nodes that it grows from; fetching one twice does no harm.
    nodes = reduce(DataFrame.unionByName, inner + top).select("tree", "level", "place", "digest")
    fetched = surveyed.where(F.col("digest").isNull()).select(*chunk, "tree", "level", "place").join(nodes, ["tree", "level", "place"])

    def expand(rows: pa.Table, others: pa.Table) -> pa.Table:
        known: dict[int, dict[tuple[int, int], str]] = {}
        for r in others.to_pylist():
            known.setdefault(r["tree"], {})[r["level"], r["place"]] = r["digest"]
        trees = _by_tree(rows)
        paths = {tree: Paths(places, known.get(tree, {}), size) for tree, (size, places) in trees.items()}
        whole = Paths({tree: p.root for tree, p in paths.items()}, known.get(TOP, {}), n_sources)
        for tree, path in paths.items():
            path.above = whole.steps(tree)
        out = []
        for tree, place, leaf, presented in zip(*[rows[c].to_pylist() for c in ("tree", "place", "leaf", "presented")], strict=True):
            root, siblings = folded(leaf if presented is None else presented, paths[tree].steps(place))
            out.append((leaf, paths[tree].root, whole.root, joined_digest([siblings]), root, root == whole.root))
        columns = [pa.array(c) for c in zip(*out, strict=True)] if out else [pa.array([], pa.string())] * 5 + [pa.array([], pa.bool_())]
        return pa.Table.from_arrays([rows["doc_id"].combine_chunks(), *columns],
                                    names=["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    return chunked.groupBy(*chunk).cogroup(fetched.groupBy(*chunk)).applyInArrow(
        expand, f"doc_id {leaves.schema['doc_id'].dataType.simpleString()}, leaf string, subroot string, root string, "
                "proof_sha256 string, folded_root string, verified boolean")


def _by_tree(table: pa.Table) -> dict[int, tuple[int, dict[int, str]]]:
    """The size of each tree, and the digests of its leaves in ``table`` by place."""
    trees: dict[int, tuple[int, dict[int, str]]] = {}
    for tree, size, place, leaf in zip(*[table[c].to_pylist() for c in ("tree", "size", "place", "leaf")], strict=True):
        trees.setdefault(tree, (size, {}))[1][place] = leaf
    return trees
