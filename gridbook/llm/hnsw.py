"""Nearest neighbours by a navigable small-world graph per shard.

Every shard of vectors gets a hierarchy of graphs: all vectors at the bottom, about one in
sixteen of a level in the next one.  A vector is linked to near ones that are not nearer to
each other than to it, which keeps links in all directions.  The graphs are stored as flat neighbour arrays, one
row a shard.  A block of queries walks down a shard's levels together, and the
results of all shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridbook.llm.tables import read
from gridbook.llm.vectors import good_vectors, matrix
from gridbook.session import stored

SHARD_ROWS = 4096
QUERY_BLOCK = 512
LINKS = 16  # chosen for each vector; with the links back it keeps at most twice as many
CANDIDATES = 64
BREADTH = 160  # vectors that a search keeps in view
_NONE = np.int32(-1)


def link_level(x: np.ndarray) -> np.ndarray:
    """Neighbour array (n, 2 * LINKS) of one level, padded with -1."""
    n = len(x)
    if n == 1:
        return np.full((1, 2 * LINKS), _NONE)
    norms = np.square(x).sum(axis=1)
    k = min(CANDIDATES, n - 1)
    out = []
    for at in range(0, n, 256):
        rows = np.arange(at, min(n, at + 256))
        away = norms[rows, None] + norms[None] - 2 * (x[rows] @ x.T)
        away[np.arange(len(rows)), rows] = np.inf
        near = np.argpartition(away, k - 1, axis=1)[:, :k]
        near = np.take_along_axis(near, np.argsort(np.take_along_axis(away, near, 1), axis=1), 1)
        away = np.take_along_axis(away, near, 1)
        y = x[near]
        between = norms[near][:, :, None] + norms[near][:, None] - 2 * (y @ y.transpose(0, 2, 1))
        chosen = np.zeros(near.shape, dtype=bool)
        for c in range(k):
            hidden = (chosen & (between[:, c] < away[:, c, None])).any(axis=1)
            chosen[:, c] = ~hidden & (chosen.sum(axis=1) < LINKS)
        # Room that is left goes to the nearest of the others.
        order = np.argsort(~chosen, axis=1, kind="stable")[:, :LINKS]
        out.append(np.stack([np.repeat(rows, order.shape[1]), np.take_along_axis(near, order, 1).ravel()], axis=1))
    links = np.concatenate(out)
    links = np.unique(np.concatenate([links, links[:, ::-1]]), axis=0)
    length = np.square(x[links[:, 0]] - x[links[:, 1]]).sum(axis=1)
    links = links[np.lexsort((length, links[:, 0]))]
    place = np.arange(len(links)) - np.searchsorted(links[:, 0], links[:, 0])
    table = np.full((n, 2 * LINKS), _NONE)
    fits = place < 2 * LINKS
    table[links[fits, 0], place[fits]] = links[fits, 1]
    return table


def build_levels(ids: np.ndarray, x: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(members, neighbours) of each level from the bottom up; members are rows of ``x``, and neighbours places among them."""
    draw = np.asarray([xxhash.xxh3_64_intdigest(i.tobytes()) for i in ids], dtype=np.uint64) / float(1 << 64)
    height = np.floor(-np.log(np.maximum(draw, 1e-18)) / np.log(LINKS)).astype(int)
    levels, members = [], np.arange(len(ids))
    while len(members):
        levels.append((members.astype(np.int32), link_level(x[members])))
        members = np.flatnonzero(height >= len(levels))
    return levels


def walk(queries: np.ndarray, x: np.ndarray, links: np.ndarray, entry: np.ndarray, breadth: int) -> np.ndarray:
    """For each query the ``breadth`` nearest rows of ``x`` that a best-first walk from ``entry`` finds, nearest first (-1: none)."""
    n = len(queries)
    each = np.arange(n)
    found = np.full((n, breadth), -1, dtype=np.int64)
    away = np.full((n, breadth), np.inf)
    open_ = np.zeros((n, breadth), dtype=bool)
    seen = np.zeros((n, len(x) + 1), dtype=bool)
    seen[:, -1] = True  # stands for missing links
    found[:, 0], open_[:, 0], seen[each, entry] = entry, True, True
    away[:, 0] = np.square(queries - x[entry]).sum(axis=1)
    live = each
    while len(live):
        best = open_[live].argmax(axis=1)  # rows are sorted, so the first open one is the nearest
        open_[live, best] = False
        new = links[found[live, best]]
        fresh = ~seen[live[:, None], new]
        seen[live[:, None], new] = True
        distance = np.where(fresh, np.square(queries[live, None] - x[new]).sum(axis=2), np.inf)
        all_away = np.concatenate([away[live], distance], axis=1)
        order = np.argsort(all_away, axis=1, kind="stable")[:, :breadth]
        away[live] = np.take_along_axis(all_away, order, 1)
        found[live] = np.take_along_axis(np.concatenate([found[live], new], axis=1), order, 1)
        open_[live] = np.take_along_axis(np.concatenate([open_[live], fresh], axis=1), order, 1)
        live = live[open_[live].any(axis=1)]
    return np.where(np.isfinite(away), found, -1)


def search_levels(queries: np.ndarray, x: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]], breadth: int) -> np.ndarray:
    """Walk down from the top level, starting each level at the nearest vector of the one above."""
    entry = np.zeros(len(queries), dtype=np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        members, links = levels[depth]
        found = walk(queries, x[members], links, entry, breadth if depth == 0 else 4)
        if depth:
            entry = np.searchsorted(levels[depth - 1][0], members[found[:, 0]])
    return found


def build_index(vectors: DataFrame, n_shards: int) -> DataFrame:
    """One row per shard of ``vectors`` (vec_id, vector): ids, vectors and the flat arrays of all levels."""

    def build(table: pa.Table) -> pa.Table:
        ids, x = table.column("vec_id").to_numpy(), matrix(table.column("vector").combine_chunks())
        order = np.argsort(ids)
        ids, x = ids[order], x[order]
        levels = build_levels(ids, x)
        return pa.table({"shard": table.column("shard")[:1], "ids": pa.array([ids.tobytes()]), "vectors": pa.array([x.tobytes()]),
                         "members": pa.array([[m.tobytes() for m, _ in levels]]), "neighbours": pa.array([[t.tobytes() for _, t in levels]])})

    sharded = vectors.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)).cast("int").alias("shard"))
    return sharded.groupBy("shard").applyInArrow(build, "shard int, ids binary, vectors binary, members array<binary>, neighbours array<binary>")


def search_index(index: DataFrame, queries: DataFrame, n_shards: int, n_queries: int, k: int) -> DataFrame:
    """(query_id, found_id, score): for each query (vec_id, vector) its ``k`` nearest of each shard by Euclidean distance."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, wanted = np.frombuffer(row["ids"], np.int64), np.asarray([q["vector"] for q in row["queries"]])
                x = np.frombuffer(row["vectors"], np.float64).reshape(len(ids), -1)
                levels = [(np.frombuffer(m, np.int32), np.frombuffer(t, np.int32).reshape(-1, 2 * LINKS))
                          for m, t in zip(row["members"], row["neighbours"], strict=True)]
                found = search_levels(wanted, x, levels, max(BREADTH, k))
                score = np.where(found >= 0, np.sqrt(np.square(wanted[:, None] - x[found]).sum(axis=2)), np.inf)
                nearest = np.lexsort((ids[found], score), axis=1)[:, :k]
                found, score = np.take_along_axis(found, nearest, 1), np.take_along_axis(score, nearest, 1)
                real = np.isfinite(score)
                asked = np.repeat([q["vec_id"] for q in row["queries"]], real.sum(axis=1))
                yield pa.RecordBatch.from_arrays([pa.array(asked, pa.int64()), pa.array(ids[found[real]]), pa.array(score[real])], ["query_id", "found_id", "score"])

    block = F.pmod(F.xxhash64(F.lit("block"), "vec_id"), F.lit(-(-n_queries // QUERY_BLOCK) or 1))
    asked = (queries.select(F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))).alias("shard"), block.alias("block"), F.struct("vec_id", "vector").alias("q"))
             .groupBy("shard", "block").agg(F.collect_list("q").alias("queries")))
    return index.join(asked, "shard").select("ids", "vectors", "members", "neighbours", "queries").mapInArrow(search, "query_id bigint, found_id bigint, score double")


def nearest_neighbours(embeddings: DataFrame, is_query, k: int = 10) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` nearest rows found for each row where ``is_query`` holds.

    ``embeddings`` has vec_id and embedding.  Ties go to the smaller vec_id.  Vectors that are NULL or zero or hold
    NULL or non-finite components take no part.  Equal vectors are one point of the graph; the
    ``k`` + 1 smallest ids of each point are all that a result can hold.
    """
    good = stored(good_vectors(embeddings), "vectors")
    by_key = Window.partitionBy("key").orderBy("vec_id")
    first = stored(good.withColumn("place", F.row_number().over(by_key)).where(F.col("place") <= k + 1), "points")
    points = first.where("place = 1")
    n_points, queries = points.count(), good.where(is_query)
    n_shards = -(-n_points // SHARD_ROWS) or 1
    index = stored(build_index(points, n_shards), "index")
    found = search_index(index, queries.select("vec_id", "vector"), n_shards, queries.count(), k + 1)
    copies = first.select("key", "vec_id").join(points.select("key", F.col("vec_id").alias("found_id")), "key").drop("key")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.join(copies, "found_id").where(F.col("vec_id") != F.col("query_id")).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def search_embeddings(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The ten nearest of all embeddings for each one whose id is divisible by 100."""
    return nearest_neighbours(read(spark, snapshot_dir, "embeddings"), F.col("vec_id") % 100 == 0)
