"""Nearest neighbours against a search of all vectors."""

import numpy as np
from pyspark.sql import functions as F

from gridbook.llm import hnsw
from gridbook.llm.hnsw import nearest_neighbours, search_embeddings


def exact(vectors, query, k=10):
    ids = np.asarray([i for i in vectors if i != query])
    away = np.sqrt(np.square(np.asarray([vectors[i] for i in ids], dtype=np.float64) - np.asarray(vectors[query], dtype=np.float64)).sum(axis=1))
    order = np.lexsort((ids, away))[:k]
    return [(int(ids[i]), float(away[i])) for i in order]


def recall(rows, vectors, queries, k=10):
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r)
    assert set(found) == set(queries)
    hits = 0
    for q in queries:
        mine, best = found[q], exact(vectors, q, k)
        assert [r.rank for r in mine] == list(range(1, len(best) + 1))
        assert [(r.score, r.vec_id) for r in mine] == sorted((r.score, r.vec_id) for r in mine)
        for r in mine:
            gap = np.asarray(vectors[r.vec_id], np.float64) - np.asarray(vectors[q], np.float64)
            assert abs(r.score - np.sqrt(np.square(gap).sum())) < 1e-9
        hits += len({r.vec_id for r in mine} & {i for i, _ in best})
    return hits / sum(len(exact(vectors, q, k)) for q in queries)


def test_random_vectors_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr(hnsw, "SHARD_ROWS", 700)
    rng = np.random.default_rng(3)
    vectors = {i: rng.standard_normal(32).astype(np.float32).tolist() for i in range(3000)}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>")
    assert recall(nearest_neighbours(df, F.col("vec_id") % 50 == 0).collect(), vectors, range(0, 3000, 50)) > 0.97


def test_copies_ties_and_unusable_rows(spark):
    vectors = {i: [1.0, 2.0] for i in range(0, 40)} | {100 + i: [float(i), 0.0] for i in range(1, 9)}
    bad = [(-1, None), (-2, [0.0, 0.0]), (-3, [float("nan"), 1.0]), (-4, [None, 1.0])]
    df = spark.createDataFrame([(i, v, 1) for i, v in [*vectors.items(), *bad]], "vec_id long, embedding array<float>, rank int")
    rows = nearest_neighbours(df, F.col("vec_id").isin(0, 5, 104, -1)).collect()
    assert recall(rows, vectors, [0, 5, 104]) == 1
    assert [r.vec_id for r in sorted(rows, key=lambda r: r.rank) if r.query_id == 5] == [0, 1, 2, 3, 4, 6, 7, 8, 9, 10]
    few = nearest_neighbours(df.where("vec_id in (101, 102, 103)"), F.lit(True)).collect()
    assert len(few) == 6
    assert nearest_neighbours(df.limit(0), F.lit(True)).count() == 0


def test_embeddings(spark, small):
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{small}/embeddings.parquet").collect()}
    assert recall(search_embeddings(spark, small).collect(), vectors, [i for i in vectors if i % 100 == 0]) > 0.97
