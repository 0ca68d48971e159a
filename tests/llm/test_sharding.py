"""Rendezvous shards: stable, weighted, gapless slots."""

import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from gridbook.llm.sharding import shard_documents, shard_of, shard_records


def test_growing_takes_records_only_into_the_new_shard(spark):
    df = spark.range(20_000).select("id", shard_of(F.col("id"), [1.0] * 9).alias("a"), shard_of(F.col("id"), [1.0] * 10).alias("b"))
    rows = df.collect()
    moved = [r for r in rows if r.a != r.b]
    assert all(r.b == 9 for r in moved) and 1700 < len(moved) < 2300
    assert all(1900 < n < 2550 for n in Counter(r.a for r in rows).values())


def test_weights(spark):
    n = Counter(r[0] for r in spark.range(20_000).select(shard_of(F.col("id"), [1.0, 3.0, 0.0])).collect())
    assert set(n) == {0, 1} and 0.73 < n[1] / 20_000 < 0.77


def test_odd_rows_and_clashing_columns(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x"), (None, "y"), (None, None), (7, "z")], "key long, slot string")
    rows = shard_records(df, "key", [1.0, 1.0]).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(rows) == 5 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r.shard for r in rows if r.key == 1}) == 1
    assert shard_records(df.limit(0), "key", [1.0]).count() == 0


def test_documents(spark, small):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    rows = shard_documents(spark, small).collect()
    assert len(rows) == len(texts)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(data) + 8, zlib.crc32(data), "key")
        assert r.grown_shard in (r.shard, 24)


def test_columns_with_the_names_of_helpers(spark):
    names = ["key", "_in", "_b0", "_n", "_offset", "__in"]
    df = spark.createDataFrame([(i, *[f"{c}{i}" for c in names[1:]]) for i in range(60)], names)
    rows = shard_records(df, "key", [1.0] * 3).collect()
    assert sorted(tuple(r[c] for c in names) for r in rows) == sorted(map(tuple, df.collect()))
    for shard in range(3):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
