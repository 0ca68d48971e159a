"""Weighted rendezvous hashing: stable shards for records.

Every shard draws a score from the record's key and the shard's own number, and
the highest score wins.  A new shard can only win records for itself, so
growing from n to n + 1 shards moves about 1 / (n + 1) of the records and never
moves one between old shards.  With weight w a shard scores ``w / -ln(u)``, which gives
it a share of w / sum(w).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridbook.functions.ids import number_rows
from gridbook.llm.tables import read

SLOT_BUCKETS = 1024


def _score(key: Column, shard: int, weight: float) -> Column:
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return F.lit(float(weight)) / -F.log(u)


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to len(weights) - 1) of a key; a shard of weight 0 gets nothing.

    A NULL key is an ordinary key; equal scores go to the higher shard.
    """
    draws = [F.struct(_score(key, s, w).alias("score"), F.lit(s).alias("shard")) for s, w in enumerate(weights) if w > 0]
    if not draws:
        raise ValueError("at least one shard needs a positive weight")
    return F.array_max(F.array(*draws))["shard"]


def shard_records(records: DataFrame, key: str, weights: Sequence[float], next_weight: float = 1.0) -> DataFrame:
    """Add ``shard``, ``grown_shard`` (with one more shard of ``next_weight``) and ``slot``.

    ``slot`` numbers the rows of a shard from 0 without gaps.  Repeated rows
    share a shard and get a slot each; input columns of these names are replaced.
    """
    placed = records.drop("shard", "grown_shard", "slot").withColumns({
        "shard": shard_of(F.col(key), weights), "grown_shard": shard_of(F.col(key), [*weights, next_weight])})
    bucket = F.pmod(F.xxhash64(F.lit("slot"), F.col(key)), F.lit(SLOT_BUCKETS))
    numbered = number_rows(placed, ["shard"], [bucket], [key], "slot")
    return numbered.withColumn("slot", F.col("slot") - 1)


def shard_documents(spark: SparkSession, snapshot_dir: str, n_shards: int = 24) -> DataFrame:
    """Every document with its shard among ``n_shards`` equal ones, its slot there and its size in bytes.

    Only the id decides the shard, so a document keeps it when others come and go.
    """
    sized = read(spark, snapshot_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("bigint").alias("text_crc32"))
    return shard_records(sized, "doc_id", [1.0] * n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
