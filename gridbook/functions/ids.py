"""Distributed row positions and new keys without a window over the whole table.

A ``row_number()`` over a whole table (or over one hot group) moves every row
into one task.  Here the rows are cut into buckets by their *values*: a window
numbers the rows inside each bucket, and the row count of the earlier buckets
is added as an offset.  A row's bucket depends on nothing but the row, so the
count and the numbering agree however Spark splits, merges or retries tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridbook.functions.common import spare_prefix
from gridbook.session import stored

# Key values per bucket; the offsets hold one row per bucket.
BUCKET_WIDTH = 1 << 17


def number_rows(df: DataFrame, groups: list[str], buckets: list[Column], order_cols: list[str], out_col: str) -> DataFrame:
    """Add ``out_col`` = gapless 1-based position (bigint) of each row inside its group.

    Rows of a group are ordered by ``buckets`` first and by ``order_cols``
    inside a bucket.  The buckets must be deterministic values of the row and
    should spread a large group.  NULLs count as ordinary values, sorted first.
    """
    own = spare_prefix(df)
    named = [f"{own}b{i}" for i in range(len(buckets))]
    cells = [*groups, *named]
    tagged = df.withColumns(dict(zip(named, buckets, strict=True)))
    earlier = Window.partitionBy(*groups).orderBy(*named).rowsBetween(Window.unboundedPreceding, -1)
    offsets = tagged.groupBy(*cells).agg(F.count(F.lit(1)).alias(f"{own}n")).select(
        *[F.col(c).alias(f"{own}k{i}") for i, c in enumerate(cells)],
        F.coalesce(F.sum(f"{own}n").over(earlier), F.lit(0)).alias(f"{own}offset"))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"{own}k{i}")) for i, c in enumerate(cells)])
    inside = F.row_number().over(Window.partitionBy(*cells).orderBy(*order_cols))
    return (tagged.withColumn(f"{own}in", inside).join(offsets, same)
            .withColumn(out_col, (F.col(f"{own}offset") + F.col(f"{own}in")).cast("bigint"))
            .drop(f"{own}in", f"{own}offset", *named, *[f"{own}k{i}" for i in range(len(cells))]))


def global_row_number(df: DataFrame, order_cols: list[str], out_col: str = "position", bucket_by: str | None = None,
                      bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Add ``out_col`` = 1-based rank of each row by ``order_cols`` (unique together).

    ``bucket_by`` names the integer column of ``order_cols`` that is cut into
    fixed-width ranges (the first one unless named otherwise); columns before it
    must have few distinct values, since each of their combinations has its own buckets.
    """
    at = order_cols.index(bucket_by) if bucket_by else 0
    buckets = [F.col(c) for c in order_cols[:at]] + [F.floor(F.col(order_cols[at]) / F.lit(bucket_width))]
    return number_rows(df, [], buckets, order_cols, out_col)


def new_ids(df: DataFrame, order_cols: list[str], base: Column, out_col: str, bucket_by: str | None = None) -> DataFrame:
    """New keys ``base + rank`` for each row; ``base`` is usually the current maximum key."""
    return (global_row_number(df, order_cols, "_rank", bucket_by)
            .withColumn(out_col, (base + F.col("_rank")).cast("bigint")).drop("_rank"))


def ranked(df: DataFrame, order_cols: list[str], out_col: str = "rank") -> DataFrame:
    """``df`` stored in order of ``order_cols`` (NULLs first), with ``out_col`` = each row's place from 0 on.

    Spark samples the keys to cut the table into ranges of similar size, so sparse, clustered
    and hot keys alike spread over the tasks.  A row's place is its place in the stored range
    plus the rows of the ranges before.  Rows with equal keys get places in any order.
    """
    placed = stored(df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
                    .withColumn("_place", F.monotonically_increasing_id()), "ranked")
    part, inside = F.shiftright("_place", 33), F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    # One row per stored range, hence small enough for one task and for every executor.
    before = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    return (placed.withColumn("_part", part).join(F.broadcast(before), "_part")
            .withColumn(out_col, F.col("_before") + inside).drop("_part", "_before", "_place"))
