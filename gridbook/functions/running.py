"""Running extremes over an ordered key without one window per key.

A window partitioned by a key alone puts every row of a hot key into one
task.  Here the order column is cut into fixed-width buckets: the running
value inside a bucket comes from a window over (key, bucket), whose size the
width bounds, and the value over earlier (or later) buckets from a window over
the per-bucket extremes, one row per bucket.  The two are combined with
``greatest`` / ``least``, which skip NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 16


def running_extreme(df: DataFrame, key: str, order: str, value: Column, out: str, kind: str = "max",
                    following: bool = False, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``out`` = max (or min) of ``value`` over the rows of the same ``key`` strictly before
    (or, with ``following``, strictly after) each row in ``order``; NULL when there are none.

    ``order`` must be an integer column, unique within a key.
    """
    agg = F.max if kind == "max" else F.min
    combine = F.greatest if kind == "max" else F.least
    d = df.withColumn("_v", value).withColumn("_b", F.floor(F.col(order) / F.lit(bucket_width)))
    if following:
        inside, across = (1, Window.unboundedFollowing), (1, Window.unboundedFollowing)
    else:
        inside, across = (Window.unboundedPreceding, -1), (Window.unboundedPreceding, -1)
    w_in = Window.partitionBy(key, "_b").orderBy(order).rowsBetween(*inside)
    d = d.withColumn("_in", agg("_v").over(w_in))
    per_bucket = d.groupBy(key, "_b").agg(agg("_v").alias("_bv"))
    w_across = Window.partitionBy(key).orderBy("_b").rowsBetween(*across)
    per_bucket = per_bucket.select(key, "_b", agg("_bv").over(w_across).alias("_across"))
    return (d.join(per_bucket, [key, "_b"], "left")
            .withColumn(out, combine("_in", "_across")).drop("_v", "_b", "_in", "_across"))
