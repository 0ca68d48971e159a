"""What the embedding operators share: usable vectors, and one row for all copies of a vector."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and is not zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


def content_key(vector: Column) -> Column:
    """128-bit hash of a vector's components."""
    return F.struct(F.xxhash64(F.lit(1), vector).alias("k1"), F.xxhash64(F.lit(2), vector).alias("k2"))


def good_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id, vector (array of double) and key of the rows that take part."""
    vector = F.col("embedding").cast("array<double>")
    return embeddings.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("bigint"), vector.alias("vector")).withColumn("key", content_key(F.col("vector")))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column of equal lengths as a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.empty((0, 0))
