"""Small shared helpers: reading corpus tables and taking text out of Arrow batches."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gridbook.sources.tables import table_path


def read(spark: SparkSession, snapshot_dir: str, name: str) -> DataFrame:
    """One corpus table of a snapshot folder."""
    return spark.read.parquet(table_path(snapshot_dir, name))


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column; NULL reads as empty."""
    return [b or b"" for b in column.cast(pa.binary()).to_pylist()]
