"""Build small domain tables from a few hand-written rows (missing columns are NULL)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridbook.sources.tables import SCHEMAS


def make(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = SCHEMAS[table]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)
