"""Readers for the domain tables (Parquet snapshots with declared schemas)."""

from gridbook.sources.tables import SCHEMAS, TABLE_NAMES, Tables, read_table

__all__ = ["SCHEMAS", "TABLE_NAMES", "Tables", "read_table"]
