"""Compare a Spark job with its reference SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck_rows(sql: str, snapshot_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(snapshot_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(spark_df, sql: str, snapshot_dir: str) -> int:
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(sql, snapshot_dir)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    s = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    d = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    only_s = list((s - d).elements())[:5]
    only_d = list((d - s).elements())[:5]
    assert s == d, f"{len(s_rows)} spark rows vs {len(d_rows)} sql rows; only spark: {only_s}; only sql: {only_d}"
    return len(s_rows)
