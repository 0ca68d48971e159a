"""Streaming jobs over a snapshot folder: the files of the action table are read as a stream.

Each call runs its stream to the end of the available files with a fresh
output and checkpoint folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridbook.session import scratch_dir
from gridbook.sources import Tables
from gridbook.sources.tables import table_path
from gridbook.streaming import jobs as S


def _action_files(snapshot_dir: str) -> str:
    """The action table as a path pattern: a file stream takes a pattern for a single file as well as for a folder of files."""
    return table_path(snapshot_dir, "{account_actions}")


def stream_daily_request_cap(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Requests to utilities with at most one per account and day for capped utilities."""
    t = Tables(spark, snapshot_dir)
    work = scratch_dir(spark, "daily-cap")
    return S.run_daily_request_cap(spark, _action_files(snapshot_dir), t.accounts, t.market_settings, f"{work}/out", f"{work}/checkpoint",
                                   pattern="*")


def stream_action_ingest(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The clean action table built by the ingest stream."""
    work = scratch_dir(spark, "action-ingest")
    clean = S.run_action_ingest(spark, _action_files(snapshot_dir), f"{work}/out", f"{work}/checkpoint", pattern="*")
    return clean.select("account_action_id", "account_id", "tran_code", "loaded_ts", "load_date")


def stream_action_replay(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Account state carried across arriving message batches."""
    t = Tables(spark, snapshot_dir)
    work = scratch_dir(spark, "action-replay")
    return S.run_action_replay(spark, _action_files(snapshot_dir), t.accounts, f"{work}/out", f"{work}/checkpoint", pattern="*")
