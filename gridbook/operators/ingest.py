"""Loading raw utility message files into the clean action table."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridbook.sources.tables import SCHEMAS

# Transaction codes of the action table: requests, responses and messages with no handler.
KNOWN_TRAN_CODES = (
    "ENROLL_REQ", "ENROLL_RSP", "DROP_REQ", "DROP_RSP", "HIST_REQ", "HIST_RSP", "REINSTATE_REQ",
    "CHANGE_REQ", "CHANGE_RSP", "SUSPENSION_REQ", "SUSPENSION_RSP", "UNSUSPEND_REQ", "UNSUSPEND_RSP",
    "ADVANCE_REQ", "ENROLL_RESCIND_REQ", "ENROLL_RESCIND_RSP", "CERT_EMAIL_REQ", "CERT_EMAIL_RSP",
    "INTERVAL_REQ", "METER_READ",
)
# Columns that may differ between a message and its reload.
RELOAD_VARYING = ("account_action_id", "file_batch_id", "loaded_ts")
ACTION_COLUMNS = [f.name for f in SCHEMAS["account_actions"].fields]
CONTENT_COLUMNS = [c for c in ACTION_COLUMNS if c not in RELOAD_VARYING]


def quarantine_reason(known_codes: tuple[str, ...] = KNOWN_TRAN_CODES) -> Column:
    """Why a raw message row is unusable; NULL for a good row."""
    return (F.when(F.col("account_id").isNull(), F.lit("NULL_ACCOUNT_ID"))
            .when(F.col("tran_code").isNull(), F.lit("NULL_TRAN_CODE"))
            .when(F.col("loaded_ts").isNull(), F.lit("NULL_LOADED_TS"))
            .when(~F.col("tran_code").isin(*known_codes), F.lit("UNKNOWN_TRAN_CODE")))


def drop_reloads(good: DataFrame) -> DataFrame:
    """Keep the lowest id among rows equal on every column but id, file batch and load time.

    One aggregation keyed on the message content with ``min_by`` keeps the
    whole winning row; it combines map-side, so a message reloaded many times
    costs one row per task before the shuffle.
    """
    row = F.struct(*[F.col(c) for c in RELOAD_VARYING])
    kept = good.groupBy(*CONTENT_COLUMNS).agg(F.min_by(row, F.col("account_action_id")).alias("_k"))
    return kept.select(*[F.col(f"_k.{c}").alias(c) if c in RELOAD_VARYING else F.col(c) for c in ACTION_COLUMNS])


class ActionLoad(NamedTuple):
    clean: DataFrame
    quarantine: DataFrame


def ingest_action_files(raw: DataFrame, known_codes: tuple[str, ...] = KNOWN_TRAN_CODES) -> ActionLoad:
    """Split raw messages into quarantined rows (with a reason) and the clean, de-duplicated action table."""
    tagged = raw.withColumn("quarantine_reason", quarantine_reason(known_codes))
    quarantine = tagged.where(F.col("quarantine_reason").isNotNull())
    good = tagged.where(F.col("quarantine_reason").isNull()).drop("quarantine_reason")
    clean = drop_reloads(good).withColumn("load_date", F.to_date("loaded_ts"))
    return ActionLoad(clean, quarantine)


INGEST_ACTION_FILES_SQL = """
WITH g AS (
  SELECT * FROM account_actions
  WHERE account_id IS NOT NULL AND tran_code IS NOT NULL AND loaded_ts IS NOT NULL
    AND tran_code IN ('ENROLL_REQ', 'ENROLL_RSP', 'DROP_REQ', 'DROP_RSP', 'HIST_REQ', 'HIST_RSP', 'REINSTATE_REQ',
                      'CHANGE_REQ', 'CHANGE_RSP', 'SUSPENSION_REQ', 'SUSPENSION_RSP', 'UNSUSPEND_REQ', 'UNSUSPEND_RSP',
                      'ADVANCE_REQ', 'ENROLL_RESCIND_REQ', 'ENROLL_RESCIND_RSP', 'CERT_EMAIL_REQ', 'CERT_EMAIL_RSP',
                      'INTERVAL_REQ', 'METER_READ')
), r AS (
  SELECT *, row_number() OVER (PARTITION BY account_id, account_num, utility_code, tran_code, response_code, change_code,
    status, file_type, tran_ts, effective_date, request_tracking_num, sub_tracking_num, reason, change_value,
    request_action_id, to_email, meter_num, peak_demand, bill_cycle ORDER BY account_action_id) AS rn
  FROM g
)
SELECT account_action_id, account_id, tran_code, status, file_batch_id, tran_ts, loaded_ts, CAST(loaded_ts AS DATE) AS load_date
FROM r WHERE rn = 1
"""
