"""Inbound message jobs over a snapshot folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridbook.functions.common import DEFAULT_AS_OF, as_of_ts
from gridbook.functions.ids import new_ids
from gridbook.operators import lifecycle as L
from gridbook.operators import ownership as OW
from gridbook.operators import replay as RP
from gridbook.operators import service as SP
from gridbook.session import stored
from gridbook.sources import Tables


def _msgs(spark: SparkSession, snapshot_dir: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, snapshot_dir)
    return t.account_actions, t.accounts


def action_inbox(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Loaded inbound messages with account status and normalised reason."""
    return L.action_inbox(*_msgs(spark, snapshot_dir))


def action_correlate(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Messages answered by an inbound response with the same tracking number."""
    t = Tables(spark, snapshot_dir)
    return L.action_correlate(t.account_actions, t.accounts, t.market_settings)


def action_enroll_response(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Enrolment responses applied to their accounts."""
    return L.action_enroll_response(*_msgs(spark, snapshot_dir))


def action_drop_request(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Drop requests applied to their accounts."""
    return L.action_drop_request(*_msgs(spark, snapshot_dir))


def action_drop_response(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Drop responses applied to their accounts."""
    return L.action_drop_response(*_msgs(spark, snapshot_dir))


def action_history_response(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """History responses applied to their accounts."""
    return L.action_history_response(*_msgs(spark, snapshot_dir))


def action_reinstate(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Reinstatement requests applied to their accounts."""
    return L.action_reinstate(*_msgs(spark, snapshot_dir))


def action_suspend(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Suspension responses applied to their accounts."""
    return L.action_suspend(*_msgs(spark, snapshot_dir))


def action_unsuspend(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Unsuspension responses applied to their accounts."""
    return L.action_unsuspend(*_msgs(spark, snapshot_dir))


def action_change_response(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Change responses applied to their accounts."""
    return L.action_change_response(*_msgs(spark, snapshot_dir))


def action_change_request(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Column patches of change requests, validated."""
    return L.action_change_request(*_msgs(spark, snapshot_dir))


def action_advance(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Dual-billing dates from advance requests."""
    return L.action_advance(*_msgs(spark, snapshot_dir))


def action_rescind_response(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Rescind responses applied to their accounts."""
    return L.action_rescind_response(*_msgs(spark, snapshot_dir))


def service_period_events(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Supply start and end boundaries from dated inbound messages."""
    return L.service_period_events(Tables(spark, snapshot_dir).account_actions)


def action_replay(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Final state of each account after folding all its inbox messages in id order."""
    return RP.action_replay(*_msgs(spark, snapshot_dir))


def _inbound_run(t: Tables) -> tuple[DataFrame, DataFrame]:
    steps = RP.replay_steps(t.account_actions, t.accounts)
    linked = L.action_correlate(t.account_actions, t.accounts, t.market_settings)
    outcomes = (steps.select("account_action_id", "account_id", "tran_code", F.col("outcome").alias("new_status"),
                             F.col("status").alias("account_status_after"))
                .join(linked.select("account_action_id", "response_action_id"), "account_action_id", "left"))
    return steps, outcomes


def inbound_action_run(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Outcome of every inbox message after the replay, with the response that answered it if any."""
    return _inbound_run(Tables(spark, snapshot_dir))[1]


def write_inbound_action_run(spark: SparkSession, snapshot_dir: str, out_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> None:
    """Write the account snapshot after the replay, the stamped action table and new status-log rows.

    An account with messages takes over the whole replayed state, values that a message cleared included.
    """
    t = Tables(spark, snapshot_dir)
    steps = stored(RP.replay_steps(t.account_actions, t.accounts), "replay")
    final = stored(steps.groupBy("account_id").agg(F.max_by(F.struct(*RP.STATE), "account_action_id").alias("state")), "state")
    changed = F.col("state").isNotNull()
    accounts = t.accounts.join(final, "account_id", "left").select(*[
        F.when(changed, F.col(f"state.{c}")).otherwise(F.col(c)).alias(c) if c in RP.STATE else F.col(c) for c in t.accounts.columns])
    linked = L.action_correlate(t.account_actions, t.accounts, t.market_settings)
    actions = (t.account_actions.join(steps.select("account_action_id", F.col("outcome").alias("_outcome")), "account_action_id", "left")
               .join(linked.select("account_action_id", F.col("new_status").alias("_linked")), "account_action_id", "left")
               .withColumn("status", F.coalesce("_linked", "_outcome", "status")).select(*t.account_actions.columns))
    moved = (final.select("account_id", "state.status").join(t.accounts.select("account_id", F.col("status").alias("_before")), "account_id")
             .where(F.col("status").isNotNull() & ~F.col("status").eqNullSafe(F.col("_before"))))
    last = t.account_status_log.agg(F.coalesce(F.max("account_status_log_id"), F.lit(0)).alias("_last"))  # one row
    log = new_ids(moved.crossJoin(F.broadcast(last)), ["account_id"], F.col("_last"), "account_status_log_id").select(
        "account_status_log_id", "account_id", "status", as_of_ts(as_of).alias("logged_ts"), F.lit("INBOUND_RUN").alias("logged_by"))
    out = out_dir.rstrip("/")
    accounts.write.mode("overwrite").parquet(f"{out}/accounts.parquet")
    actions.write.mode("overwrite").parquet(f"{out}/account_actions.parquet")
    log.write.mode("overwrite").parquet(f"{out}/account_status_log_new.parquet")


def service_periods(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The periods in which each account was supplied, from all dated messages."""
    return SP.service_periods(Tables(spark, snapshot_dir).account_actions)


def write_service_periods(spark: SparkSession, snapshot_dir: str, out_dir: str) -> None:
    """Write the period table."""
    service_periods(spark, snapshot_dir).write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/service_periods.parquet")


def portfolio_history(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Accounts by status and earlier status at every month end, per utility and commodity."""
    t = Tables(spark, snapshot_dir)
    return SP.portfolio_history(t.account_status_log, t.accounts)


def action_owner_transfer(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Outcome of every loaded split or merge change request: old and new owner, dates, review reason."""
    t = Tables(spark, snapshot_dir)
    return OW.action_owner_transfer(t.account_actions, t.accounts).outcomes
