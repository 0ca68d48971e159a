"""Moving accounts between customers on split and merge change requests.

A change request with code CUST_ID_SPLIT or CUST_ID_MERGE names the new owner
in its patch (``[cust_id] = N``).  The account's open owner row is closed the
day before the effective date and a row for the new owner opens on it.  A
message without a usable new owner or effective date, or whose effective date
is not after the start of an owner row of the account, goes to review.  A
merge also hands the old owner's other records to the new one, which is
returned as a (source, target) pair.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridbook.functions.running import running_extreme
from gridbook.operators.lifecycle import inbox

OWNER_CHANGE_CODES = ("CUST_ID_SPLIT", "CUST_ID_MERGE")
# The new owner inside a patch text: [cust_id] = 123 or [cust_id] = '123'.
TARGET_CUST_PATTERN = r"\[cust_id\]\s*=\s*'?\s*(-?[0-9]+)\s*'?"


class OwnerTransfer(NamedTuple):
    outcomes: DataFrame  # one row per message: source and target customer, dates, outcome, error
    history: DataFrame   # owner rows that change: closed rows with their new end, opened rows
    accounts: DataFrame  # account_id, old and new cust_id
    merges: DataFrame    # (source_cust_id, target_cust_id) of accepted merges


def owner_history_from_accounts(accounts: DataFrame) -> DataFrame:
    """One open owner row per account when no history is kept: the current customer since the start
    date (the verification date when the start is unknown)."""
    return accounts.select("cust_id", "account_id", F.coalesce("start_date", "verif_date").alias("start_date"),
                           F.lit(None).cast(T.DateType()).alias("end_date"))


def action_owner_transfer(account_actions: DataFrame, accounts: DataFrame,
                          owner_history: DataFrame | None = None) -> OwnerTransfer:
    """Apply every loaded owner change in message-id order per account.

    A message is accepted when it is well formed and its effective date is
    after the latest owner start of the account -- the latest of the
    history's starts and of the effective dates of the account's earlier
    well-formed messages (an earlier message that was refused had a date no
    later than that bound, so counting it changes nothing).  Accepted dates
    therefore rise with the message id: the row a message opens is closed by
    the next accepted message, whose date is the smallest later accepted
    date, and the owner it replaces is the target of the previous accepted
    message.  All three are running extremes, computed without a window over
    a whole account.
    """
    hist = owner_history if owner_history is not None else owner_history_from_accounts(accounts)
    msgs = (inbox(account_actions, accounts, "CHANGE_REQ").where(F.col("change_code").isin(*OWNER_CHANGE_CODES))
            .select("account_action_id", "account_id", "change_code", "effective_date",
                    F.col("acct_cust_id").alias("initial_cust_id"),
                    F.nullif(F.regexp_extract("change_value", TARGET_CUST_PATTERN, 1), F.lit(""))
                    .try_cast("bigint").alias("target_cust_id")))
    latest = hist.groupBy("account_id").agg(F.max("start_date").alias("_hist_start"))
    df = msgs.join(latest, "account_id", "left")
    well_formed = (F.col("target_cust_id").isNotNull() & (F.col("target_cust_id") != 0)
                   & F.col("effective_date").isNotNull())
    df = running_extreme(df, "account_id", "account_action_id",
                         F.when(well_formed, F.col("effective_date")), "_prior_eff", "max")
    bound = F.greatest("_hist_start", "_prior_eff")
    error = (F.when((F.col("target_cust_id").isNull()) | (F.col("target_cust_id") == 0), F.lit("NO_TARGET_CUST"))
             .when(F.col("effective_date").isNull(), F.lit("NO_EFFECTIVE_DATE"))
             .when(bound.isNotNull() & (F.col("effective_date") <= bound), F.lit("OWNER_OVERLAP")))
    df = df.withColumn("error", error)
    ok = F.col("error").isNull()
    df = running_extreme(df, "account_id", "account_action_id", F.when(ok, F.col("effective_date")),
                         "_next_eff", "min", following=True)
    df = running_extreme(df, "account_id", "account_action_id",
                         F.when(ok, F.struct("account_action_id", "target_cust_id")), "_prev", "max")
    df = df.withColumn("source_cust_id", F.coalesce(F.col("_prev.target_cust_id"), F.col("initial_cust_id")))
    outcomes = df.select(
        "account_action_id", "account_id", "change_code", "source_cust_id", "target_cust_id", "effective_date",
        F.when(ok, F.date_sub("_next_eff", 1)).alias("new_owner_end_date"),
        F.when(ok, F.lit("PROCESSED")).otherwise(F.lit("NEEDS_REVIEW")).alias("outcome"), "error")
    accepted = outcomes.where(F.col("outcome") == "PROCESSED")
    opened = accepted.select(F.col("target_cust_id").alias("cust_id"), "account_id",
                             F.col("effective_date").alias("start_date"), F.col("new_owner_end_date").alias("end_date"),
                             F.lit("OPENED").alias("change"))
    first_eff = accepted.groupBy("account_id").agg(F.min("effective_date").alias("_first"))
    closed = (hist.where(F.col("end_date").isNull()).join(first_eff, "account_id")
              .select("cust_id", "account_id", "start_date", F.date_sub("_first", 1).alias("end_date"),
                      F.lit("CLOSED").alias("change")))
    final = accepted.groupBy("account_id").agg(F.max_by("target_cust_id", "account_action_id").alias("new_cust_id"))
    acct = (final.join(accounts.select("account_id", F.col("cust_id").alias("old_cust_id")), "account_id")
            .select("account_id", "old_cust_id", "new_cust_id"))
    merges = (accepted.where(F.col("change_code") == "CUST_ID_MERGE")
              .select("account_action_id", "source_cust_id", "target_cust_id"))
    return OwnerTransfer(outcomes, closed.unionByName(opened), acct, merges)


ACTION_OWNER_TRANSFER_SQL = """
WITH m AS (
  SELECT x.account_action_id, x.account_id, x.change_code, x.effective_date, a.cust_id AS initial_cust_id,
         TRY_CAST(NULLIF(regexp_extract(x.change_value, '\\[cust_id\\]\\s*=\\s*''?\\s*(-?[0-9]+)\\s*''?', 1), '')
                  AS BIGINT) AS target_cust_id,
         coalesce(a.start_date, a.verif_date) AS hist_start
  FROM account_actions x JOIN accounts a ON a.account_id = x.account_id
  WHERE x.status = 'LOADED' AND x.file_type IN ('FROM_UTILITY', 'FROM_PORTAL', 'UI')
    AND x.tran_code = 'CHANGE_REQ' AND x.change_code IN ('CUST_ID_SPLIT', 'CUST_ID_MERGE')
), p AS (
  SELECT *, max(CASE WHEN coalesce(target_cust_id, 0) <> 0 AND effective_date IS NOT NULL THEN effective_date END)
              OVER (PARTITION BY account_id ORDER BY account_action_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_eff
  FROM m
), e AS (
  SELECT *, CASE WHEN coalesce(target_cust_id, 0) = 0 THEN 'NO_TARGET_CUST'
                 WHEN effective_date IS NULL THEN 'NO_EFFECTIVE_DATE'
                 WHEN effective_date <= hist_start OR effective_date <= prior_eff THEN 'OWNER_OVERLAP' END AS error
  FROM p
), n AS (
  SELECT *, min(CASE WHEN error IS NULL THEN effective_date END)
              OVER (PARTITION BY account_id ORDER BY account_action_id
                    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_eff,
            max(CASE WHEN error IS NULL THEN account_action_id END)
              OVER (PARTITION BY account_id ORDER BY account_action_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_id
  FROM e
)
SELECT n.account_action_id, n.account_id, n.change_code,
       coalesce(prev.target_cust_id, n.initial_cust_id) AS source_cust_id, n.target_cust_id, n.effective_date,
       CASE WHEN n.error IS NULL THEN n.next_eff - 1 END AS new_owner_end_date,
       CASE WHEN n.error IS NULL THEN 'PROCESSED' ELSE 'NEEDS_REVIEW' END AS outcome, n.error
FROM n LEFT JOIN n prev ON prev.account_action_id = n.prev_id
"""
