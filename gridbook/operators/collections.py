"""Collection of overdue accounts: certified warnings, suspension of supply, and its return once all is paid."""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridbook.functions.common import DEFAULT_AS_OF, MONEY, as_of_ts
from gridbook.functions.ids import new_ids
from gridbook.operators.payments import overdue_invoices
from gridbook.session import stored


class Collections(NamedTuple):
    requests: DataFrame  # one row per request: account, kind, number and sum of the account's debts
    actions: DataFrame   # rows to append to the message log
    links: DataFrame     # (account_action_id, account_invoice_id) of the invoices each certified e-mail warns about


def collection_requests(accounts: DataFrame, debts: DataFrame, account_actions: DataFrame) -> DataFrame:
    """At most one request per account, by its ``debts`` (account_id, certified_receipt_date, open).

    A suspended account without debts gets its supply back; a live one that has received a certified warning is
    suspended; anyone else with a debt not yet warned about is warned.  Nothing is sent while an
    earlier request of the kind is unanswered.
    """
    warned = F.col("certified_receipt_date").isNotNull()
    owed = debts.groupBy("account_id").agg(F.count(F.lit(1)).alias("debt_count"), F.sum("open").alias("overdue_amount"),
                                           F.max(warned).alias("warned"), F.max(~warned).alias("unwarned"))
    live, suspension = F.col("status") == "ACTIVE", F.col("suspension_status")
    kind = (F.when(live & (suspension == "SUSPENDED") & F.col("debt_count").isNull(), F.lit("UNSUSPEND_REQ"))
            .when(live & (suspension == "OPEN") & F.col("warned"), F.lit("SUSPENSION_REQ"))
            .when(F.col("unwarned") & ~suspension.eqNullSafe(F.lit("SUSPENDED")), F.lit("CERT_EMAIL_REQ")))
    wanted = accounts.select("account_id", "status", "suspension_status").join(owed, "account_id", "left").select(
        "account_id", kind.alias("tran_code"), F.coalesce("debt_count", F.lit(0)).alias("debt_count"),
        F.coalesce("overdue_amount", F.lit(0)).cast(MONEY).alias("overdue_amount")).where(F.col("tran_code").isNotNull())
    answered = account_actions.where(F.col("request_action_id").isNotNull()).select(F.col("request_action_id").alias("account_action_id"))
    waiting = (account_actions.where((F.col("file_type") == "TO_UTILITY") & F.col("status").isin("LOADED", "PROCESSED")
                                     & F.col("tran_code").isin("UNSUSPEND_REQ", "SUSPENSION_REQ", "CERT_EMAIL_REQ"))
               .join(answered, "account_action_id", "left_anti").select("account_id", "tran_code").distinct())
    return wanted.join(waiting, ["account_id", "tran_code"], "left_anti")


COLLECTIONS_RUN_SQL = """
WITH paid AS (
  SELECT account_invoice_id, cust_id, sum(payment_amount) AS paid FROM payment_lines WHERE payment_status = 'PAID' GROUP BY ALL
), debts AS (
  SELECT i.account_id, i.certified_receipt_date AS receipt, i.total_amount - coalesce(p.paid, 0) AS open
  FROM account_invoice i LEFT JOIN paid p USING (account_invoice_id, cust_id)
  WHERE i.due_date < DATE '2025-01-09' AND coalesce(i.payment_status, '') NOT IN ('PAID', 'CANCEL_REBILL')
), wanted AS (
  SELECT a.account_id, count(d.open) AS debt_count, CAST(coalesce(sum(d.open), 0) AS DECIMAL(18,2)) AS overdue_amount,
         CASE WHEN a.status = 'ACTIVE' AND a.suspension_status = 'SUSPENDED' AND count(d.open) = 0 THEN 'UNSUSPEND_REQ'
              WHEN a.status = 'ACTIVE' AND a.suspension_status = 'OPEN' AND count(d.receipt) > 0 THEN 'SUSPENSION_REQ'
              WHEN count(d.open) > count(d.receipt) AND a.suspension_status IS DISTINCT FROM 'SUSPENDED' THEN 'CERT_EMAIL_REQ' END AS tran_code
  FROM accounts a LEFT JOIN (SELECT * FROM debts WHERE open > 0) d USING (account_id) GROUP BY a.account_id, a.status, a.suspension_status
)
SELECT account_id, tran_code, debt_count, overdue_amount FROM wanted w
WHERE tran_code IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM account_actions q WHERE q.account_id = w.account_id AND q.tran_code = w.tran_code AND q.file_type = 'TO_UTILITY'
    AND q.status IN ('LOADED', 'PROCESSED')
    AND q.account_action_id NOT IN (SELECT request_action_id FROM account_actions WHERE request_action_id IS NOT NULL))
"""


def collections_run(accounts: DataFrame, account_invoice: DataFrame, payment_lines: DataFrame, account_actions: DataFrame,
                    as_of: dt.datetime = DEFAULT_AS_OF) -> Collections:
    """The requests of one run, their rows for the message log, and the invoices that each warning names."""
    debts = overdue_invoices(account_invoice, payment_lines, as_of).where(F.col("open") > 0)
    requests = stored(collection_requests(accounts, debts, account_actions).select(
        "account_id", "tran_code", "debt_count", "overdue_amount"), "collections")
    last = account_actions.agg(F.coalesce(F.max("account_action_id"), F.lit(0)).alias("_last"))  # one row
    numbered = new_ids(requests.select("account_id", "tran_code").crossJoin(F.broadcast(last)), ["account_id"], F.col("_last"), "account_action_id")
    actions = numbered.join(accounts.select("account_id", "account_num", "utility_code"), "account_id").select(
        "account_action_id", "account_id", "account_num", "utility_code", "tran_code", F.lit("LOADED").alias("status"),
        F.lit("TO_UTILITY").alias("file_type"), as_of_ts(as_of).alias("tran_ts"), as_of_ts(as_of).alias("loaded_ts"),
        F.concat(F.lit("T"), F.col("account_action_id").cast("string")).alias("request_tracking_num"))
    links = numbered.where(F.col("tran_code") == "CERT_EMAIL_REQ").join(
        debts.where(F.col("certified_receipt_date").isNull()), "account_id").select("account_action_id", "account_invoice_id")
    return Collections(requests, actions, links)
