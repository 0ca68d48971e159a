"""Certified collection e-mails: record or revoke their receipt on the invoices they concern.

A certified e-mail request (CERT_EMAIL_REQ) is sent about some of an account's
invoices and lists its recipients in ``to_email``.  Each response carries one
outcome: an acceptance records the receipt date on the linked invoices that
have none; a rejection is one bounced recipient, and once every recipient of
the request has bounced, a rejection that arrives within a few days of the
recorded receipt revokes it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridbook.functions.common import bounded_broadcast, flag
from gridbook.operators.lifecycle import loaded_inbound

# Days after the recorded receipt during which a full bounce still revokes it.
REVOKE_WINDOW_DAYS = 4


class CertifiedEmail(NamedTuple):
    outcomes: DataFrame  # one row per response: matched request, outcome, error
    invoices: DataFrame  # invoices whose receipt date changes: old and new date, deciding response


def _sub_tracking(accounts: DataFrame, market_settings: DataFrame) -> DataFrame:
    s = bounded_broadcast(market_settings.where(F.col("active_flag"))
                          .select("esco_code", "utility_code", "commodity", "sub_tracking_flag"), 10_000)
    return (accounts.select("account_id", "esco_code", "utility_code", "commodity")
            .join(s, ["esco_code", "utility_code", "commodity"], "left")
            .select("account_id", flag("sub_tracking_flag").alias("sub")))


def _match_requests(resp: DataFrame, reqs: DataFrame) -> DataFrame:
    """(response, request) pairs of one account with the same tracking number.

    Markets with sub-tracking compare the sub number, or take the sub number
    as the request's id; the others compare the request number.  Each case is
    an equi-join on the account and one key, so no pair outside a tracking
    number is ever formed.
    """
    plain = resp.where(~F.col("sub")).join(
        reqs.select("account_id", "req_id", F.col("req_tracking").alias("request_tracking_num")),
        ["account_id", "request_tracking_num"])
    by_sub = resp.where(F.col("sub")).join(
        reqs.select("account_id", "req_id", F.col("req_sub").alias("sub_tracking_num")),
        ["account_id", "sub_tracking_num"])
    by_id = (resp.where(F.col("sub")).withColumn("req_id", F.expr("try_cast(sub_tracking_num AS BIGINT)"))
             .join(reqs.select("account_id", "req_id"), ["account_id", "req_id"]))
    cols = ["account_action_id", "req_id"]
    return plain.select(*cols).unionByName(by_sub.select(*cols)).unionByName(by_id.select(*cols)).distinct()


def _fold_invoice(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply set and revoke events to each invoice in response-id order (rows sorted by invoice, id)."""
    current, state = None, None
    for pdf in batches:
        out = []
        for row in pdf.itertuples(index=False):
            if row.account_invoice_id != current:
                current = row.account_invoice_id
                state = None if pd.isna(row.old_date) else row.old_date
            before = state
            if row.kind == "SET":
                if state is None:
                    state = row.event_date
            elif state is not None and state <= row.event_date <= state + dt.timedelta(days=REVOKE_WINDOW_DAYS):
                state = None
            if before != state:
                out.append((row.account_invoice_id, row.old_date, state, row.account_action_id))
        yield pd.DataFrame(out, columns=["account_invoice_id", "old_date", "new_date", "account_action_id"])


def action_certified_email(account_actions: DataFrame, accounts: DataFrame, market_settings: DataFrame,
                           request_invoices: DataFrame, account_invoice: DataFrame) -> CertifiedEmail:
    """Apply every loaded certified e-mail response.

    ``request_invoices`` links a request (account_action_id) to the invoices
    (account_invoice_id) it concerns.  In sub-tracking markets a response
    that names a request matching none of its tracking matches, or that
    matches no request at all, is sent to review and changes nothing.

    Bounces need no running set: per request and recipient the first
    rejection that names the recipient is found by a grouped ``min``; the
    request is fully bounced from the latest of those ids on, provided every
    recipient has one.  The invoice changes are a sequence per invoice (a
    receipt may be set, revoked and set again), folded in response-id order
    over invoice-partitioned, sorted rows with constant state per task.
    """
    sub = _sub_tracking(accounts, market_settings)
    resp = (loaded_inbound(account_actions).where(F.col("tran_code") == "CERT_EMAIL_RSP")
            .select("account_action_id", "account_id", "response_code", "tran_ts", "request_tracking_num",
                    "sub_tracking_num", F.col("request_action_id").alias("named_req_id"),
                    F.lower(F.trim("to_email")).alias("bounced_email"))
            .join(sub, "account_id"))
    reqs = account_actions.where(F.col("tran_code") == "CERT_EMAIL_REQ").select(
        F.col("account_action_id").alias("req_id"), "account_id", F.col("request_tracking_num").alias("req_tracking"),
        F.col("sub_tracking_num").alias("req_sub"), F.col("to_email").alias("req_to_email"))
    pairs = _match_requests(resp, reqs)
    per_resp = pairs.groupBy("account_action_id").agg(
        F.max("req_id").alias("req_id"), F.count(F.lit(1)).alias("matched_requests"))
    named_match = (pairs.withColumnRenamed("req_id", "named_req_id")
                   .join(resp.select("account_action_id", "named_req_id"), ["account_action_id", "named_req_id"], "left_semi")
                   .select("account_action_id", F.lit(True).alias("_named_match")))
    r = resp.join(per_resp, "account_action_id", "left").join(named_match, "account_action_id", "left")
    named_ok = F.col("named_req_id").isNull() | flag("_named_match")
    error = (F.when(F.col("sub") & F.col("req_id").isNull(), F.lit("NO_MATCHING_REQUEST"))
             .when(F.col("sub") & ~named_ok, F.lit("REQUEST_LINKS_DISAGREE")))
    r = r.withColumn("error", error).withColumn(
        "link_req_id", F.when(F.col("sub"), F.coalesce("named_req_id", "req_id")).otherwise(F.col("req_id")))

    # Recipients of each request, and the first rejection naming each of them.
    rejected = r.where((F.col("response_code") == "R") & F.col("error").isNull() & F.col("link_req_id").isNotNull())
    recipients = (reqs.select("req_id", F.explode(F.split("req_to_email", ",")).alias("email"))
                  .select("req_id", F.lower(F.trim("email")).alias("email")).where(F.col("email") != "").distinct())
    first_bounce = (recipients.join(rejected.select(F.col("link_req_id").alias("req_id"), F.col("bounced_email").alias("email"),
                                                    "account_action_id"), ["req_id", "email"], "left")
                    .groupBy("req_id", "email").agg(F.min("account_action_id").alias("_first")))
    all_bounced = first_bounce.groupBy("req_id").agg(
        F.when(F.count(F.lit(1)) == F.count("_first"), F.max("_first")).alias("all_bounced_from"))
    r = r.join(all_bounced.withColumnRenamed("req_id", "link_req_id"), "link_req_id", "left")
    kind = (F.when(F.col("error").isNotNull(), F.lit(None))
            .when(F.col("response_code") == "A", F.lit("SET"))
            .when((F.col("response_code") == "R") & (F.col("account_action_id") >= F.col("all_bounced_from")), F.lit("REVOKE")))
    r = r.withColumn("kind", kind)
    outcomes = r.select("account_action_id", "account_id", "response_code", F.col("link_req_id").alias("request_action_id"),
                        F.coalesce("matched_requests", F.lit(0)).alias("matched_requests"), "kind",
                        F.when(F.col("error").isNull(), F.lit("PROCESSED")).otherwise(F.lit("NEEDS_REVIEW")).alias("outcome"),
                        "error")

    # Events on the invoices of the requests each response answers.
    events = (r.where(F.col("kind").isNotNull()).select("account_action_id", "kind", F.to_date("tran_ts").alias("event_date"))
              .join(pairs, "account_action_id")
              .join(request_invoices.select(F.col("account_action_id").alias("req_id"), "account_invoice_id"), "req_id")
              .join(account_invoice.select("account_invoice_id", F.col("certified_receipt_date").alias("old_date")),
                    "account_invoice_id")
              .select("account_invoice_id", "account_action_id", "kind", "event_date", "old_date")
              .dropDuplicates(["account_invoice_id", "account_action_id"]))
    ordered = events.repartition("account_invoice_id").sortWithinPartitions("account_invoice_id", "account_action_id")
    changes = ordered.mapInPandas(
        _fold_invoice, "account_invoice_id bigint, old_date date, new_date date, account_action_id bigint")
    invoices = changes.groupBy("account_invoice_id").agg(
        F.first("old_date").alias("old_receipt_date"),
        F.max_by(F.struct(F.col("new_date").alias("d")), "account_action_id")["d"].alias("new_receipt_date"),
        F.max("account_action_id").alias("account_action_id"))
    invoices = invoices.where(~F.col("old_receipt_date").eqNullSafe(F.col("new_receipt_date")))
    return CertifiedEmail(outcomes, invoices)
