"""Replay of every inbox message of each account, in id order, into the final account state.

Each message sees the state left by the previous one, so the work is a fold
per account.  Spark hash-partitions the messages by account and sorts each
partition by (account, message id); a pandas function then walks the sorted
rows once, carrying only the current account's small state, so no account's
messages are ever gathered into one array or one group in memory.  The fold
emits the state after every message; the final state of an account is the
state after its last message (a partial ``max_by`` aggregate).
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridbook.functions.common import CANCEL_TYPE_STATUSES, LIVE_OR_PENDING_STATUSES
from gridbook.operators.lifecycle import INBOX_FILE_TYPES, PATCH_FRAME, PATCH_ITEM, PATCH_MARK, PATCHABLE_COLUMNS
from gridbook.operators.ownership import OWNER_CHANGE_CODES, TARGET_CUST_PATTERN

STATE = ["status", "start_date", "end_date", "cancel_date", "utility_cancelled_flag", "suspension_status",
         "suspension_date", "dual_billing_date", "billing_type", "meter_num", "cust_id", "need_rate_change_flag", "owner_since"]
MESSAGE = ["account_action_id", "account_id", "tran_code", "response_code", "change_code", "file_type", "tran_ts",
           "effective_date", "reason", "change_value", "meter_num"]

STATE_SCHEMA = ("status string, start_date date, end_date date, cancel_date date, utility_cancelled_flag boolean, "
                "suspension_status string, suspension_date date, dual_billing_date date, billing_type string, "
                "meter_num string, cust_id bigint, need_rate_change_flag boolean, owner_since date")
OUTPUT_SCHEMA = f"account_action_id bigint, account_id bigint, tran_code string, outcome string, {STATE_SCHEMA}"

DROPPABLE = set(CANCEL_TYPE_STATUSES) | set(LIVE_OR_PENDING_STATUSES)
_ITEM = re.compile(PATCH_ITEM)
_DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def _none(v):
    return None if v is None or (isinstance(v, float) and v != v) or v is pd.NaT else v


def _add_months(d: dt.date | None, months: int) -> dt.date | None:
    if d is None:
        return None
    y, m = divmod(d.month - 1 + months, 12)
    year, month = d.year + y, m + 1
    last = (dt.date(year + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month, min(d.day, last))


def _clamp(end, start):
    return start if end is not None and start is not None and start > end else end


def _as_date(v):
    v = _none(v)
    if v is None:
        return None
    if isinstance(v, pd.Timestamp):
        return v.date()
    if isinstance(v, dt.datetime):
        return v.date()
    return v


def parse_patch_items(text: str | None) -> list[tuple[str, str]]:
    """(column, value) pairs of a patch text, quotes removed; same grammar as the Column parser."""
    out = []
    for m in _ITEM.finditer(text or ""):
        value = m.group(2)
        if value.startswith("'") and value.endswith("'"):
            value = value[1:-1]
        out.append((m.group(1), value))
    frame = _ITEM.sub(PATCH_MARK, text or "")
    return [*out, ("", frame.replace(PATCH_MARK, "").strip())] if out and not re.match(PATCH_FRAME, frame) else out


def _patch_valid(col: str, value: str) -> bool:
    kind = PATCHABLE_COLUMNS.get(col)
    if kind == "date":
        if not _DATE.match(value):
            return False
        try:
            dt.date.fromisoformat(value)
            return True
        except ValueError:
            return False
    if kind == "bigint":
        return re.fullmatch(r"-?[0-9]+", value) is not None and -(1 << 63) <= int(value) < 1 << 63
    return kind == "string"


def _owner_change_refused(s: dict, m: dict) -> bool:
    """Whether a split or merge names no new owner or no date after the last one asked for; keeps that date in ``s``."""
    target, eff, since = re.search(TARGET_CUST_PATTERN, m["change_value"] or ""), m["effective_date"], s["owner_since"]
    number = int(target.group(1)) if target else 0
    if not number or not -(1 << 63) <= number < 1 << 63 or eff is None:
        return True
    s["owner_since"] = eff if since is None else max(since, eff)
    return since is not None and eff <= since


def apply_message(s: dict, m: dict) -> str:
    """Apply one message to the state ``s`` in place and return its outcome."""
    code, rc, eff, status = m["tran_code"], m["response_code"], m["effective_date"], s["status"]
    accepted, rejected = rc == "A", rc == "R"
    if code == "ENROLL_RSP":
        if accepted and eff is not None and status in ("ENROLL_SENT", "ACTIVE"):
            s.update(status="ACTIVE", start_date=eff, end_date=_add_months(eff, 24),
                     meter_num=m["meter_num"] if m["meter_num"] is not None else s["meter_num"])
            return "PROCESSED"
        if rejected and status in ("ENROLL_SENT", "ENROLL_REJECTED_NOT_FIRST_IN"):
            s["status"] = "ENROLL_REJECTED"
            return "PROCESSED"
        return "NEEDS_REVIEW"
    if code == "DROP_REQ":
        if eff is not None and status in DROPPABLE:
            s.update(status="CANCELLED", end_date=_clamp(eff, s["start_date"]), utility_cancelled_flag=m["file_type"] != "UI")
            return "PROCESSED"
        return "NEEDS_REVIEW"
    if code == "DROP_RSP":
        if accepted and eff is not None and status in CANCEL_TYPE_STATUSES:
            s.update(status="CANCELLED", end_date=_clamp(eff, s["start_date"]))
            return "PROCESSED"
        if rejected and status not in ("CANCELLED", "CANCELLED_NO_INVOICE"):
            s["status"] = "CANCEL_REJECTED"
        return "NEEDS_REVIEW"
    if code == "HIST_RSP":
        if s.get("_commodity") == "GAS":
            if m["meter_num"] is not None:
                s["meter_num"] = m["meter_num"]
            if rejected and status in ("SENT_ESCO", "RESENT_ESCO"):
                s["status"] = "ENROLL_REJECTED"
        return "PROCESSED"
    if code == "REINSTATE_REQ":
        if eff is not None and status in DROPPABLE:
            s.update(status="ACTIVE", end_date=_add_months(s["start_date"], 24), cancel_date=None)
            return "PROCESSED"
        return "NEEDS_REVIEW"
    if code == "SUSPENSION_RSP":
        if accepted and s["suspension_status"] is not None and s["suspension_status"] != "SUSPENDED":
            s.update(suspension_status="SUSPENDED", suspension_date=eff if eff is not None else _as_date(m["tran_ts"]))
        return "PROCESSED"
    if code == "UNSUSPEND_RSP":
        if accepted and s["suspension_status"] == "SUSPENDED":
            s["suspension_status"] = "OPEN"
        return "PROCESSED"
    if code == "CHANGE_RSP":
        if m["reason"] is not None and "RATE_CHANGE_REQUIRED" in m["reason"]:
            s["need_rate_change_flag"] = True
        if accepted and m["change_code"] == "BILLING_TYPE":
            s.update(billing_type="LDC", dual_billing_date=None)
        return "PROCESSED"
    if code == "CHANGE_REQ":
        if m["change_code"] in OWNER_CHANGE_CODES and _owner_change_refused(s, m):
            return "NEEDS_REVIEW"
        items = parse_patch_items(m["change_value"])
        if m["change_value"] is not None and (not items or not all(_patch_valid(c, v) for c, v in items)):
            return "NEEDS_REVIEW"
        for col, value in items:
            if PATCHABLE_COLUMNS[col] == "date":
                s[col] = dt.date.fromisoformat(value)
            elif PATCHABLE_COLUMNS[col] == "bigint":
                s[col] = int(value)
            else:
                s[col] = value
        cols = {c for c, _ in items}
        s["end_date"] = _clamp(s["end_date"], s["start_date"])
        if "start_date" in cols and s["status"] == "ACTIVE":
            s["end_date"] = _add_months(s["start_date"], 24)
        if m["change_code"] == "BILLING_TYPE":
            s["dual_billing_date"] = eff
        return "PROCESSED"
    if code == "ADVANCE_REQ":
        s["dual_billing_date"] = eff
        return "PROCESSED"
    if code == "ENROLL_RESCIND_RSP":
        if accepted:
            s.update(status="CANCELLED", end_date=s["start_date"], utility_cancelled_flag=False)
        return "PROCESSED"
    return "LOADED"


def _fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    current, state = None, None
    for pdf in batches:
        out = []
        for row in pdf.to_dict("records"):
            acc = row["account_id"]
            if acc != current:
                current = acc
                state = {c: _none(row[f"acct_{c}"]) for c in STATE}
                for c in ("start_date", "end_date", "cancel_date", "suspension_date", "dual_billing_date", "owner_since"):
                    state[c] = _as_date(state[c])
                state["_commodity"] = _none(row["acct_commodity"])
            msg = {c: _none(row[c]) for c in MESSAGE}
            msg["effective_date"] = _as_date(msg["effective_date"])
            outcome = apply_message(state, msg)
            out.append({"account_action_id": msg["account_action_id"], "account_id": acc, "tran_code": msg["tran_code"],
                        "outcome": outcome, **{c: state[c] for c in STATE}})
        yield pd.DataFrame(out, columns=["account_action_id", "account_id", "tran_code", "outcome", *STATE])


def with_owner_since(accounts: DataFrame) -> DataFrame:
    """``accounts`` with the day since which the current owner has held each, unless a replay has already left it there."""
    known = "owner_since" in accounts.columns
    return accounts if known else accounts.withColumn("owner_since", F.coalesce("start_date", "verif_date"))


def replay_steps(account_actions: DataFrame, accounts: DataFrame, partitions: int | None = None) -> DataFrame:
    """State after each inbox message, per account in message-id order."""
    msgs = account_actions.where((F.col("status") == "LOADED") & F.col("file_type").isin(*INBOX_FILE_TYPES)
                                 & F.col("account_id").isNotNull()).select(*MESSAGE)
    acct = with_owner_since(accounts).select("account_id", F.col("commodity").alias("acct_commodity"),
                           *[F.col(c).alias(f"acct_{c}") for c in STATE])
    joined = msgs.join(acct, "account_id")
    parts = (joined.repartition(partitions, "account_id") if partitions else joined.repartition("account_id"))
    ordered = parts.sortWithinPartitions("account_id", "account_action_id")
    return ordered.mapInPandas(_fold, OUTPUT_SCHEMA)


def action_replay(account_actions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Final state of every account that has inbox messages, with counts of applied and reviewed messages."""
    steps = replay_steps(account_actions, accounts)
    final = steps.groupBy("account_id").agg(
        F.max_by(F.struct(*STATE), "account_action_id").alias("s"),
        F.sum((F.col("outcome") == "PROCESSED").cast("int")).alias("messages_processed"),
        F.sum((F.col("outcome") == "NEEDS_REVIEW").cast("int")).alias("messages_review"),
        F.sum((F.col("outcome") == "LOADED").cast("int")).alias("messages_unhandled"))
    return final.select("account_id", *[F.col(f"s.{c}").alias(c) for c in STATE],
                        "messages_processed", "messages_review", "messages_unhandled")
