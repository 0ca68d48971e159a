"""Inbound utility messages and the account lifecycle.

Messages loaded from utility files, the portal or the UI wait in the inbox
(status LOADED).  Each handler applies one message type to the state of its
account and stamps the message PROCESSED or NEEDS_REVIEW.  The single-message
handlers below are Column expressions over (message, account) rows, so a whole
inbox is handled by one projection after one join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridbook.functions.common import CANCEL_TYPE_STATUSES, LIVE_OR_PENDING_STATUSES, bounded_broadcast

INBOX_FILE_TYPES = ("FROM_UTILITY", "FROM_PORTAL", "UI")
ACCOUNT_STATE = ["status", "start_date", "end_date", "cancel_date", "utility_cancelled_flag", "suspension_status",
                 "suspension_date", "dual_billing_date", "billing_type", "meter_num", "cust_id", "commodity"]


def _processed() -> Column:
    return F.lit("PROCESSED")


def _review() -> Column:
    return F.lit("NEEDS_REVIEW")


def loaded_inbound(account_actions: DataFrame) -> DataFrame:
    """Messages waiting to be applied: LOADED and not sent by us."""
    return account_actions.where((F.col("status") == "LOADED") & F.col("file_type").isin(*INBOX_FILE_TYPES))


def inbox(account_actions: DataFrame, accounts: DataFrame, tran_code: str | None = None) -> DataFrame:
    """Inbox messages joined to their account's input state (columns prefixed ``acct_``).

    The message type filter is applied before the join, so each handler only
    shuffles its own messages.
    """
    msgs = loaded_inbound(account_actions)
    if tran_code is not None:
        msgs = msgs.where(F.col("tran_code") == tran_code)
    acct = accounts.select("account_id", *[F.col(c).alias(f"acct_{c}") for c in ACCOUNT_STATE + ["account_num"]])
    return msgs.join(acct, "account_id")


def reason_key(reason: Column, account_num: Column) -> Column:
    """Reason text without the account number, underscores as spaces, trimmed (NULL stays NULL)."""
    return F.trim(F.replace(F.replace(reason, account_num, F.lit("")), F.lit("_"), F.lit(" ")))


def action_inbox(account_actions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Loaded inbound messages with their account status and normalised reason."""
    df = inbox(account_actions, accounts)
    return df.select("account_action_id", "account_id", "tran_code", F.col("acct_status").alias("account_status"),
                     reason_key(F.col("reason"), F.col("acct_account_num")).alias("reason_key"))


_INBOX_SQL = """
inbox AS (
  SELECT x.*, a.status AS acct_status, a.start_date AS acct_start_date, a.end_date AS acct_end_date,
         a.cancel_date AS acct_cancel_date, a.utility_cancelled_flag AS acct_utility_cancelled_flag,
         a.suspension_status AS acct_suspension_status, a.suspension_date AS acct_suspension_date,
         a.dual_billing_date AS acct_dual_billing_date, a.billing_type AS acct_billing_type,
         a.meter_num AS acct_meter_num, a.commodity AS acct_commodity, a.account_num AS acct_account_num
  FROM account_actions x JOIN accounts a ON a.account_id = x.account_id
  WHERE x.status = 'LOADED' AND x.file_type IN ('FROM_UTILITY', 'FROM_PORTAL', 'UI')
)"""

ACTION_INBOX_SQL = f"""
WITH {_INBOX_SQL}
SELECT account_action_id, account_id, tran_code, acct_status AS account_status,
       trim(replace(replace(reason, acct_account_num, ''), '_', ' ')) AS reason_key
FROM inbox
"""


# --- enrolment responses ----------------------------------------------------------

def _accepted() -> Column:
    return F.coalesce(F.col("response_code") == "A", F.lit(False))


def _rejected() -> Column:
    return F.coalesce(F.col("response_code") == "R", F.lit(False))


def _in(col: str, values) -> Column:
    return F.coalesce(F.col(col).isin(*values), F.lit(False))


def clamp_end(end: Column, start: Column) -> Column:
    """End date raised to the start date when earlier; a NULL end stays NULL."""
    return F.when(end.isNotNull() & start.isNotNull() & (start > end), start).otherwise(end)


def action_enroll_response(account_actions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Enrolment responses: activate for two years on acceptance, reject otherwise."""
    df = inbox(account_actions, accounts, "ENROLL_RSP")
    eff = F.col("effective_date")
    activate = _accepted() & eff.isNotNull() & _in("acct_status", ("ENROLL_SENT", "ACTIVE"))
    reject = _rejected() & _in("acct_status", ("ENROLL_SENT", "ENROLL_REJECTED_NOT_FIRST_IN"))
    return df.select(
        "account_action_id", "account_id",
        F.when(activate, F.lit("ACTIVE")).when(reject, F.lit("ENROLL_REJECTED")).otherwise(F.col("acct_status")).alias("new_status"),
        F.when(activate, eff).otherwise(F.col("acct_start_date")).alias("start_date"),
        F.when(activate, F.add_months(eff, 24)).otherwise(F.col("acct_end_date")).alias("end_date"),
        F.when(activate | reject, _processed()).otherwise(_review()).alias("outcome"))


ACTION_ENROLL_RESPONSE_SQL = f"""
WITH {_INBOX_SQL}, f AS (
  SELECT *, response_code = 'A' AND effective_date IS NOT NULL AND acct_status IN ('ENROLL_SENT', 'ACTIVE') AS act,
            response_code = 'R' AND acct_status IN ('ENROLL_SENT', 'ENROLL_REJECTED_NOT_FIRST_IN') AS rej
  FROM inbox WHERE tran_code = 'ENROLL_RSP')
SELECT account_action_id, account_id,
       CASE WHEN act THEN 'ACTIVE' WHEN rej THEN 'ENROLL_REJECTED' ELSE acct_status END AS new_status,
       CASE WHEN act THEN effective_date ELSE acct_start_date END AS start_date,
       CASE WHEN act THEN CAST(effective_date + INTERVAL 24 MONTH AS DATE) ELSE acct_end_date END AS end_date,
       CASE WHEN act OR rej THEN 'PROCESSED' ELSE 'NEEDS_REVIEW' END AS outcome
FROM f
"""


# --- drops ------------------------------------------------------------------------------

DROPPABLE = CANCEL_TYPE_STATUSES + LIVE_OR_PENDING_STATUSES


def action_drop_request(account_actions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Drop requests from the utility or the UI cancel the account on the effective date."""
    df = inbox(account_actions, accounts, "DROP_REQ")
    eff = F.col("effective_date")
    ok = eff.isNotNull() & _in("acct_status", DROPPABLE)
    return df.select(
        "account_action_id", "account_id",
        F.when(ok, F.lit("CANCELLED")).otherwise(F.col("acct_status")).alias("new_status"),
        F.when(ok, clamp_end(eff, F.col("acct_start_date"))).otherwise(F.col("acct_end_date")).alias("end_date"),
        F.when(ok, F.col("file_type") != "UI").otherwise(F.col("acct_utility_cancelled_flag")).alias("utility_cancelled"),
        F.when(ok, _processed()).otherwise(_review()).alias("outcome"))


_DROPPABLE_SQL = "('CANCEL_PENDING', 'CANCEL_SENT', 'CANCELLED', 'CANCELLED_NO_INVOICE', 'CANCEL_REJECTED', " \
                 "'ACTIVE', 'ENROLL_SENT', 'SENT_ESCO', 'RESENT_ESCO', 'HOLD')"
_CANCEL_TYPE_SQL = "('CANCEL_PENDING', 'CANCEL_SENT', 'CANCELLED', 'CANCELLED_NO_INVOICE', 'CANCEL_REJECTED')"

ACTION_DROP_REQUEST_SQL = f"""
WITH {_INBOX_SQL}, f AS (
  SELECT *, effective_date IS NOT NULL AND coalesce(acct_status IN {_DROPPABLE_SQL}, false) AS ok
  FROM inbox WHERE tran_code = 'DROP_REQ')
SELECT account_action_id, account_id,
       CASE WHEN ok THEN 'CANCELLED' ELSE acct_status END AS new_status,
       CASE WHEN ok THEN (CASE WHEN acct_start_date > effective_date THEN acct_start_date ELSE effective_date END)
            ELSE acct_end_date END AS end_date,
       CASE WHEN ok THEN file_type <> 'UI' ELSE acct_utility_cancelled_flag END AS utility_cancelled,
       CASE WHEN ok THEN 'PROCESSED' ELSE 'NEEDS_REVIEW' END AS outcome
FROM f
"""


def action_drop_response(account_actions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Drop responses confirm a cancellation (accepted) or refuse it (rejected)."""
    df = inbox(account_actions, accounts, "DROP_RSP")
    eff = F.col("effective_date")
    confirm = _accepted() & eff.isNotNull() & _in("acct_status", CANCEL_TYPE_STATUSES)
    refuse = _rejected()
    keep_status = _in("acct_status", ("CANCELLED", "CANCELLED_NO_INVOICE"))
    status = (F.when(confirm, F.lit("CANCELLED"))
              .when(refuse & ~keep_status, F.lit("CANCEL_REJECTED"))
              .otherwise(F.col("acct_status")))
    return df.select(
        "account_action_id", "account_id", status.alias("new_status"),
        F.when(confirm, clamp_end(eff, F.col("acct_start_date"))).otherwise(F.col("acct_end_date")).alias("end_date"),
        F.when(confirm, _processed()).otherwise(_review()).alias("outcome"))


ACTION_DROP_RESPONSE_SQL = f"""
WITH {_INBOX_SQL}, f AS (
  SELECT *, response_code = 'A' AND effective_date IS NOT NULL AND coalesce(acct_status IN {_CANCEL_TYPE_SQL}, false) AS ok,
            coalesce(response_code = 'R', false) AS rej
  FROM inbox WHERE tran_code = 'DROP_RSP')
SELECT account_action_id, account_id,
       CASE WHEN ok THEN 'CANCELLED'
            WHEN rej AND NOT coalesce(acct_status IN ('CANCELLED', 'CANCELLED_NO_INVOICE'), false) THEN 'CANCEL_REJECTED'
            ELSE acct_status END AS new_status,
       CASE WHEN ok THEN (CASE WHEN acct_start_date > effective_date THEN acct_start_date ELSE effective_date END)
            ELSE acct_end_date END AS end_date,
       CASE WHEN ok THEN 'PROCESSED' ELSE 'NEEDS_REVIEW' END AS outcome
FROM f
"""


# --- history, reinstatement, suspension ---------------------------------------------------

def action_history_response(account_actions: DataFrame, accounts: DataFrame) -> DataFrame:
    """History responses store the gas meter and reject pending gas enrolments the utility refused."""
    df = inbox(account_actions, accounts, "HIST_RSP")
    gas = F.coalesce(F.col("acct_commodity") == "GAS", F.lit(False))
    reject = gas & _rejected() & _in("acct_status", ("SENT_ESCO", "RESENT_ESCO"))
    return df.select(
        "account_action_id", "account_id",
        F.when(reject, F.lit("ENROLL_REJECTED")).otherwise(F.col("acct_status")).alias("new_status"),
        F.when(gas, F.coalesce("meter_num", "acct_meter_num")).otherwise(F.col("acct_meter_num")).alias("meter_num"),
        _processed().alias("outcome"))


ACTION_HISTORY_RESPONSE_SQL = f"""
WITH {_INBOX_SQL}
SELECT account_action_id, account_id,
       CASE WHEN acct_commodity = 'GAS' AND response_code = 'R' AND acct_status IN ('SENT_ESCO', 'RESENT_ESCO')
            THEN 'ENROLL_REJECTED' ELSE acct_status END AS new_status,
       CASE WHEN acct_commodity = 'GAS' THEN coalesce(meter_num, acct_meter_num) ELSE acct_meter_num END AS meter_num,
       'PROCESSED' AS outcome
FROM inbox WHERE tran_code = 'HIST_RSP'
"""


def action_reinstate(account_actions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Reinstatement requests reactivate the account for two years from its start and clear the cancellation."""
    df = inbox(account_actions, accounts, "REINSTATE_REQ")
    ok = F.col("effective_date").isNotNull() & _in("acct_status", DROPPABLE)
    return df.select(
        "account_action_id", "account_id",
        F.when(ok, F.lit("ACTIVE")).otherwise(F.col("acct_status")).alias("new_status"),
        F.when(ok, F.add_months("acct_start_date", 24)).otherwise(F.col("acct_end_date")).alias("end_date"),
        F.when(ok, F.lit(None).cast("date")).otherwise(F.col("acct_cancel_date")).alias("cancel_date"),
        F.when(ok, _processed()).otherwise(_review()).alias("outcome"))


ACTION_REINSTATE_SQL = f"""
WITH {_INBOX_SQL}, f AS (
  SELECT *, effective_date IS NOT NULL AND coalesce(acct_status IN {_DROPPABLE_SQL}, false) AS ok
  FROM inbox WHERE tran_code = 'REINSTATE_REQ')
SELECT account_action_id, account_id, CASE WHEN ok THEN 'ACTIVE' ELSE acct_status END AS new_status,
       CASE WHEN ok THEN CAST(acct_start_date + INTERVAL 24 MONTH AS DATE) ELSE acct_end_date END AS end_date,
       CASE WHEN ok THEN NULL ELSE acct_cancel_date END AS cancel_date,
       CASE WHEN ok THEN 'PROCESSED' ELSE 'NEEDS_REVIEW' END AS outcome
FROM f
"""


def action_suspend(account_actions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accepted suspension responses suspend supply on the effective date (else the message date)."""
    df = inbox(account_actions, accounts, "SUSPENSION_RSP")
    ok = _accepted() & F.coalesce(F.col("acct_suspension_status") != "SUSPENDED", F.lit(False))
    return df.select(
        "account_action_id", "account_id",
        F.when(ok, F.lit("SUSPENDED")).otherwise(F.col("acct_suspension_status")).alias("suspension_status"),
        F.when(ok, F.coalesce("effective_date", F.to_date("tran_ts"))).otherwise(F.col("acct_suspension_date")).alias("suspension_date"),
        _processed().alias("outcome"))


ACTION_SUSPEND_SQL = f"""
WITH {_INBOX_SQL}, f AS (
  SELECT *, coalesce(response_code = 'A' AND acct_suspension_status <> 'SUSPENDED', false) AS ok
  FROM inbox WHERE tran_code = 'SUSPENSION_RSP')
SELECT account_action_id, account_id, CASE WHEN ok THEN 'SUSPENDED' ELSE acct_suspension_status END AS suspension_status,
       CASE WHEN ok THEN coalesce(effective_date, CAST(tran_ts AS DATE)) ELSE acct_suspension_date END AS suspension_date,
       'PROCESSED' AS outcome
FROM f
"""


def action_unsuspend(account_actions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accepted unsuspension responses reopen a suspended supply; the suspension date stays."""
    df = inbox(account_actions, accounts, "UNSUSPEND_RSP")
    ok = _accepted() & F.coalesce(F.col("acct_suspension_status") == "SUSPENDED", F.lit(False))
    return df.select(
        "account_action_id", "account_id",
        F.when(ok, F.lit("OPEN")).otherwise(F.col("acct_suspension_status")).alias("suspension_status"),
        F.col("acct_suspension_date").alias("suspension_date"), _processed().alias("outcome"))


ACTION_UNSUSPEND_SQL = f"""
WITH {_INBOX_SQL}
SELECT account_action_id, account_id,
       CASE WHEN response_code = 'A' AND acct_suspension_status = 'SUSPENDED' THEN 'OPEN' ELSE acct_suspension_status END
         AS suspension_status,
       acct_suspension_date AS suspension_date, 'PROCESSED' AS outcome
FROM inbox WHERE tran_code = 'UNSUSPEND_RSP'
"""


# --- changes ---------------------------------------------------------------------------

def action_change_response(account_actions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Change responses raise rate or tax resend flags; an accepted billing-type change sets LDC billing."""
    df = inbox(account_actions, accounts, "CHANGE_RSP")
    billing = _accepted() & F.coalesce(F.col("change_code") == "BILLING_TYPE", F.lit(False))
    return df.select(
        "account_action_id", "account_id",
        F.coalesce(F.col("reason").contains("RATE_CHANGE_REQUIRED"), F.lit(False)).alias("need_rate_change"),
        F.coalesce(F.col("reason").contains("TAX_CHANGE_REQUIRED"), F.lit(False)).alias("need_tax_change"),
        F.when(billing, F.lit("LDC")).otherwise(F.col("acct_billing_type")).alias("billing_type"),
        F.when(billing, F.lit(None).cast("date")).otherwise(F.col("acct_dual_billing_date")).alias("dual_billing_date"),
        _processed().alias("outcome"))


ACTION_CHANGE_RESPONSE_SQL = f"""
WITH {_INBOX_SQL}, f AS (
  SELECT *, coalesce(response_code = 'A' AND change_code = 'BILLING_TYPE', false) AS bt FROM inbox WHERE tran_code = 'CHANGE_RSP')
SELECT account_action_id, account_id,
       coalesce(contains(reason, 'RATE_CHANGE_REQUIRED'), false) AS need_rate_change,
       coalesce(contains(reason, 'TAX_CHANGE_REQUIRED'), false) AS need_tax_change,
       CASE WHEN bt THEN 'LDC' ELSE acct_billing_type END AS billing_type,
       CASE WHEN bt THEN NULL ELSE acct_dual_billing_date END AS dual_billing_date,
       'PROCESSED' AS outcome
FROM f
"""

# Account columns a change request may patch, with the type each value must convert to.
PATCHABLE_COLUMNS = {"start_date": "date", "end_date": "date", "meter_num": "string", "billing_type": "string",
                     "cust_id": "bigint"}
# One patch item: [column] = 'quoted text' or a bare number.
PATCH_ITEM = r"\[([^\]]*)\]\s*=\s*('[^']*'|-?[0-9]+(\.[0-9]+)?)"
# What may stand around the items, once each of them is replaced by the mark: commas in between.
PATCH_MARK = "\u0001"
PATCH_FRAME = rf"^[\s,;]*{PATCH_MARK}(\s*,[\s,]*{PATCH_MARK})*[\s,;]*$"


def parse_patch(change_value: Column) -> Column:
    """Array of (column_name, new_value) structs of a patch text; empty when no item is well formed.

    Text left over beside well-formed items comes last, without a column name, so that no malformed item is lost;
    so does the text between items that no comma separates.
    """
    items = F.regexp_extract_all(change_value, F.lit(PATCH_ITEM), 0)
    frame = F.regexp_replace(change_value, PATCH_ITEM, PATCH_MARK)
    rest = F.trim(F.replace(frame, F.lit(PATCH_MARK), F.lit("")))
    malformed = F.array(F.struct(F.lit(None).cast("string").alias("column_name"), rest.alias("new_value")))
    parsed = F.transform(items, lambda it: F.struct(
        F.regexp_extract(it, r"^\[([^\]]*)\]", 1).alias("column_name"),
        F.regexp_replace(F.regexp_extract(it, r"=\s*(.*)$", 1), r"^'(.*)'$", "$1").alias("new_value")))
    return F.when((F.size(items) > 0) & ~frame.rlike(PATCH_FRAME), F.concat(parsed, malformed)).otherwise(parsed)


def patch_value_valid(column_name: Column, new_value: Column) -> Column:
    """The column is on the allow-list and the value converts to its type."""
    is_date = new_value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(new_value, "yyyy-MM-dd").isNotNull()
    is_int = new_value.rlike(r"^-?[0-9]+$") & new_value.try_cast("bigint").isNotNull()
    return F.coalesce(
        F.when(column_name.isin("start_date", "end_date"), is_date)
        .when(column_name == "cust_id", is_int)
        .when(column_name.isin("meter_num", "billing_type"), F.lit(True))
        .otherwise(F.lit(False)), F.lit(False))


def action_change_request(account_actions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Column patches of change requests, validated against the allow-list; any bad item sends the message to review."""
    df = inbox(account_actions, accounts, "CHANGE_REQ").where(F.col("change_value").isNotNull())
    items = parse_patch(F.col("change_value"))
    none = F.array(F.struct(F.lit(None).cast("string").alias("column_name"), F.lit(None).cast("string").alias("new_value")))
    rows = df.select("account_action_id", F.explode(F.when(F.size(items) > 0, items).otherwise(none)).alias("p"))
    rows = rows.select("account_action_id", "p.column_name", "p.new_value",
                       patch_value_valid(F.col("p.column_name"), F.col("p.new_value")).alias("valid"))
    bad = rows.groupBy("account_action_id").agg(F.min(F.col("valid").cast("int")).alias("_all_ok"))
    return (rows.join(bad, "account_action_id")
            .withColumn("outcome", F.when(F.col("_all_ok") == 1, _processed()).otherwise(_review())).drop("_all_ok"))


ACTION_CHANGE_REQUEST_SQL = f"""
WITH {_INBOX_SQL}, m AS (
  SELECT account_action_id, regexp_extract_all(change_value, '\\[([^\\]]*)\\]\\s*=\\s*(''[^'']*''|-?[0-9]+(\\.[0-9]+)?)') AS items,
         regexp_replace(regexp_replace(change_value, '\\[([^\\]]*)\\]\\s*=\\s*(''[^'']*''|-?[0-9]+(\\.[0-9]+)?)', '', 'g'), '^[\\s,;]+|[\\s,;]+$', '', 'g') AS rest
  FROM inbox WHERE tran_code = 'CHANGE_REQ' AND change_value IS NOT NULL
), r AS (
  SELECT account_action_id, regexp_extract(it, '^\\[([^\\]]*)\\]', 1) AS column_name,
         regexp_replace(regexp_extract(it, '=\\s*(.*)$', 1), '^''(.*)''$', '\\1') AS new_value
  FROM (SELECT account_action_id, unnest(items) AS it FROM m WHERE len(items) > 0)
  UNION ALL SELECT account_action_id, NULL, NULL FROM m WHERE len(items) = 0
  UNION ALL SELECT account_action_id, NULL, rest FROM m WHERE len(items) > 0 AND rest <> ''
), v AS (
  SELECT *, coalesce(CASE WHEN column_name IN ('start_date', 'end_date')
                               THEN regexp_full_match(new_value, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(new_value AS DATE) IS NOT NULL
                          WHEN column_name = 'cust_id' THEN regexp_full_match(new_value, '-?[0-9]+') AND TRY_CAST(new_value AS BIGINT) IS NOT NULL
                          WHEN column_name IN ('meter_num', 'billing_type') THEN true ELSE false END, false) AS valid
  FROM r
)
SELECT account_action_id, column_name, new_value, valid,
       CASE WHEN bool_and(valid) OVER (PARTITION BY account_action_id) THEN 'PROCESSED' ELSE 'NEEDS_REVIEW' END AS outcome
FROM v
"""


def action_advance(account_actions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Advance requests set the dual-billing date to the effective date."""
    df = inbox(account_actions, accounts, "ADVANCE_REQ")
    return df.select("account_action_id", "account_id", F.col("effective_date").alias("dual_billing_date"),
                     _processed().alias("outcome"))


ACTION_ADVANCE_SQL = f"""
WITH {_INBOX_SQL}
SELECT account_action_id, account_id, effective_date AS dual_billing_date, 'PROCESSED' AS outcome
FROM inbox WHERE tran_code = 'ADVANCE_REQ'
"""


def action_rescind_response(account_actions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accepted rescind responses cancel the account before supply starts."""
    df = inbox(account_actions, accounts, "ENROLL_RESCIND_RSP")
    ok = _accepted()
    return df.select(
        "account_action_id", "account_id",
        F.when(ok, F.lit("CANCELLED")).otherwise(F.col("acct_status")).alias("new_status"),
        F.when(ok, F.col("acct_start_date")).otherwise(F.col("acct_end_date")).alias("end_date"),
        F.when(ok, F.lit(False)).otherwise(F.col("acct_utility_cancelled_flag")).alias("utility_cancelled"),
        _processed().alias("outcome"))


ACTION_RESCIND_RESPONSE_SQL = f"""
WITH {_INBOX_SQL}
SELECT account_action_id, account_id,
       CASE WHEN response_code = 'A' THEN 'CANCELLED' ELSE acct_status END AS new_status,
       CASE WHEN response_code = 'A' THEN acct_start_date ELSE acct_end_date END AS end_date,
       CASE WHEN response_code = 'A' THEN false ELSE acct_utility_cancelled_flag END AS utility_cancelled,
       'PROCESSED' AS outcome
FROM inbox WHERE tran_code = 'ENROLL_RESCIND_RSP'
"""


# --- supply periods ---------------------------------------------------------------------

def service_period_events(account_actions: DataFrame) -> DataFrame:
    """Supply start and end boundaries from dated inbound messages, whatever the account status."""
    return supply_boundaries(account_actions.where(F.col("status") == "LOADED"))


def supply_boundaries(messages: DataFrame) -> DataFrame:
    """The supply boundary that each dated inbound message stands for, whatever the message's own status."""
    df = messages.where((F.col("file_type") != "TO_UTILITY") & F.col("effective_date").isNotNull() & F.col("account_id").isNotNull())
    code, acc = F.col("tran_code"), _accepted()
    cc = F.col("change_code")
    start = (((code == "ENROLL_RSP") & acc) | (code == "REINSTATE_REQ")
             | ((code == "CHANGE_REQ") & F.coalesce(cc == "START_DATE", F.lit(False))))
    end = (((code == "DROP_RSP") & acc) | (code == "DROP_REQ")
           | ((code == "CHANGE_REQ") & F.coalesce(cc == "END_DATE", F.lit(False))))
    return (df.where(start | end)
            .select("account_action_id", "account_id", F.col("effective_date").alias("event_date"),
                    start.alias("start_flag"), (code == "CHANGE_REQ").alias("change_flag")))


SERVICE_PERIOD_EVENTS_SQL = """
WITH m AS (
  SELECT *, (tran_code = 'ENROLL_RSP' AND response_code = 'A') OR tran_code = 'REINSTATE_REQ'
            OR (tran_code = 'CHANGE_REQ' AND change_code = 'START_DATE') AS s,
            (tran_code = 'DROP_RSP' AND response_code = 'A') OR tran_code = 'DROP_REQ'
            OR (tran_code = 'CHANGE_REQ' AND change_code = 'END_DATE') AS e
  FROM account_actions
  WHERE status = 'LOADED' AND file_type <> 'TO_UTILITY' AND effective_date IS NOT NULL AND account_id IS NOT NULL
)
SELECT account_action_id, account_id, effective_date AS event_date, coalesce(s, false) AS start_flag,
       tran_code = 'CHANGE_REQ' AS change_flag
FROM m WHERE coalesce(s, false) OR coalesce(e, false)
"""


# --- correlation of responses with requests ---------------------------------------------------

def action_correlate(account_actions: DataFrame, accounts: DataFrame, market_settings: DataFrame) -> DataFrame:
    """Messages answered by an inbound response with the same tracking number; the newest response wins.

    The market decides whether the request or the sub tracking number is
    compared.  Responses are reduced to their two highest ids per (account,
    number kind, number), and every message is matched on both number kinds
    at once, so no message needs its account's settings and the lookup side
    holds one row per tracking number.
    """
    settings = bounded_broadcast(market_settings.select("esco_code", "utility_code", "commodity", "sub_tracking_flag"), 10_000)
    acct = accounts.select("account_id", "esco_code", "utility_code", "commodity").join(
        settings, ["esco_code", "utility_code", "commodity"], "left")
    resp = (account_actions.where((F.col("status") == "LOADED") & (F.col("file_type") != "TO_UTILITY")
                                  & F.col("tran_code").endswith("_RSP"))
            .join(acct.select("account_id", "sub_tracking_flag"), "account_id"))
    sub = F.coalesce(F.col("sub_tracking_flag"), F.lit(False))
    resp = resp.select("account_id", "account_action_id",
                       F.when(sub, F.lit("SUB")).otherwise(F.lit("REQ")).alias("kind"),
                       F.when(sub, F.col("sub_tracking_num")).otherwise(F.col("request_tracking_num")).alias("tracking"))
    top = (resp.where(F.col("tracking").isNotNull()).groupBy("account_id", "kind", "tracking")
           .agg(F.max("account_action_id").alias("r1")))
    second = (resp.join(top, ["account_id", "kind", "tracking"]).where(F.col("account_action_id") < F.col("r1"))
              .groupBy("account_id", "kind", "tracking").agg(F.max("account_action_id").alias("r2")))
    keys = top.join(second, ["account_id", "kind", "tracking"], "left")
    msgs = account_actions.select(
        "account_action_id", "account_id",
        F.explode(F.array(F.struct(F.lit("REQ").alias("kind"), F.col("request_tracking_num").alias("tracking")),
                          F.struct(F.lit("SUB").alias("kind"), F.col("sub_tracking_num").alias("tracking")))).alias("t"))
    msgs = msgs.select("account_action_id", "account_id", "t.kind", "t.tracking").where(F.col("tracking").isNotNull())
    linked = msgs.join(keys, ["account_id", "kind", "tracking"])
    winner = F.when(F.col("r1") != F.col("account_action_id"), F.col("r1")).otherwise(F.col("r2"))
    return (linked.select("account_action_id", winner.alias("response_action_id")).where(F.col("response_action_id").isNotNull())
            .groupBy("account_action_id").agg(F.max("response_action_id").alias("response_action_id"))
            .withColumn("new_status", F.lit("RESPONDED_TO")))


ACTION_CORRELATE_SQL = """
WITH acct AS (
  SELECT a.account_id, coalesce(s.sub_tracking_flag, false) AS sub FROM accounts a
  LEFT JOIN market_settings s ON s.esco_code = a.esco_code AND s.utility_code = a.utility_code
   AND s.commodity = a.commodity
), r AS (
  SELECT x.account_action_id, x.account_id, acct.sub,
         CASE WHEN acct.sub THEN x.sub_tracking_num ELSE x.request_tracking_num END AS tracking
  FROM account_actions x JOIN acct ON acct.account_id = x.account_id
  WHERE x.status = 'LOADED' AND x.file_type <> 'TO_UTILITY' AND x.tran_code LIKE '%\\_RSP' ESCAPE '\\'
), l AS (
  SELECT y.account_action_id, max(r.account_action_id) AS response_action_id
  FROM r JOIN account_actions y ON y.account_id = r.account_id AND y.account_action_id <> r.account_action_id
   AND r.tracking = CASE WHEN r.sub THEN y.sub_tracking_num ELSE y.request_tracking_num END
  GROUP BY y.account_action_id
)
SELECT account_action_id, response_action_id, 'RESPONDED_TO' AS new_status FROM l
"""
