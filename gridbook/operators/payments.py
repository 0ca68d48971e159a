"""Invoices, credits, payments and direct debits.

The collection job finds invoices due around the run date on accounts with an
active bank, spends each account's unapplied credits on them, and collects the
rest with one direct debit per customer and mandate.  Payment and bank
transaction posting validate requests by type and emit the rows to append.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridbook.functions.common import DEFAULT_AS_OF, MONEY, as_of_date, as_of_ts, error_list
from gridbook.functions.ids import new_ids
from gridbook.operators.mandates import active_bank_for_account, active_mandates


def _money(c: Column) -> Column:
    return c.cast(MONEY)


# --- balances -----------------------------------------------------------------

def overdue_invoices(account_invoice: DataFrame, payment_lines: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Overdue invoices with ``open``, the total net of the customer's PAID payments on them.

    Payments are aggregated per invoice before the join (map-side partial
    sums), so the join sees at most one payment row per invoice.
    """
    paid = (payment_lines.where((F.col("payment_status") == "PAID") & F.col("account_invoice_id").isNotNull())
            .groupBy("account_invoice_id", "cust_id").agg(F.sum("payment_amount").alias("paid")))
    inv = account_invoice.where(
        (F.col("due_date") < as_of_date(as_of))
        & (F.col("payment_status").isNull() | ~F.col("payment_status").isin("PAID", "CANCEL_REBILL")))
    df = inv.select("account_invoice_id", "cust_id", "account_id", "certified_receipt_date", "total_amount").join(
        paid, ["account_invoice_id", "cust_id"], "left")
    return df.withColumn("open", F.col("total_amount") - F.coalesce("paid", F.lit(0)))


def overdue_balance(account_invoice: DataFrame, payment_lines: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per customer: what is open on overdue invoices."""
    df = overdue_invoices(account_invoice, payment_lines, as_of)
    return (df.where(F.col("open") != 0).groupBy("cust_id")
            .agg(_money(F.sum("open")).alias("balance")))


OVERDUE_BALANCE_SQL = """
WITH paid AS (
  SELECT account_invoice_id, cust_id, sum(payment_amount) AS paid FROM payment_lines
  WHERE payment_status = 'PAID' AND account_invoice_id IS NOT NULL GROUP BY 1, 2
), inv AS (
  SELECT i.cust_id, i.total_amount - coalesce(p.paid, 0) AS open
  FROM account_invoice i LEFT JOIN paid p ON p.account_invoice_id = i.account_invoice_id AND p.cust_id = i.cust_id
  WHERE i.due_date < DATE '2025-01-09' AND (i.payment_status IS NULL OR i.payment_status NOT IN ('PAID', 'CANCEL_REBILL'))
)
SELECT cust_id, CAST(sum(open) AS DECIMAL(18,2)) AS balance FROM inv WHERE open <> 0 GROUP BY cust_id
"""


# --- invoices to collect ------------------------------------------------------

def invoices_due(account_invoice: DataFrame, payment_lines: DataFrame, account_bank_contract: DataFrame,
                 bank_contract: DataFrame, banks: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Unpaid invoices due from the day before to two days after the run date, on accounts with an active bank.

    open_amount = total - payments that are NEW, PENDING or PAID.  The total
    must also exceed the sum of all payments, so a failed full debit is not
    collected again.
    """
    today = as_of_date(as_of)
    due = F.coalesce("override_due_date", "due_date")
    inv = account_invoice.where(F.col("payment_status").isNull() & due.between(F.date_sub(today, 1), F.date_add(today, 2)))
    sums = (payment_lines.where(F.col("account_invoice_id").isNotNull()).groupBy("account_invoice_id")
            .agg(F.sum(F.when(F.col("payment_status").isin("NEW", "PENDING", "PAID"), F.col("payment_amount"))).alias("pending"),
                 F.sum("payment_amount").alias("all_paid")))
    bank = active_bank_for_account(account_bank_contract, bank_contract, banks, n=1)
    df = (inv.select("account_invoice_id", "cust_id", "account_id", "total_amount")
          .join(bank, "account_id").join(sums, "account_invoice_id", "left"))
    pending = F.coalesce("pending", F.lit(0))
    return (df.where((F.col("total_amount") > pending) & (F.col("total_amount") > F.coalesce("all_paid", F.lit(0))))
            .select("account_invoice_id", "cust_id", "account_id", "bank_id", "bank_contract_id",
                    _money(F.col("total_amount") - pending).alias("open_amount")))


_ACTIVE_BANK_CTE = """
ab AS (
  SELECT account_id, min(bank_id) AS bank_id FROM (
    SELECT l.account_id, m.bank_id FROM account_bank_contract l
    JOIN bank_contract m ON m.bank_contract_id = l.bank_contract_id
    JOIN banks b ON b.bank_id = m.bank_id
    WHERE l.active_flag AND m.status = 'ACTIVE' AND m.end_date IS NULL AND b.status = 'ACTIVE') GROUP BY account_id
), abm AS (
  SELECT ab.account_id, ab.bank_id, min(m.bank_contract_id) AS bank_contract_id FROM ab
  JOIN account_bank_contract l ON l.account_id = ab.account_id AND l.active_flag
  JOIN bank_contract m ON m.bank_contract_id = l.bank_contract_id AND m.bank_id = ab.bank_id
   AND m.status = 'ACTIVE' AND m.end_date IS NULL
  GROUP BY 1, 2
)"""

INVOICES_DUE_SQL = f"""
WITH {_ACTIVE_BANK_CTE}, s AS (
  SELECT account_invoice_id,
         coalesce(sum(CASE WHEN payment_status IN ('NEW', 'PENDING', 'PAID') THEN payment_amount END), 0) AS pending,
         coalesce(sum(payment_amount), 0) AS all_paid
  FROM payment_lines WHERE account_invoice_id IS NOT NULL GROUP BY 1
)
SELECT i.account_invoice_id, i.cust_id, i.account_id, abm.bank_id, abm.bank_contract_id,
       CAST(i.total_amount - coalesce(s.pending, 0) AS DECIMAL(18,2)) AS open_amount
FROM account_invoice i JOIN abm ON abm.account_id = i.account_id
LEFT JOIN s ON s.account_invoice_id = i.account_invoice_id
WHERE i.payment_status IS NULL
  AND coalesce(i.override_due_date, i.due_date) BETWEEN DATE '2025-01-08' AND DATE '2025-01-11'
  AND i.total_amount > coalesce(s.pending, 0) AND i.total_amount > coalesce(s.all_paid, 0)
"""


# --- credits ------------------------------------------------------------------

def unapplied_credits(payment_lines: DataFrame) -> DataFrame:
    """Paid payment lines with no invoice and a positive amount."""
    return (payment_lines.where(F.col("account_invoice_id").isNull() & (F.col("payment_status") == "PAID")
                                & (F.col("payment_amount") > 0))
            .select("account_payment_id", "cust_payment_id", "cust_id", "account_id", "payment_amount"))


def allocate_credits(due: DataFrame, credits: DataFrame) -> DataFrame:
    """Spread each account's credits over its due invoices (oldest invoice first, smallest credit first).

    Invoices (by id) and credits (by amount, then id) are laid end to end as
    running-sum intervals per account.  Instead of comparing every invoice
    with every credit, the interval starts of both sides are merged into one
    sorted sequence; each gap between consecutive starts belongs to exactly
    one invoice and one credit, and its length is their allocation.  Work is
    linear in invoices + credits per account and nothing stops at the cap
    except the allocation itself.
    """
    sides = (due.select("account_id", F.lit(0).alias("side"), F.col("account_invoice_id").alias("id"),
                        F.lit(0).cast(MONEY).alias("k"), F.col("open_amount").alias("amount"))
             .unionByName(credits.select("account_id", F.lit(1).alias("side"), F.col("account_payment_id").alias("id"),
                                         F.col("payment_amount").cast(MONEY).alias("k"),
                                         F.col("payment_amount").cast(MONEY).alias("amount"))))
    # Per account: both totals; accounts lacking either side allocate nothing.
    totals = (sides.groupBy("account_id")
              .agg(F.sum(F.when(F.col("side") == 0, F.col("amount"))).alias("_ti"),
                   F.sum(F.when(F.col("side") == 1, F.col("amount"))).alias("_tc"))
              .where(F.col("_ti").isNotNull() & F.col("_tc").isNotNull())
              .select("account_id", F.least("_ti", "_tc").alias("_cap")))
    run = (Window.partitionBy("account_id", "side").orderBy("k", "id")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    starts = (sides.join(totals, "account_id")
              .withColumn("pos", F.sum("amount").over(run) - F.col("amount"))
              .where(F.col("pos") < F.col("_cap")))
    points = starts.groupBy("account_id", "pos").agg(
        F.max(F.when(F.col("side") == 0, F.col("id"))).alias("inv"),
        F.max(F.when(F.col("side") == 1, F.col("id"))).alias("cr"),
        F.first("_cap").alias("_cap"))
    w = Window.partitionBy("account_id").orderBy("pos")
    carry = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seg = (points.withColumn("cur_inv", F.last("inv", ignorenulls=True).over(carry))
           .withColumn("cur_cr", F.last("cr", ignorenulls=True).over(carry))
           .withColumn("_next", F.lead("pos").over(w)))
    seg_end = F.least(F.coalesce("_next", "_cap"), F.col("_cap"))
    return (seg.withColumn("allocated", seg_end - F.col("pos"))
            .where((F.col("allocated") > 0) & F.col("cur_inv").isNotNull() & F.col("cur_cr").isNotNull())
            .select(F.col("cur_inv").alias("account_invoice_id"), F.col("cur_cr").alias("account_payment_id"),
                    "account_id", _money(F.col("allocated")).alias("allocated")))


def credit_allocation(account_invoice: DataFrame, payment_lines: DataFrame, account_bank_contract: DataFrame,
                      bank_contract: DataFrame, banks: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    due = invoices_due(account_invoice, payment_lines, account_bank_contract, bank_contract, banks, as_of)
    return allocate_credits(due, unapplied_credits(payment_lines))


CREDIT_ALLOCATION_SQL = f"""
WITH due AS ({INVOICES_DUE_SQL}),
i AS (
  SELECT account_id, account_invoice_id,
         sum(open_amount) OVER (PARTITION BY account_id ORDER BY account_invoice_id) AS e, open_amount AS amt FROM due
), c AS (
  SELECT account_id, account_payment_id,
         sum(payment_amount) OVER (PARTITION BY account_id ORDER BY payment_amount, account_payment_id) AS e,
         payment_amount AS amt
  FROM payment_lines WHERE account_invoice_id IS NULL AND payment_status = 'PAID' AND payment_amount > 0
), pairs AS (
  SELECT i.account_invoice_id, c.account_payment_id, i.account_id,
         least(i.e, c.e) - greatest(i.e - i.amt, c.e - c.amt) AS allocated
  FROM i JOIN c ON c.account_id = i.account_id
)
SELECT account_invoice_id, account_payment_id, account_id, CAST(allocated AS DECIMAL(18,2)) AS allocated
FROM pairs WHERE allocated > 0
"""


# --- direct debits ------------------------------------------------------------

class DirectDebit(NamedTuple):
    debits: DataFrame            # one row per (customer, mandate)
    invoices: DataFrame          # one row per due invoice: credit applied and amount debited
    allocations: DataFrame       # credit pieces: existing credit rows split over invoices
    cust_payments: DataFrame     # new customer payment headers (one per debit)
    payment_lines: DataFrame     # new account payment lines (one per debited invoice)
    withdrawals: DataFrame       # new bank transactions (one per debit)


def direct_debit(account_invoice: DataFrame, payment_lines: DataFrame, account_bank_contract: DataFrame,
                 bank_contract: DataFrame, banks: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DirectDebit:
    """The whole collection: due invoices, credit allocation, one debit per customer and mandate.

    New ids continue from the current maxima, ranked by a unique source key
    with the distributed row-number helper, so they are reproducible.
    """
    due = invoices_due(account_invoice, payment_lines, account_bank_contract, bank_contract, banks, as_of)
    alloc = allocate_credits(due, unapplied_credits(payment_lines))
    applied = alloc.groupBy("account_invoice_id").agg(F.sum("allocated").alias("credit_applied"))
    per_inv = (due.join(applied, "account_invoice_id", "left")
               .withColumn("credit_applied", _money(F.coalesce("credit_applied", F.lit(0))))
               .withColumn("remaining", _money(F.col("open_amount") - F.col("credit_applied"))))
    to_debit = per_inv.where(F.col("remaining") > 0)
    debits = (to_debit.groupBy("cust_id", "bank_contract_id")
              .agg(_money(F.sum("remaining")).alias("amount"), F.count(F.lit(1)).alias("invoice_count"),
                   F.first("bank_id").alias("bank_id")))
    invoices = per_inv.select(
        "account_invoice_id", "open_amount", "credit_applied",
        F.when(F.col("remaining") > 0, F.col("remaining")).otherwise(F.lit(0)).cast(MONEY).alias("debited"),
        F.when(F.col("remaining") > 0, F.col("bank_contract_id")).alias("bank_contract_id"))

    # Ids of new rows: current maximum + distributed rank over a unique key.
    max_cp = payment_lines.agg(F.coalesce(F.max("cust_payment_id"), F.lit(0)).alias("_base_cp"))
    max_ap = payment_lines.agg(F.coalesce(F.max("account_payment_id"), F.lit(0)).alias("_base_ap"))
    ts = as_of_ts(as_of)
    headers = new_ids(debits.crossJoin(F.broadcast(max_cp)), ["cust_id", "bank_contract_id"], F.col("_base_cp"), "cust_payment_id")
    cust_payments = headers.select(
        "cust_payment_id", "cust_id", "bank_contract_id", "bank_id", F.col("amount").alias("payment_amount"),
        F.lit("INTERNAL_BANK_TRANSACTION").alias("payment_type"), F.lit("NEW").alias("payment_status"),
        ts.alias("payment_ts"), F.lit("SYSTEM").alias("inserted_by"))
    lines = (to_debit.join(headers.select("cust_id", "bank_contract_id", "cust_payment_id"), ["cust_id", "bank_contract_id"])
             .crossJoin(F.broadcast(max_ap)))
    lines = new_ids(lines, ["account_invoice_id"], F.col("_base_ap"), "account_payment_id").select(
        "account_payment_id", "cust_payment_id", "cust_id", "account_id", "account_invoice_id",
        F.col("remaining").alias("payment_amount"), F.lit("INTERNAL_BANK_TRANSACTION").alias("payment_type"),
        F.lit("NEW").alias("payment_status"), ts.alias("payment_ts"), F.lit("SYSTEM").alias("inserted_by"))
    withdrawals = headers.select(
        "bank_id", "bank_contract_id", "cust_payment_id", F.lit("WITHDRAW").alias("tran_type"),
        F.lit("APPROVED").alias("tran_status"), F.col("amount").alias("tran_amount"), ts.alias("tran_ts"))
    # Credit pieces: the piece that uses a credit up keeps the credit row's id; the others are new rows.
    pieces = alloc.join(unapplied_credits(payment_lines).select("account_payment_id", "payment_amount"), "account_payment_id")
    used = Window.partitionBy("account_payment_id").orderBy("account_invoice_id")
    pieces = pieces.withColumn("_used", F.sum("allocated").over(used.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    allocations = pieces.select(
        F.col("account_payment_id").alias("credit_payment_id"), "account_invoice_id", "account_id", "allocated",
        (F.col("_used") == F.col("payment_amount")).alias("keeps_credit_row"))
    return DirectDebit(debits, invoices, allocations, cust_payments, lines, withdrawals)


def direct_debit_batch(*tables: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    d = direct_debit(*tables, as_of=as_of)
    return d.debits.select("cust_id", "bank_contract_id", "amount", "invoice_count")


def direct_debit_run(*tables: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return direct_debit(*tables, as_of=as_of).invoices


DIRECT_DEBIT_RUN_SQL = f"""
WITH due AS ({INVOICES_DUE_SQL}), alloc AS ({CREDIT_ALLOCATION_SQL}),
a AS (SELECT account_invoice_id, sum(allocated) AS applied FROM alloc GROUP BY 1)
SELECT d.account_invoice_id, d.open_amount,
       CAST(coalesce(a.applied, 0) AS DECIMAL(18,2)) AS credit_applied,
       CAST(greatest(d.open_amount - coalesce(a.applied, 0), 0) AS DECIMAL(18,2)) AS debited,
       CASE WHEN d.open_amount - coalesce(a.applied, 0) > 0 THEN d.bank_contract_id END AS bank_contract_id
FROM due d LEFT JOIN a ON a.account_invoice_id = d.account_invoice_id
"""

DIRECT_DEBIT_BATCH_SQL = f"""
WITH due AS ({INVOICES_DUE_SQL}), alloc AS ({CREDIT_ALLOCATION_SQL}),
a AS (SELECT account_invoice_id, sum(allocated) AS applied FROM alloc GROUP BY 1),
r AS (SELECT d.cust_id, d.bank_contract_id, d.open_amount - coalesce(a.applied, 0) AS remaining
      FROM due d LEFT JOIN a ON a.account_invoice_id = d.account_invoice_id)
SELECT cust_id, bank_contract_id, CAST(sum(remaining) AS DECIMAL(18,2)) AS amount, CAST(count(*) AS BIGINT) AS invoice_count
FROM r WHERE remaining > 0 GROUP BY 1, 2
"""


# --- transaction numbers --------------------------------------------------------

def payment_tran_num_conflicts(payment_lines: DataFrame) -> DataFrame:
    """Customer payments whose transaction number an earlier (lower id) payment already uses."""
    headers = (payment_lines.where(F.col("tran_num").isNotNull())
               .groupBy("cust_payment_id").agg(F.min("tran_num").alias("tran_num")))
    first = headers.groupBy("tran_num").agg(F.min("cust_payment_id").alias("first_cust_payment_id"))
    return (headers.join(first, "tran_num").where(F.col("cust_payment_id") != F.col("first_cust_payment_id"))
            .select("cust_payment_id", "tran_num", "first_cust_payment_id"))


PAYMENT_TRAN_NUM_CONFLICTS_SQL = """
WITH h AS (SELECT cust_payment_id, min(tran_num) AS tran_num FROM payment_lines WHERE tran_num IS NOT NULL GROUP BY 1),
f AS (SELECT tran_num, min(cust_payment_id) AS first_cust_payment_id FROM h GROUP BY 1)
SELECT h.cust_payment_id, h.tran_num, f.first_cust_payment_id FROM h JOIN f USING (tran_num)
WHERE h.cust_payment_id <> f.first_cust_payment_id
"""


# --- posting payments -------------------------------------------------------------

# Payment types and what each requires.
PAYMENT_TYPES = ("CUSTOMER_BANK_TRANSACTION", "INTERNAL_BANK_TRANSACTION", "CREDIT_CARD", "WRITE_OFF", "TV_TAX_WRITE_OFF")


class PaymentPost(NamedTuple):
    results: DataFrame        # one row per request: accepted flag, errors, posted status
    cust_payments: DataFrame  # accepted payments to append
    withdrawals: DataFrame    # pre-approved withdrawals for internal bank transactions


def payment_post(requests: DataFrame, known_customers: DataFrame, payment_lines: DataFrame, bank_contract: DataFrame,
                 account_invoice: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> PaymentPost:
    """Validate payment requests by type and post the accepted ones.

    ``requests`` has request_id, cust_id, payment_type, amount, tran_num,
    payment_ts, settlement_date, inserted_by.  Every request needs a known
    customer and type, a positive amount and a transaction number that no existing
    payment and no earlier accepted request uses.  Internal bank transactions need an
    active mandate and, unless entered by SYSTEM, may not exceed the
    customer's overdue balance; they post a NEW payment and a pre-approved
    withdrawal.  Bank and card payments need a number and a date and post as
    PAID (only cards keep a settlement date).  Write-offs post as PAID, dated
    at the run time when no date is given.
    """
    ts = as_of_ts(as_of)
    # Looked up by number, then joined by request, so that requests without a number spread over all tasks.
    numbered = requests.where(F.col("tran_num").isNotNull()).select("request_id", "tran_num")
    used = numbered.join(payment_lines.select("tran_num"), "tran_num", "left_semi").select("request_id", F.lit(True).alias("_used"))
    mandate = (active_mandates(bank_contract).groupBy("cust_id")
               .agg(F.min(F.struct("bank_contract_id", "bank_id")).alias("_m")))
    balance = overdue_balance(account_invoice, payment_lines, as_of)
    custs = known_customers.select("cust_id").distinct().withColumn("_known", F.lit(True))
    df = (requests.join(custs, "cust_id", "left").join(used, "request_id", "left")
          .join(mandate, "cust_id", "left").join(balance, "cust_id", "left"))
    t = F.col("payment_type")
    internal = t == "INTERNAL_BANK_TRANSACTION"
    bank_or_card = t.isin("CUSTOMER_BANK_TRANSACTION", "CREDIT_CARD")

    def errors(taken: Column) -> Column:
        return error_list(
            (F.col("_known").isNull(), "UNKNOWN_CUSTOMER"),
            (~t.isin(*PAYMENT_TYPES) | t.isNull(), "UNKNOWN_PAYMENT_TYPE"),
            (F.col("amount").isNull() | (F.col("amount") <= 0), "AMOUNT_NOT_POSITIVE"),
            (F.col("_used").isNotNull() | taken, "TRAN_NUM_USED"),
            (internal & F.col("_m").isNull(), "NO_ACTIVE_MANDATE"),
            (internal & (F.coalesce("inserted_by", F.lit("")) != "SYSTEM")
             & (F.col("amount") > F.coalesce("balance", F.lit(0))), "EXCEEDS_OVERDUE_BALANCE"),
            (bank_or_card & (F.col("tran_num").isNull() | F.col("payment_ts").isNull()), "MISSING_TRAN_NUM_OR_DATE"),
        )

    valid = df.where((F.size(errors(F.lit(False))) == 0) & F.col("tran_num").isNotNull()).select("request_id", "tran_num")
    first = valid.groupBy("tran_num").agg(F.min("request_id").alias("_first"))
    later = numbered.join(first, "tran_num").where("request_id > _first").select("request_id", F.lit(True).alias("_later"))
    df = df.join(later, "request_id", "left")
    results = df.withColumn("errors", errors(F.col("_later").isNotNull())).withColumn("accepted", F.size("errors") == 0).withColumn(
        "posted_status", F.when(F.size("errors") > 0, F.lit(None)).when(internal, F.lit("NEW")).otherwise(F.lit("PAID")))
    ok = results.where("accepted")
    cust_payments = ok.select(
        "request_id", "cust_id", "payment_type", F.col("posted_status").alias("payment_status"),
        _money(F.col("amount")).alias("payment_amount"), "tran_num",
        F.coalesce("payment_ts", ts).alias("payment_ts"),
        F.when(t == "CREDIT_CARD", F.col("settlement_date")).alias("settlement_date"),
        F.col("_m.bank_contract_id").alias("bank_contract_id"), "inserted_by")
    withdrawals = ok.where(internal).select(
        "request_id", F.col("_m.bank_id").alias("bank_id"), F.col("_m.bank_contract_id").alias("bank_contract_id"),
        F.lit("WITHDRAW").alias("tran_type"), F.lit("APPROVED").alias("tran_status"),
        _money(F.col("amount")).alias("tran_amount"), F.coalesce("payment_ts", ts).alias("tran_ts"))
    return PaymentPost(results.select("request_id", "cust_id", "payment_type", "amount", "accepted", "errors", "posted_status"),
                       cust_payments, withdrawals)


# --- posting bank transactions ----------------------------------------------------

BANK_TRANSACTION_TYPES = ("PAYMENT", "VALIDATION_PAYMENT", "WITHDRAW", "VALIDATION_WITHDRAW", "REFUND")


class BankTransactionPost(NamedTuple):
    results: DataFrame       # one row per request: accepted flag, errors, posted amount and status
    transactions: DataFrame  # accepted transactions to append
    banks: DataFrame         # banks whose status changes (NEW -> PENDING)


def bank_transaction_post(requests: DataFrame, bank_contract: DataFrame, banks: DataFrame) -> BankTransactionPost:
    """Validate bank transaction requests on mandates and post them.

    ``requests`` has request_id, bank_contract_id, tran_type, amount and
    override_flag.  A request needs an active mandate, a known type and a
    positive amount; types other than validations need the mandate's bank to
    be ACTIVE or NEEDS_REVIEW.  Payments are stored negative.  Validations and
    overrides are NEW, everything else NEEDS_APPROVAL.  A NEW bank that gets a
    transaction becomes PENDING.
    """
    m = active_mandates(bank_contract).select("bank_contract_id", "bank_id")
    b = banks.select("bank_id", F.col("status").alias("bank_status"))
    df = requests.join(m, "bank_contract_id", "left").join(b, "bank_id", "left")
    t = F.col("tran_type")
    validation = t.isin("VALIDATION_PAYMENT", "VALIDATION_WITHDRAW")
    errors = error_list(
        (F.col("bank_id").isNull(), "NO_ACTIVE_MANDATE"),
        (t.isNull() | ~t.isin(*BANK_TRANSACTION_TYPES), "UNKNOWN_TYPE"),
        (F.col("amount").isNull() | (F.col("amount") <= 0), "AMOUNT_NOT_POSITIVE"),
        (~validation & F.col("bank_id").isNotNull() & ~F.coalesce(F.col("bank_status").isin("ACTIVE", "NEEDS_REVIEW"), F.lit(False)),
         "BANK_NOT_ACTIVE"),
    )
    signed = F.when(t.isin("PAYMENT", "VALIDATION_PAYMENT"), -F.col("amount")).otherwise(F.col("amount"))
    status = F.when(validation | F.coalesce("override_flag", F.lit(False)), F.lit("NEW")).otherwise(F.lit("NEEDS_APPROVAL"))
    results = (df.withColumn("errors", errors).withColumn("accepted", F.size("errors") == 0)
               .withColumn("tran_amount", F.when(F.col("accepted"), _money(signed)))
               .withColumn("tran_status", F.when(F.col("accepted"), status)))
    ok = results.where("accepted")
    transactions = ok.select("request_id", "bank_id", "bank_contract_id", "tran_type", "tran_amount", "tran_status")
    bank_updates = (ok.where(F.col("bank_status") == "NEW").select("bank_id").distinct()
                    .withColumn("new_status", F.lit("PENDING")))
    return BankTransactionPost(
        results.select("request_id", "bank_contract_id", "bank_id", "tran_type", "amount", "accepted", "errors",
                       "tran_amount", "tran_status"),
        transactions, bank_updates)
