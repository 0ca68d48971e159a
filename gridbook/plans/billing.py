"""Billing jobs over a snapshot folder: balances, collection by direct debit, payment checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gridbook.functions.common import DEFAULT_AS_OF
from gridbook.operators import collections as C
from gridbook.operators import ledger
from gridbook.operators import payments as P
from gridbook.sources import Tables


def _collection_inputs(t: Tables) -> tuple[DataFrame, ...]:
    return t.account_invoice, t.payment_lines, t.account_bank_contract, t.bank_contract, t.banks


def overdue_balance(spark: SparkSession, snapshot_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each customer's overdue invoice amounts net of paid payments."""
    t = Tables(spark, snapshot_dir)
    return P.overdue_balance(t.account_invoice, t.payment_lines, as_of)


def invoices_due(spark: SparkSession, snapshot_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Unpaid invoices due around the run date with an active bank and the amount to collect."""
    return P.invoices_due(*_collection_inputs(Tables(spark, snapshot_dir)), as_of=as_of)


def credit_allocation(spark: SparkSession, snapshot_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Unapplied paid credits spread over each account's due invoices."""
    return P.credit_allocation(*_collection_inputs(Tables(spark, snapshot_dir)), as_of=as_of)


def direct_debit_batch(spark: SparkSession, snapshot_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One direct debit per customer and mandate for what credits do not cover."""
    return P.direct_debit_batch(*_collection_inputs(Tables(spark, snapshot_dir)), as_of=as_of)


def direct_debit_run(spark: SparkSession, snapshot_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per due invoice: credit applied and amount debited."""
    return P.direct_debit_run(*_collection_inputs(Tables(spark, snapshot_dir)), as_of=as_of)


def write_direct_debit_run(spark: SparkSession, snapshot_dir: str, out_dir: str,
                           as_of: dt.datetime = DEFAULT_AS_OF) -> None:
    """Run the collection and write every output: allocations, payments, lines, withdrawals, debits."""
    d = P.direct_debit(*_collection_inputs(Tables(spark, snapshot_dir)), as_of=as_of)
    for name, df in d._asdict().items():
        df.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{name}.parquet")


def payment_tran_num_conflicts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Customer payments whose transaction number another payment already uses."""
    return P.payment_tran_num_conflicts(Tables(spark, snapshot_dir).payment_lines)


def customer_ledger(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Each customer's invoices and payments in order of date, with the running balance."""
    t = Tables(spark, snapshot_dir)
    return ledger.customer_ledger(t.account_invoice, t.payment_lines)


def _collections(spark: SparkSession, snapshot_dir: str, as_of: dt.datetime) -> C.Collections:
    t = Tables(spark, snapshot_dir)
    return C.collections_run(t.accounts, t.account_invoice, t.payment_lines, t.account_actions, as_of)


def collections_run(spark: SparkSession, snapshot_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Accounts to warn, to suspend or to restore, with what they owe."""
    return _collections(spark, snapshot_dir, as_of).requests


def write_collections_run(spark: SparkSession, snapshot_dir: str, out_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> None:
    """Write the requests, their rows for the message log, and the invoices that each certified e-mail names."""
    for name, df in _collections(spark, snapshot_dir, as_of)._asdict().items():
        df.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{name}.parquet")
