"""Bank and mandate jobs over a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridbook.operators import mandates as M
from gridbook.sources import Tables


def active_mandates(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Active, open mandates attached to a bank."""
    return M.active_mandates_report(Tables(spark, snapshot_dir).bank_contract)


def active_bank_for_account(spark: SparkSession, snapshot_dir: str, n: int | None = 1) -> DataFrame:
    """Each account's active bank through its open mandate link."""
    t = Tables(spark, snapshot_dir)
    return M.active_bank_for_account(t.account_bank_contract, t.bank_contract, t.banks, n=n)


def bank_reg_keys(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Provider registration key of each mandate."""
    t = Tables(spark, snapshot_dir)
    return M.bank_reg_keys(t.bank_contract, t.banks, t.ord_customers)


def bank_refresh(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Banks reset to NEW (or sent to review) by their mandate's document key."""
    t = Tables(spark, snapshot_dir)
    return M.bank_refresh(t.bank_contract, t.banks)


def bank_activate(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Banks activated by an active mandate, or rejected."""
    t = Tables(spark, snapshot_dir)
    return M.bank_activate(t.banks, t.bank_contract)


def mandate_link_account(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Mandates left with no open account link, made INACTIVE."""
    t = Tables(spark, snapshot_dir)
    return M.mandate_link_account(t.account_bank_contract, t.bank_contract).inactivated


def mandate_worklist(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Active mandates to send to the payment provider, numbered in id order."""
    t = Tables(spark, snapshot_dir)
    return M.mandate_worklist(t.bank_contract, t.banks)


def mandate_backfill(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Mandate status and end date derived from bank and links."""
    t = Tables(spark, snapshot_dir)
    return M.mandate_backfill(t.bank_contract, t.banks, t.account_bank_contract)


def account_number_list(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Comma list of the account numbers each mandate covers."""
    t = Tables(spark, snapshot_dir)
    return M.account_number_list(t.account_bank_contract, t.accounts)


def signatory_resolve(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The contact that signed each mandate."""
    t = Tables(spark, snapshot_dir)
    return M.signatory_resolve(t.bank_contract, t.ord_contacts, t.ord_customers)


def signatory_unresolved(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Mandates whose signatory e-mail matches no contact."""
    t = Tables(spark, snapshot_dir)
    return M.signatory_unresolved(t.bank_contract, t.ord_contacts, t.ord_customers)


def mandate_letters(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Mandate letters to queue, with the number of linked accounts."""
    t = Tables(spark, snapshot_dir)
    return M.mandate_letters(t.bank_contract, t.account_bank_contract).report


def write_mandate_letters(spark: SparkSession, snapshot_dir: str, out_dir: str) -> None:
    """Queue the letters and account lines and write the mandate snapshot with queued mandates PENDING."""
    t = Tables(spark, snapshot_dir)
    r = M.mandate_letters(t.bank_contract, t.account_bank_contract)
    out = out_dir.rstrip("/")
    r.customer_letters.write.mode("overwrite").parquet(f"{out}/cust_send.parquet")
    r.account_lines.write.mode("overwrite").parquet(f"{out}/account_send.parquet")
    r.mandates.write.mode("overwrite").parquet(f"{out}/bank_contract.parquet")
