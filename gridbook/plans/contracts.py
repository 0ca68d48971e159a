"""Supply contract and signatory jobs over a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridbook.operators import contracts as K
from gridbook.operators import signatories as S
from gridbook.sources import Tables


def _write(out_dir: str, mode: str = "overwrite", **tables: DataFrame) -> None:
    for name, df in tables.items():
        df.write.mode(mode).parquet(f"{out_dir.rstrip('/')}/{name}.parquet")


def contract_history_rollover(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The supply periods of each account under each of its contracts."""
    t = Tables(spark, snapshot_dir)
    return K.contract_history(t.ord_accounts, t.contracts)


def account_green_backfill(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Green rates for accounts that have none although their current contract is green."""
    t = Tables(spark, snapshot_dir)
    return K.account_green_backfill(t.accounts, t.ord_accounts, t.contracts)


def write_account_green_backfill(spark: SparkSession, snapshot_dir: str, out_dir: str) -> None:
    """Write the account snapshot with the missing green rates."""
    accounts = Tables(spark, snapshot_dir).accounts
    rates = account_green_backfill(spark, snapshot_dir).withColumnRenamed("green_rate_code", "_rate")
    _write(out_dir, accounts=accounts.join(rates, "account_id", "left").withColumn("green_rate_code", F.coalesce("green_rate_code", "_rate"))
           .select(*accounts.columns))


def _amendments(spark: SparkSession, snapshot_dir: str) -> K.ContractAmendments:
    t = Tables(spark, snapshot_dir)
    return K.contract_amendments(t.ord_accounts, t.contracts, t.accounts)


def contract_amendments(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """What each signed supply contract changes on its accounts."""
    return _amendments(spark, snapshot_dir).report


def write_contract_amendments(spark: SparkSession, snapshot_dir: str, out_dir: str) -> None:
    """Write requests for changed mandates, and the accounts, contracts and contract history after the amendments."""
    r = _amendments(spark, snapshot_dir)
    _write(out_dir, mandate_requests=r.mandate_requests, accounts=r.accounts, contracts=r.contracts, contract_history=r.history)


def _intake(spark: SparkSession, snapshot_dir: str) -> K.ContractIntake:
    t = Tables(spark, snapshot_dir)
    # What a retailer offers with a utility is what it has active settings for.
    products = t.market_settings.where("active_flag").select(F.col("setting_id").alias("product_id"), "esco_code", "utility_code")
    return K.intake_contract_requests(t.ord_accounts, t.ord_customers, t.ord_contacts, t.contracts, products)


def intake_contract_requests(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """New supply contracts for orders that have no open one, or why there is none."""
    return _intake(spark, snapshot_dir).report


def write_intake_contract_requests(spark: SparkSession, snapshot_dir: str, out_dir: str) -> None:
    """Write the contracts to append, the orders linked to them, and the rejects with their reason."""
    r = _intake(spark, snapshot_dir)
    _write(out_dir, contracts_new=r.contracts, ord_accounts=r.orders, contract_rejects=r.rejects)


def _recovered(spark: SparkSession, snapshot_dir: str) -> S.RecoveredContacts:
    t = Tables(spark, snapshot_dir)
    return S.contact_recover(t.bank_contract, t.contracts, t.ord_contacts, t.ord_customers)


def contact_recover(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Order contacts added to their customers because a mandate's signatory is otherwise unknown."""
    return _recovered(spark, snapshot_dir).report


def write_contact_recover(spark: SparkSession, snapshot_dir: str, out_dir: str) -> None:
    """Write the contacts to append, and the signatory of each mandate with them."""
    r = _recovered(spark, snapshot_dir)
    _write(out_dir, contacts_new=r.contacts, signatories=r.signatories)


def _tax(spark: SparkSession, snapshot_dir: str) -> S.TaxBackfill:
    t = Tables(spark, snapshot_dir)
    return S.signatory_tax_backfill(t.bank_contract, t.contracts, t.ord_accounts, t.accounts, t.ord_customers)


def signatory_tax_backfill(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The tax number of each mandate's signatory and where a missing one comes from."""
    return _tax(spark, snapshot_dir).report


def write_signatory_tax_backfill(spark: SparkSession, snapshot_dir: str, out_dir: str) -> None:
    """Write the mandate snapshot with the missing tax numbers filled."""
    _write(out_dir, bank_contract=_tax(spark, snapshot_dir).bank_contract)


def _migration(spark: SparkSession, snapshot_dir: str) -> S.MandateMigration:
    t = Tables(spark, snapshot_dir)
    return S.mandate_migration(t.banks, t.contracts, t.ord_accounts, t.accounts, t.ord_customers, t.ord_contacts)


def mandate_migration_run(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The first mandates, from banks and supply contracts with the same document key."""
    return _migration(spark, snapshot_dir).mandates


def write_mandate_migration_run(spark: SparkSession, snapshot_dir: str, out_dir: str) -> None:
    """Write the first mandates, and those without a signatory."""
    r = _migration(spark, snapshot_dir)
    _write(out_dir, first_mandates=r.mandates, mandates_without_signatory=r.without_signatory)
