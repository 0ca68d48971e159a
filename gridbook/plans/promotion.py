"""Customer and account promotion jobs over a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridbook.operators import promotion as P
from gridbook.operators import identity
from gridbook.sources import Tables


def _parties(t: Tables) -> P.PartyTables:
    return P.PartyTables(t.ord_customers, t.ord_contacts, t.contracts, t.bank_contract)


def cust_promote(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Order customers to insert as new customers or link to existing or new ones."""
    t = Tables(spark, snapshot_dir)
    return P.cust_promote(t.ord_customers, t.ord_accounts)


def cust_sequence_conflicts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Order customers whose legacy sequence number conflicts with their customer's."""
    return P.cust_sequence_conflicts(Tables(spark, snapshot_dir).ord_customers)


def contact_merge(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Unprocessed order contacts appended to their customers."""
    t = Tables(spark, snapshot_dir)
    return P.contact_merge(t.ord_contacts, t.ord_customers).appended.select("ord_contact_id", "cust_id", "contact_type")


def write_contact_merge(spark: SparkSession, snapshot_dir: str, out_dir: str) -> None:
    """Append the merged contacts to the master contact table and write the processed stamps."""
    t = Tables(spark, snapshot_dir)
    r = P.contact_merge(t.ord_contacts, t.ord_customers)
    out = out_dir.rstrip("/")
    r.appended.write.mode("append").parquet(f"{out}/contacts.parquet")
    r.stamped.write.mode("overwrite").parquet(f"{out}/ord_contact_stamps.parquet")


def account_create(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """New accounts for ready orders whose account key matches no account."""
    t = Tables(spark, snapshot_dir)
    return P.account_create(t.ord_accounts, t.accounts).report


def account_resubmit(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Enrolment-rejected accounts resubmitted by a new ready order."""
    t = Tables(spark, snapshot_dir)
    return P.account_resubmit(t.ord_accounts, t.accounts)


def account_candidates(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Ready orders enriched for disposition."""
    t = Tables(spark, snapshot_dir)
    return P.account_candidates(t.ord_accounts, t.accounts, _parties(t))


def account_disposition(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Disposition of every ready order."""
    t = Tables(spark, snapshot_dir)
    return P.account_disposition(P.account_candidates(t.ord_accounts, t.accounts, _parties(t)))


def account_green_upgrade(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Accounts that receive a green rate from an upgrade order."""
    t = Tables(spark, snapshot_dir)
    return P.account_green_upgrade(t.ord_accounts, t.accounts, _parties(t))


def account_reactivate(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Accounts retained, won back or resold by a ready order."""
    t = Tables(spark, snapshot_dir)
    return P.account_reactivate(t.ord_accounts, t.accounts, _parties(t))


def account_promotion_run(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Outcome, account and next statuses of every ready order."""
    t = Tables(spark, snapshot_dir)
    return P.account_promotion_run(t.ord_accounts, t.accounts, _parties(t)).orders


def write_account_promotion_run(spark: SparkSession, snapshot_dir: str, out_dir: str) -> None:
    """Write the order outcomes, the account snapshot after the run, the new mandate links and the mandates to request."""
    t = Tables(spark, snapshot_dir)
    r = P.account_promotion_run(t.ord_accounts, t.accounts, _parties(t))
    out = out_dir.rstrip("/")
    r.orders.write.mode("overwrite").parquet(f"{out}/order_outcomes.parquet")
    r.accounts.write.mode("overwrite").parquet(f"{out}/accounts.parquet")
    r.links.write.mode("append").parquet(f"{out}/account_bank_contract_new.parquet")
    r.mandates.write.mode("append").parquet(f"{out}/mandate_requests.parquet")


def customer_promotion_run(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Action, customer id and contacts added for every promoted order customer."""
    t = Tables(spark, snapshot_dir)
    return P.customer_promotion_run(t.ord_customers, t.ord_contacts, t.ord_accounts).report


def write_customer_promotion_run(spark: SparkSession, snapshot_dir: str, out_dir: str) -> None:
    """Write new customers, linked order customers, appended contacts and contact stamps."""
    t = Tables(spark, snapshot_dir)
    r = P.customer_promotion_run(t.ord_customers, t.ord_contacts, t.ord_accounts)
    out = out_dir.rstrip("/")
    r.new_customers.write.mode("append").parquet(f"{out}/customers.parquet")
    r.ord_customers.write.mode("overwrite").parquet(f"{out}/ord_customers.parquet")
    r.contacts.appended.write.mode("append").parquet(f"{out}/contacts.parquet")
    r.contacts.stamped.write.mode("overwrite").parquet(f"{out}/ord_contact_stamps.parquet")


def customer_identity_groups(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Order customers that are the same party, and how many master customers each party has."""
    t = Tables(spark, snapshot_dir)
    return identity.customer_identity_groups(t.ord_customers, t.ord_contacts)
