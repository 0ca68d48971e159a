"""Ingest, upgrade and audit jobs over a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridbook.operators import ingest as I
from gridbook.operators import quality as Q
from gridbook.sources import Tables


def ingest_action_files(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The clean action table: bad rows quarantined, reloaded copies dropped."""
    load = I.ingest_action_files(Tables(spark, snapshot_dir).account_actions)
    return load.clean.select("account_action_id", "account_id", "tran_code", "status", "file_batch_id", "tran_ts",
                             "loaded_ts", "load_date")


def write_action_files(spark: SparkSession, snapshot_dir: str, out_dir: str) -> None:
    """Write the clean action table partitioned by load date, and the quarantine table."""
    load = I.ingest_action_files(Tables(spark, snapshot_dir).account_actions)
    out = out_dir.rstrip("/")
    load.clean.write.mode("overwrite").partitionBy("load_date").parquet(f"{out}/account_actions_clean")
    load.quarantine.write.mode("overwrite").parquet(f"{out}/account_actions_quarantine")


def snapshot_upgrade(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Document keys of mandates and banks after turning blanks into NULL."""
    t = Tables(spark, snapshot_dir)
    return Q.snapshot_upgrade(t.bank_contract, t.banks).report


def write_snapshot_upgrade(spark: SparkSession, snapshot_dir: str, out_dir: str) -> None:
    """Write the upgraded mandate and bank snapshots to a new folder."""
    t = Tables(spark, snapshot_dir)
    r = Q.snapshot_upgrade(t.bank_contract, t.banks)
    out = out_dir.rstrip("/")
    r.bank_contract.write.mode("overwrite").parquet(f"{out}/bank_contract.parquet")
    r.banks.write.mode("overwrite").parquet(f"{out}/banks.parquet")


def constraint_audit(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Declared rule violations of mandates, links and accounts."""
    t = Tables(spark, snapshot_dir)
    return Q.constraint_audit(t.bank_contract, t.account_bank_contract, t.accounts, t.banks)


def mandate_owner_audit(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Accounts linked to another customer's mandate."""
    t = Tables(spark, snapshot_dir)
    return Q.mandate_owner_audit(t.account_bank_contract, t.bank_contract, t.accounts)
