"""Correspondence jobs over a snapshot folder: merge fields, outbox, batches, and the renderer's answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridbook.functions.common import DEFAULT_AS_OF
from gridbook.operators import correspondence as C
from gridbook.operators import letters as L
from gridbook.operators import mandates as M
from gridbook.sources import Tables

OUTBOX_COLUMNS = ["letter_id", "ord_contact_id", "queue", "entity_id", "file_name", "first_name", "last_name", "account_nums"]


def merge_fields_account(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Merge fields of the account lines of letters queued for new mandates."""
    t = Tables(spark, snapshot_dir)
    queues = C.send_queues(M.mandate_letters(t.bank_contract, t.account_bank_contract), t.ord_customers)
    return C.merge_fields_account(queues, t.accounts, t.ord_customers, t.ord_contacts, C.default_templates(spark))


def merge_fields_order_cust(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Merge fields of pending letters to order customers."""
    t = Tables(spark, snapshot_dir)
    return L.merge_fields_order_cust(t.letters, t.ord_customers, t.ord_contacts)


def merge_fields_order_account(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Merge fields of pending letters about orders."""
    t = Tables(spark, snapshot_dir)
    return L.merge_fields_order_account(t.letters, t.ord_accounts, t.contracts, t.ord_customers, t.ord_contacts)


def merge_fields_cust(spark: SparkSession, snapshot_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Merge fields of pending letters to customers with a mandate."""
    t = Tables(spark, snapshot_dir)
    return L.merge_fields_cust(t.letters, t.ord_customers, t.ord_contacts, t.bank_contract, as_of)


def merge_field_feed(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The merge fields of all pending letters in one table."""
    return L.merge_field_feed(merge_fields_order_account(spark, snapshot_dir), merge_fields_order_cust(spark, snapshot_dir),
                              merge_fields_cust(spark, snapshot_dir))


def write_merge_field_feed(spark: SparkSession, snapshot_dir: str, out_dir: str) -> None:
    """Write the feed that the renderer reads."""
    merge_field_feed(spark, snapshot_dir).write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/merge_fields.parquet")


def _outbox(t: Tables) -> DataFrame:
    return L.outbox(t.letters, t.ord_customers, t.ord_accounts, t.ord_contacts, t.account_bank_contract, t.accounts)


def outbox(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Rendered documents that wait to be sent, with addressee and file name."""
    return _outbox(Tables(spark, snapshot_dir)).select(*OUTBOX_COLUMNS)


def _batch(spark: SparkSession, rows: DataFrame, channel: str, provider: str | None = None) -> DataFrame:
    """The next batch; letters in a language without templates, or in none, go out with an English subject."""
    language = F.when(F.col("language_code").isin("IT", "EN"), F.col("language_code")).otherwise(F.lit("EN")).alias("language_code")
    rows = rows.select("queue", F.col("letter_id").alias("send_id"), "template_code", language, "to_email",
                       "first_name", "last_name", F.col("account_nums").alias("account_num"), F.col("bank_contract_id").alias("tracking_id"), "file_name")
    return C.outbox_batch(rows, C.default_templates(spark), channel, provider, C.default_provider_limits(spark))


def outbox_batch(spark: SparkSession, snapshot_dir: str, channel: str = "EMAIL", provider: str | None = "SMTP") -> DataFrame:
    """The next documents to send through one channel and provider, with their subjects."""
    return _batch(spark, _outbox(Tables(spark, snapshot_dir)), channel, provider)


def document_results(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """What each of the renderer's answers does to its letter."""
    t = Tables(spark, snapshot_dir)
    return L.document_results(t.letters, t.letter_results).results


def write_document_results(spark: SparkSession, snapshot_dir: str, out_dir: str) -> None:
    """Write the letter snapshot with the answers stored."""
    t = Tables(spark, snapshot_dir)
    L.document_results(t.letters, t.letter_results).letters.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/letters.parquet")


def _keys(t: Tables) -> L.PropagatedKeys:
    return L.document_key_propagate(t.letters, t.letter_results, t.bank_contract, t.contracts)


def document_key_propagate(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Document keys that go from answered letters to mandates and supply contracts."""
    return _keys(Tables(spark, snapshot_dir)).report


def write_document_key_propagate(spark: SparkSession, snapshot_dir: str, out_dir: str) -> None:
    """Write the mandate and contract snapshots with the new document keys."""
    keys, out = _keys(Tables(spark, snapshot_dir)), out_dir.rstrip("/")
    keys.bank_contract.write.mode("overwrite").parquet(f"{out}/bank_contract.parquet")
    keys.contracts.write.mode("overwrite").parquet(f"{out}/contracts.parquet")


def correspondence_run(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """One row per step of the correspondence: fields for the renderer, its answers, the outbox after them, and the next batch per channel."""
    t = Tables(spark, snapshot_dir)
    documents = L.document_results(t.letters, t.letter_results)
    waiting = L.outbox(documents.letters, t.ord_customers, t.ord_accounts, t.ord_contacts, t.account_bank_contract, t.accounts)
    record = lambda df, kind, detail, letter="letter_id": df.select(
        F.lit(kind).alias("record"), "queue", F.col(letter).alias("letter_id"), detail.alias("detail"))
    steps = record(merge_field_feed(spark, snapshot_dir), "FIELDS", F.col("url"))
    steps = steps.unionByName(record(documents.results, "ANSWER", F.coalesce("new_status", "refused")))
    steps = steps.unionByName(record(waiting, "OUTBOX", F.col("file_name")))
    for channel in ("PDF", "EMAIL", "EXTRACT", "TEXT"):
        steps = steps.unionByName(record(_batch(spark, waiting, channel), f"BATCH_{channel}", F.col("file_name"), "send_id"))
    return steps
