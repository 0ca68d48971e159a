"""Structured Streaming forms of the message queues.

Message files land in a folder; each job reads that folder as a file stream
(only files matching ``pattern``), keeps its progress in a checkpoint folder so
a stopped job resumes where it left off, and writes to sinks that tolerate a
retried micro-batch: the file sink's commit log, or ``foreachBatch`` writes
that overwrite a folder named by the batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridbook.functions.common import flag, with_settings
from gridbook.operators import replay as RP
from gridbook.operators.ingest import ACTION_COLUMNS, CONTENT_COLUMNS, RELOAD_VARYING, quarantine_reason
from gridbook.session import path_exists
from gridbook.sources.tables import SCHEMAS


def read_action_stream(spark: SparkSession, source_dir: str, pattern: str = "*.parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Message files of a landing folder as a stream with the declared action schema."""
    reader = spark.readStream.schema(SCHEMAS["account_actions"]).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _run(writer, available_now: bool = True) -> None:
    q = (writer.trigger(availableNow=True) if available_now else writer).start()
    q.awaitTermination()


# --- daily request cap --------------------------------------------------------------

def daily_request_cap(stream: DataFrame, accounts: DataFrame, market_settings: DataFrame,
                      watermark_delay: str | None = None) -> DataFrame:
    """Outbound requests with at most one per account and calendar day for capped utilities.

    The capped flag comes from a stream-static join with the accounts and their
    settings, whether these are active or not.  Without ``watermark_delay`` every (account, day) key is kept in
    state, so late requests are capped on their own day exactly; with it, state
    older than the delay is dropped and later rows of those days pass through.
    """
    capped = (with_settings(accounts.select("account_id", "esco_code", "utility_code", "commodity"), market_settings,
                            ["daily_request_cap_flag"], active_only=False)
              .select("account_id", flag("daily_request_cap_flag").alias("capped")))
    reqs = (stream.where((F.col("file_type") == "TO_UTILITY") & F.col("account_id").isNotNull())
            .join(capped, "account_id", "left")
            .select("account_id", F.to_date("tran_ts").alias("request_day"),
                    F.coalesce("capped", F.lit(False)).alias("capped"), "account_action_id"))
    capped_reqs = reqs.where("capped")
    if watermark_delay:
        capped_reqs = (capped_reqs.withColumn("_day_ts", F.col("request_day").cast("timestamp"))
                       .withWatermark("_day_ts", watermark_delay)
                       .dropDuplicates(["account_id", "request_day", "_day_ts"]).drop("_day_ts"))
    else:
        capped_reqs = capped_reqs.dropDuplicates(["account_id", "request_day"])
    return capped_reqs.unionByName(reqs.where(~F.col("capped")))


def run_daily_request_cap(spark: SparkSession, source_dir: str, accounts: DataFrame, market_settings: DataFrame,
                          out_dir: str, checkpoint_dir: str, pattern: str = "*.parquet",
                          watermark_delay: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the capped request stream to the end of the available files; returns the accepted requests."""
    stream = read_action_stream(spark, source_dir, pattern, max_files_per_trigger)
    out = daily_request_cap(stream, accounts, market_settings, watermark_delay)
    _run(out.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
         .option("path", out_dir))
    return spark.read.schema(out.schema).parquet(out_dir)


# --- ingest of message files ---------------------------------------------------------

def _resolve_reloads(rows: DataFrame) -> DataFrame:
    """Keep the lowest id per message content (later batches may bring a lower id)."""
    row = F.struct(*[F.col(c) for c in RELOAD_VARYING])
    kept = rows.groupBy(*CONTENT_COLUMNS).agg(F.min_by(row, F.col("account_action_id")).alias("_k"))
    return kept.select(*[F.col(f"_k.{c}").alias(c) if c in RELOAD_VARYING else F.col(c) for c in ACTION_COLUMNS])


def run_action_ingest(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                      pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest message files as a stream: quarantine bad rows, drop reloads across batches, append by load date.

    Good rows go through a streaming aggregation keyed on message content
    that keeps the lowest id seen so far (state survives restarts in the
    checkpoint); in update mode only keys whose lowest id changed are
    emitted, and each batch is written to its own (load_date, batch_id)
    partitions (one file per load date) with dynamic overwrite, so a retried
    batch replaces itself.
    Reading the table keeps the lowest id per content, which makes the result
    independent of file arrival order.
    """
    out = out_dir.rstrip("/")
    ckpt = checkpoint_dir.rstrip("/")
    stream = read_action_stream(spark, source_dir, pattern, max_files_per_trigger)
    tagged = stream.withColumn("quarantine_reason", quarantine_reason())
    _run(tagged.where(F.col("quarantine_reason").isNotNull()).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{ckpt}/quarantine").option("path", f"{out}/quarantine"))
    good = tagged.where(F.col("quarantine_reason").isNull()).drop("quarantine_reason")
    row = F.struct(*[F.col(c) for c in RELOAD_VARYING])
    lowest = good.groupBy(*CONTENT_COLUMNS).agg(F.min_by(row, F.col("account_action_id")).alias("_k"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*[F.col(f"_k.{c}").alias(c) if c in RELOAD_VARYING else F.col(c) for c in ACTION_COLUMNS])
        (rows.withColumn("load_date", F.to_date("loaded_ts")).withColumn("batch_id", F.lit(batch_id))
         .repartition("load_date")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_date", "batch_id").parquet(f"{out}/clean"))

    _run(lowest.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", f"{ckpt}/clean"))
    return read_ingested_actions(spark, out_dir)


def read_ingested_actions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean action table written by the ingest stream, one row per message content."""
    path = f"{out_dir.rstrip('/')}/clean"
    if not path_exists(spark, path):
        return spark.createDataFrame([], SCHEMAS["account_actions"]).withColumn("load_date", F.to_date("loaded_ts"))
    schema = T.StructType([*SCHEMAS["account_actions"].fields, T.StructField("load_date", T.DateType()),
                           T.StructField("batch_id", T.LongType())])
    rows = spark.read.schema(schema).parquet(path)
    return _resolve_reloads(rows.drop("load_date", "batch_id")).withColumn("load_date", F.to_date("loaded_ts"))


# --- replay of arriving messages ----------------------------------------------------------

def _current_state(spark: SparkSession, accounts: DataFrame, state_dir: str, below_batch: int | None) -> DataFrame:
    """Accounts with the state left by the latest committed batch before ``below_batch``."""
    accounts = RP.with_owner_since(accounts)
    if not path_exists(spark, state_dir):
        return accounts
    deltas = spark.read.parquet(state_dir)
    if below_batch is not None:
        deltas = deltas.where(F.col("batch_id") < below_batch)
    latest = (deltas.groupBy("account_id").agg(F.max_by(F.struct(*RP.STATE), "batch_id").alias("_d")))
    joined = accounts.join(latest, "account_id", "left")
    has = F.col("_d").isNotNull()
    return joined.select(*[F.when(has, F.col(f"_d.{c}")).otherwise(F.col(c)).alias(c) if c in RP.STATE else F.col(c)
                           for c in accounts.columns])


def run_action_replay(spark: SparkSession, source_dir: str, accounts: DataFrame, out_dir: str, checkpoint_dir: str,
                      pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Carry account state across arriving message batches.

    Each micro-batch replays its inbox messages on the state left by the
    previous batches and writes the changed accounts to ``state/batch_id=N``
    and the message outcomes to ``outcomes/batch_id=N``, both overwritten on a
    retry of the same batch.  A message that arrives late is applied when it
    arrives, as a poll would.  Returns the final state of accounts touched by
    any batch.
    """
    out = out_dir.rstrip("/")
    state_dir = f"{out}/state"
    stream = read_action_stream(spark, source_dir, pattern, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        current = _current_state(spark, accounts, state_dir, batch_id)
        steps = RP.replay_steps(batch, current)
        final = steps.groupBy("account_id").agg(F.max_by(F.struct(*RP.STATE), "account_action_id").alias("s"))
        final.select("account_id", *[F.col(f"s.{c}").alias(c) for c in RP.STATE]).write.mode("overwrite").parquet(
            f"{state_dir}/batch_id={batch_id}")
        steps.select("account_action_id", "account_id", "tran_code", "outcome").write.mode("overwrite").parquet(
            f"{out}/outcomes/batch_id={batch_id}")

    _run(stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir))
    return read_replayed_state(spark, accounts, out_dir)


def read_replayed_state(spark: SparkSession, accounts: DataFrame, out_dir: str) -> DataFrame:
    """Final state of every account touched by the replay stream, with message outcome counts."""
    out = out_dir.rstrip("/")
    state = _current_state(spark, accounts, f"{out}/state", None)
    if not path_exists(spark, f"{out}/outcomes"):
        return state.limit(0).select("account_id", *RP.STATE)
    outcomes = spark.read.parquet(f"{out}/outcomes")
    counts = outcomes.groupBy("account_id").agg(
        F.sum((F.col("outcome") == "PROCESSED").cast("int")).alias("messages_processed"),
        F.sum((F.col("outcome") == "NEEDS_REVIEW").cast("int")).alias("messages_review"),
        F.sum((F.col("outcome") == "LOADED").cast("int")).alias("messages_unhandled"))
    return state.join(counts, "account_id").select("account_id", *RP.STATE, "messages_processed", "messages_review",
                                                   "messages_unhandled")
