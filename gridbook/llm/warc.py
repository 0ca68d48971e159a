"""Content-addressed web archive.

An archive is two Parquet tables.  ``payloads`` stores the bytes of each distinct
payload once, under its SHA-256; ``records`` keeps the exact header bytes of
every WARC 1.1 record with the address of its payload.  Reading checks each
stored payload against its address, and a join puts the original records together again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridbook.llm.tables import read
from gridbook.session import scratch_dir

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(data: Column) -> Column:
    """SHA-1 in upper-case base32, the usual form of WARC payload digests.

    Five hex digits are twenty bits, or four base32 digits.
    """
    digest = F.sha1(data)
    out = []
    for at in range(1, 41, 5):
        bits = F.conv(F.substring(digest, at, 5), 16, 10).cast("int")
        out += [F.substring(F.lit(BASE32), F.shiftright(bits, shift).bitwiseAND(F.lit(31)) + 1, F.lit(1)) for shift in (15, 10, 5, 0)]
    return F.concat(*out)


def _record_id(page_id: Column) -> Column:
    """A UUID of version 8 that spells out the page's id, so that readers get it back from the record."""
    digits = F.lower(F.lpad(F.hex(F.coalesce(page_id.cast("bigint"), F.lit(0))), 16, "0"))
    part = lambda at, n: F.substring(digits, at, n)
    known = F.when(page_id.isNull(), F.lit("-900")).otherwise(F.lit("-800"))
    return F.concat(F.lit("<urn:uuid:"), part(1, 8), F.lit("-"), part(9, 4), F.lit("-8"), part(13, 3), known, part(16, 1), F.lit("-706167650000>"))


def _page_id(record_id: Column) -> Column:
    """The page's id in a record id; NULL for pages without one and for an empty record id."""
    pattern = "^<urn:uuid:(.{8})-(.{4})-8(.{3})-800(.)-.*$"
    return F.when(record_id.rlike(pattern), F.conv(F.regexp_replace(record_id, pattern, "$1$2$3$4"), 16, -10).cast("bigint"))


def _field(name: str) -> Column:
    """A named field of the record in ``header``; empty if it has none."""
    return F.regexp_extract(F.col("header").cast("string"), rf"\r\n{name}: ([^\r\n]*)", 1)


def _headers(captured_at: str) -> Column:
    """WARC and HTTP header bytes of a row with its ``record_type``."""
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"))
    revisit = F.col("record_type") == "revisit"
    block = F.octet_length(http) + F.when(revisit, F.lit(0)).otherwise(F.col("payload_bytes"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    clean_url = F.regexp_replace(F.coalesce("url", F.lit("")), "[\r\n]", "")
    return F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.col("record_type")), line("WARC-Record-ID", _record_id(F.col("page_id"))),
        line("WARC-Date", F.lit(captured_at)), line("WARC-Target-URI", clean_url),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(revisit, F.concat(line("WARC-Refers-To", _record_id(F.col("refers_to"))), line("WARC-Profile", F.lit(REVISIT_PROFILE))))
        .otherwise(F.lit("")),
        line("Content-Type", F.lit("application/http; msgtype=response")), line("Content-Length", block.cast("string")),
        F.lit("\r\n"), http).cast("binary")


def write_archive(pages: DataFrame, path: str, captured_at: str, min_revisit_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to a new archive at ``path``.

    Of the pages with equal payloads the one with the largest id is the response
    and the others revisit it; payloads shorter than ``min_revisit_bytes`` are
    always responses.  A NULL html is an empty payload, a NULL url an empty
    address; rows without an id are responses unless a page with an id has
    their payload.  Repeated rows are repeated records.
    """
    body = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    addressed = pages.select("page_id", "url", body.alias("payload")).withColumn("address", F.sha2("payload", 256))
    (addressed.groupBy("address").agg(F.max("page_id").alias("response_id"), F.first("payload").alias("payload"))
     .withColumns({"payload_bytes": F.octet_length("payload").cast("bigint"), "payload_digest": sha1_base32(F.col("payload"))})
     .write.parquet(f"{path}/payloads"))
    # The stored index has one row per address, so a payload with very many pages is split across tasks by this join.
    index = pages.sparkSession.read.parquet(f"{path}/payloads").drop("payload")
    first = F.col("response_id").isNull() | F.col("page_id").eqNullSafe(F.col("response_id")) | (F.col("payload_bytes") < min_revisit_bytes)
    (addressed.select("page_id", "url", "address").join(index, "address")
     .withColumn("record_type", F.when(first, F.lit("response")).otherwise(F.lit("revisit")))
     .withColumn("refers_to", F.when(F.col("record_type") == "revisit", F.col("response_id")))
     .select("address", _headers(captured_at).alias("header"))
     .write.parquet(f"{path}/records"))


def _checked_payloads(spark: SparkSession, path: str) -> DataFrame:
    """The stored payloads; the read fails if bytes don't match their address."""
    stored = spark.read.parquet(f"{path}/payloads").select("address", "payload")
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("address")))
    return stored.withColumn("payload", F.when(F.sha2("payload", 256) == F.col("address"), F.col("payload")).otherwise(damaged.cast("binary")))


def _parsed(spark: SparkSession, path: str) -> DataFrame:
    """The stored records with what their header bytes say: ids of the page and of the one it revisits, and the type."""
    return spark.read.parquet(f"{path}/records").select(
        "address", "header", _page_id(_field("WARC-Record-ID")).alias("page_id"), _field("WARC-Type").alias("record_type"),
        _page_id(_field("WARC-Refers-To")).alias("refers_to"))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per record, parsed from its header, with length and digest of its full payload.

    Both are worked out from the stored bytes; the read fails if the header states others.
    """
    facts = _checked_payloads(spark, path).select(
        "address", F.octet_length("payload").cast("bigint").alias("payload_bytes"), sha1_base32(F.col("payload")).alias("payload_digest"))
    stated = F.regexp_extract(F.col("header").cast("string"), r"\r\nContent-Length: (\d+)\r\n\r\n$", 1)  # of the HTTP header, which comes last
    agrees = (_field("WARC-Payload-Digest") == F.concat(F.lit("sha1:"), F.col("payload_digest"))) & (stated == F.col("payload_bytes").cast("string"))
    damaged = F.raise_error(F.concat(F.lit("damaged record "), _field("WARC-Record-ID"))).cast("string")
    return (_parsed(spark, path).join(facts, "address")
            .select("page_id", "payload_bytes", F.when(agrees, F.col("payload_digest")).otherwise(damaged).alias("payload_digest"), "record_type", "refers_to"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The original records: ``record`` holds the bytes as in a WARC file, ``payload`` the full payload (also of revisits)."""
    end = F.lit(b"\r\n\r\n")
    body = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return (_parsed(spark, path).join(_checked_payloads(spark, path), "address")
            .select("page_id", "record_type", "refers_to", F.concat("header", body, end).alias("record"), "payload"))


def archive_pages(spark: SparkSession, snapshot_dir: str, captured_at: str = "2025-01-09T12:00:00Z") -> DataFrame:
    """Archive every web page in the shared scratch folder and list the records read back from there."""
    path = scratch_dir(spark, "archive")
    write_archive(read(spark, snapshot_dir, "pages"), path, captured_at)
    return read_index(spark, path)
