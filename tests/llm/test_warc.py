"""The archive gives every record back, and stores equal payloads once."""

import base64
import hashlib

import pytest
from pyspark.sql import functions as F

from gridbook.llm.warc import archive_pages, read_index, read_records, write_archive

# Pages made up for the test: copies, an empty and a missing payload, a page without id, a header break in an address.
PAGES = [(1, "http://a", "<p>é</p>"), (5, "http://b", "<p>é</p>"), (3, "http://c", "<p>é</p>"), (2, None, ""), (4, "http://d\r\nX: y", None),
         (None, "http://e", "<p>é</p>"), (9, "http://f", "only"), (9, "http://f", "only")]


def test_round_trip(spark, tmp_path):
    df = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    path = str(tmp_path / "archive")
    write_archive(df, path, "2025-01-01T00:00:00Z")
    rows = read_records(spark, path).collect()
    assert sorted((r.page_id or 0, bytes(r.payload)) for r in rows) == sorted((p or 0, (h or "").encode()) for p, _, h in PAGES)
    assert spark.read.parquet(f"{path}/payloads").count() == 3
    for r in rows:
        head, http, rest = bytes(r.record).split(b"\r\n\r\n", 2)
        fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
        assert int(fields[b"Content-Length"]) == len(http) + 4 + len(rest) - 4
        assert rest == (b"" if r.record_type == "revisit" else bytes(r.payload)) + b"\r\n\r\n"
        assert b"X" not in fields and fields[b"WARC-Type"].decode() == r.record_type
    refers = {r.page_id: (r.record_type, r.refers_to) for r in rows if r.page_id}
    assert refers == {1: ("revisit", 5), 3: ("revisit", 5), 5: ("response", None), 2: ("revisit", 4), 4: ("response", None), 9: ("response", None)}


def test_short_payloads_stay_responses_and_damage_is_found(spark, tmp_path):
    df = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string")
    path = str(tmp_path / "archive")
    write_archive(df, path, "2025-01-01T00:00:00Z", min_revisit_bytes=3)
    assert {r.record_type for r in read_index(spark, path).collect()} == {"response"}
    other = str(tmp_path / "other")
    write_archive(df.limit(0), other, "2025-01-01T00:00:00Z")
    assert read_index(spark, other).count() == 0
    spark.read.parquet(f"{path}/payloads").selectExpr("address", "cast('zz' as binary) payload").write.parquet(f"{tmp_path}/bad/payloads")
    spark.read.parquet(f"{path}/records").write.parquet(f"{tmp_path}/bad/records")
    with pytest.raises(Exception, match="damaged payload"):
        read_index(spark, f"{tmp_path}/bad").collect()


def test_the_index_says_what_the_record_headers_say(spark, tmp_path):
    """Headers changed on purpose: another type is returned as it stands, another digest is refused."""
    ids = [0, -1, 2**63 - 1, None]
    path = str(tmp_path / "archive")
    write_archive(spark.createDataFrame([(i, "u", f"page {i}") for i in ids], "page_id long, url string, html string"), path, "2025-01-01T00:00:00Z")
    assert {r.page_id for r in read_index(spark, path).collect()} == set(ids)

    def changed(name, old, new):
        spark.read.parquet(f"{path}/payloads").write.parquet(f"{tmp_path}/{name}/payloads")
        records = spark.read.parquet(f"{path}/records")
        header = F.replace(F.col("header").cast("string"), F.lit(old), F.lit(new)).cast("binary")
        records.withColumn("header", header).write.parquet(f"{tmp_path}/{name}/records")
        return read_index(spark, f"{tmp_path}/{name}")

    assert {r.record_type for r in changed("type", "WARC-Type: response", "WARC-Type: resource").collect()} == {"resource"}
    with pytest.raises(Exception, match="damaged record"):
        changed("digest", "Digest: sha1:", "Digest: sha1:A").collect()


def test_all_pages(spark, small):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{small}/pages.parquet").collect()}
    rows = archive_pages(spark, small).collect()
    last = {}
    for page_id, data in pages.items():
        last[data] = max(page_id, last.get(data, -1))
    assert len(rows) == len(pages)
    for r in rows:
        data = pages[r.page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if last[data] == r.page_id else ("revisit", last[data]))
