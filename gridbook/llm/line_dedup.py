"""Drop lines that many documents repeat, keeping each in one document.

Every line becomes a row (128-bit hash of its normal form, document, position).
The rows are range-partitioned and sorted by hash, document (largest id first)
and position, so one pass over a partition meets the document that keeps a
line first and then the repeats to drop.  A range may cut a very common line in
two; such lines are settled by a small table with the two outermost hashes of each
partition.  The result is no text but a compressed bitmap per changed document.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridbook.functions.common import spare_prefix
from gridbook.llm.tables import as_bytes, read
from gridbook.session import stored

LINE_SCHEMA = "h1 bigint, h2 bigint, doc_id bigint, text_key bigint, position int"
# Rows of the sorted pass: repeats to drop, rows that another partition may decide, and rows seen only as evidence.
DROP, OPEN, WITNESS = 0, 1, 2


def line_rows(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row for each line of ``docs`` (doc_id, text, text_key) whose normal form has ``min_chars`` or more code points.

    The normal form has no ASCII white space at its ends and A-Z in lower case.
    """

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_128_digest
        for batch in batches:
            hashes, doc, positions = [], [], []
            for row, text in enumerate(as_bytes(batch.column(1))):
                for at, line in enumerate(text.split(b"\n")):
                    if len(line) < min_chars:
                        continue
                    key = line.strip().lower()
                    if len(key) >= 4 * min_chars or (len(key) >= min_chars and len(key.decode()) >= min_chars):
                        hashes.append(digest(key))
                        doc.append(row)
                        positions.append(at)
            pair = np.frombuffer(b"".join(hashes), dtype="<i8").reshape(-1, 2)
            doc = np.asarray(doc, dtype=np.int64)
            ids = [batch.column(c).to_numpy(zero_copy_only=False)[doc] for c in (0, 2)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(pair[:, 0]), pa.array(pair[:, 1]), *map(pa.array, ids), pa.array(np.asarray(positions, dtype=np.int32))],
                ["h1", "h2", "doc_id", "text_key", "position"])

    return docs.select("doc_id", "text", "text_key").mapInArrow(explode, LINE_SCHEMA)


def repeats_in_order(min_docs: int):
    """The pass over one sorted partition: yields dropped rows at once and marks those of the first and last hash.

    Between batches it holds only the rows of the current line, and of these only
    ``min_docs`` once that many documents have been seen.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 6), dtype=np.int64)  # h1, h2, doc_id, text_key, position, already dropped
        first = None  # the first hash of the partition, as long as it may go on

        def out(rows: np.ndarray, kind) -> pa.RecordBatch:
            kinds = np.broadcast_to(np.asarray(kind, dtype=np.int32), len(rows))
            return pa.RecordBatch.from_arrays([pa.array(kinds), *[pa.array(rows[:, i]) for i in range(5)]],
                                              ["kind", "h1", "h2", "doc_id", "text_key", "position"])

        for batch in batches:
            new = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns] + [np.zeros(batch.num_rows, np.int64)])
            if first is None and len(new):
                first = tuple(new[0, :2])
            if first:
                same = (new[:, 0] == first[0]) & (new[:, 1] == first[1])
                yield out(new[same], OPEN)
                if same.all():
                    continue
                first, new = (), new[~same]
            rows = np.concatenate([held, new])
            starts = np.flatnonzero(np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)])
            line = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(rows)]))
            next_doc = np.r_[True, rows[1:, 2] != rows[:-1, 2]]
            next_doc[starts] = True
            n_docs = np.add.reduceat(next_doc, starts)
            drop = (n_docs[line] >= min_docs) & (rows[:, 2] != rows[starts[line], 2])
            yield out(rows[drop & (rows[:, 5] == 0)], DROP)
            rows[drop, 5] = 1
            held = rows[starts[-1]:]
            if n_docs[-1] >= min_docs:
                held = held[np.flatnonzero(next_doc[starts[-1]:])[:min_docs]]
        yield out(held, np.where(held[:, 5] == 1, WITNESS, OPEN))

    return scan


def keep_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """For each document that loses lines: doc_id, text_key, n_dropped and ``keep`` (see ``kept_lines``).

    Lines found in at least ``min_docs`` documents stay only in the largest
    doc_id.  ``docs`` needs doc_id and text.  Rows without an id and rows without text lose
    nothing; rows that share an id count as one document, and ``text_key`` tells them apart.
    """
    keyed = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", text_key())
    order = [F.col("h1"), F.col("h2"), F.col("doc_id").desc(), F.col("text_key"), F.col("position")]
    lines = line_rows(keyed, min_chars).repartitionByRange(*order).sortWithinPartitions(*order)
    seen = stored(lines.mapInArrow(repeats_in_order(min_docs), f"kind int, {LINE_SCHEMA.replace('position int', 'position bigint')}"), "lines")
    edge = seen.where(F.col("kind") != DROP)
    # At most two hashes for each partition of the pass, so the table can be sent to every task.
    settled = (edge.groupBy("h1", "h2", "doc_id").agg(F.lit(1).alias("one")).groupBy("h1", "h2")
               .agg(F.count("one").alias("n_docs"), F.max("doc_id").alias("keeper")).where(F.col("n_docs") >= min_docs))
    late = (edge.where(F.col("kind") == OPEN).join(F.broadcast(settled), ["h1", "h2"]).where(F.col("doc_id") < F.col("keeper")))
    dropped = seen.where(F.col("kind") == DROP).select("doc_id", "text_key", "position").unionByName(
        late.select("doc_id", "text_key", "position"))
    # Rows repeated in full give each position more than once.
    positions = dropped.groupBy("doc_id", "text_key").agg(F.collect_set("position").alias("positions"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.asarray(p, dtype=np.int64) for p in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(p) for p in found], pa.int64()), pa.array([_bitmap(p) for p in found], pa.binary())],
                ["doc_id", "text_key", "n_dropped", "keep"])

    return positions.mapInArrow(pack, "doc_id bigint, text_key bigint, n_dropped bigint, keep binary")


def text_key():
    """Tells apart the texts of rows that share an id."""
    return F.xxhash64("text").alias("text_key")


def _bitmap(dropped: np.ndarray) -> bytes:
    bits = np.ones(8 * (int(dropped.max()) // 8 + 1), dtype=bool)
    bits[dropped] = False
    return zlib.compress(np.packbits(bits).tobytes())


def kept_lines(text: bytes, keep: bytes | None) -> tuple[int, bytes]:
    """Number of lines of a text, and the kept ones joined again; lines beyond the bitmap stay."""
    if keep is None:
        return text.count(b"\n") + 1, text
    lines = text.split(b"\n")
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), dtype=np.uint8)).tolist()
    bits += [1] * (len(lines) - len(bits))
    return len(lines), b"\n".join([line for line, bit in zip(lines, bits, strict=False) if bit])


def _with_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``docs`` with two more columns at the end: the number of dropped lines and the bitmap, NULL where no line is dropped."""
    own = spare_prefix(docs)
    found = bitmaps.select(*[F.col(c).alias(own + c) for c in ("doc_id", "text_key", "n_dropped", "keep")])
    return docs.join(found, (F.col("doc_id") == F.col(f"{own}doc_id")) & (F.xxhash64("text") == F.col(f"{own}text_key")), "left").drop(
        f"{own}doc_id", f"{own}text_key")


def without_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` with the lines dropped from ``text``; all columns stay, and ``n_chars`` follows the text if it is there."""
    joined = _with_bitmaps(docs, keep_bitmaps(docs, min_chars, min_docs))
    names = docs.columns
    at = names.index("text")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(batch.columns[: len(names)])
            keep = batch.column(len(names) + 1).to_pylist()
            texts = columns[at].cast(pa.binary()).to_pylist()
            columns[at] = pa.array([t if k is None else kept_lines(t, k)[1] for t, k in zip(texts, keep, strict=True)], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    changed = joined.mapInArrow(apply, docs.schema)
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in names else changed


def deduplicate_lines(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Line counts and the SHA-256 of what stays of every document, after lines found in three or more of them are dropped."""
    docs = read(spark, snapshot_dir, "documents").select("doc_id", "text")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [kept_lines(t, k) for t, k in zip(as_bytes(batch.column(1)), batch.column(3).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in kept], pa.int64()), batch.column(2).fill_null(0),
                 pa.array([hashlib.sha256(t).hexdigest() for _, t in kept], pa.string())], ["doc_id", "n_lines", "n_dropped", "kept_sha256"])

    return _with_bitmaps(docs, keep_bitmaps(docs)).mapInArrow(
        digest, "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string")
