"""Near-duplicate embeddings through learned binary codes.

Iterative quantisation learns rotations under which the signs of a vector's components lose
little: it alternates between taking the signs and solving for the rotation that fits
them best.  The vectors' mean is taken off first, so that each sign splits them evenly even if
they all point much the same way.  The code of a vector is cut into substrings, each the key of one hash table.
Vectors that share a key and whose whole codes are close in Hamming distance fall into one
group, and within the groups the original vectors decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridbook.llm.components import connected_components
from gridbook.llm.tables import read
from gridbook.llm.vectors import good_vectors, matrix, usable
from gridbook.session import stored

SAMPLE = 10_000
FEWEST_TABLES, MOST_TABLES = 24, 128
MISSED = 0.01  # share of the pairs exactly at the threshold that may share no key
CODE_BITS = 256
BLOCK = 2048


def learn_rotations(sample: np.ndarray, n: int, steps: int = 25) -> np.ndarray:
    """``n`` rotations of unit vectors, each learned from a start of its own: shape (n, dim, dim)."""
    rng = np.random.default_rng(7)
    dim = sample.shape[1]
    out = []
    for _ in range(n):
        rotation = np.linalg.qr(rng.standard_normal((dim, dim)))[0]
        for _ in range(steps):
            signs = np.where(sample @ rotation >= 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(sample.T @ signs)
            rotation = left @ right
        out.append(rotation)
    return np.stack(out)


def flip_rate(residuals: np.ndarray, threshold: float) -> float:
    """How often a sign differs between two unit vectors whose cosine is ``threshold``, after the mean is taken off.

    The angle between two vectors grows as their common part goes; short residuals, where it grows most, decide.
    """
    if threshold >= 1:
        return 0.0
    square = max(float(np.quantile(np.square(residuals).sum(axis=1), 0.1)), 1e-12)
    return float(np.arccos(np.clip(1 - (1 - threshold) / square, 0.5, 1)) / np.pi)


def table_plan(n_vectors: int, flips: float) -> tuple[int, int]:
    """Key length and number of tables.

    A key is long enough to leave few unrelated vectors in a bucket, and the longer the keys, the more tables it takes for
    all but ``MISSED`` of the pairs to share one.  Where that would be too many tables, the keys are shorter and the buckets fuller.
    """
    bits = int(np.clip(np.ceil(np.log2(max(n_vectors, 2))), 12, 32))
    needed = lambda k: int(np.ceil(np.log(MISSED) / np.log1p(-min((1 - flips) ** k, 1 - 1e-9))))
    while bits > 8 and needed(bits) > MOST_TABLES:
        bits -= 1
    return bits, max(FEWEST_TABLES, needed(bits))


def codes_of(residuals: np.ndarray, rotations: np.ndarray, bits: int, tables: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket keys (n, tables) and packed codes (n, CODE_BITS / 64) of unit vectors less their mean."""
    signs = np.concatenate([residuals @ r >= 0 for r in rotations], axis=1)
    weights = 1 << np.arange(bits, dtype=np.int64)
    keys = np.stack([signs[:, t * bits: (t + 1) * bits] @ weights for t in range(tables)], axis=1)
    code = np.ascontiguousarray(np.packbits(signs[:, :CODE_BITS], axis=1)).view(np.uint64)
    return keys, code


def _within(a: np.ndarray, b: np.ndarray, radius: int) -> np.ndarray:
    """Which codes of ``a`` (rows) and ``b`` (columns) differ in at most ``radius`` bits."""
    differing = np.zeros((len(a), len(b)), dtype=np.uint16)
    for word in range(a.shape[1]):
        differing += np.bitwise_count(a[:, None, word] ^ b[None, :, word])
    return differing <= radius


def near_leaders(radius: int):
    """A pass over rows sorted by table and key: links each row to the earlier leaders of its bucket within ``radius``.

    A row with no leader near enough becomes one, so of a large group of copies only one does.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, leaders, ids = None, np.empty((0, CODE_BITS // 64), np.uint64), np.empty(0, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            table, key, vec = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            code = np.frombuffer(b"".join(batch.column(3).to_pylist()), dtype=np.uint64).reshape(len(vec), -1)
            starts = np.flatnonzero(np.r_[True, (table[1:] != table[:-1]) | (key[1:] != key[:-1])])
            found_a, found_b = [], []
            for at, end in zip(starts.tolist(), [*starts[1:].tolist(), len(vec)], strict=True):
                if (table[at], key[at]) != bucket:
                    bucket, leaders, ids = (table[at], key[at]), code[at: at + 1], vec[at: at + 1]
                    at += 1
                while at < end:
                    stop = min(end, at + BLOCK)
                    near = _within(code[at:stop], leaders, radius)
                    led = near.any(axis=1)
                    if not led.all():
                        # Rows without a leader become one in turn, unless one of this block has come near enough.
                        alone = np.flatnonzero(~led)
                        close = _within(code[at + alone], code[at:stop], radius)
                        chosen = []
                        for i, row in enumerate(alone.tolist()):
                            if not led[row]:
                                chosen.append(i)
                                led |= close[i]
                        leaders = np.concatenate([leaders, code[at + alone[chosen]]])
                        ids = np.concatenate([ids, vec[at + alone[chosen]]])
                        near = np.concatenate([near, close[chosen].T], axis=1)
                    row, leader = np.nonzero(near)
                    found_a.append(vec[at:stop][row])
                    found_b.append(ids[leader])
                    at = stop
            a = np.concatenate(found_a) if found_a else np.empty(0, np.int64)
            b = np.concatenate(found_b) if found_b else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return scan


def coarse_groups(vectors: DataFrame, threshold: float) -> DataFrame:
    """(vec_id, group) of the ``vectors`` (vec_id, vector) that share a bucket with a near code."""
    spark = vectors.sparkSession
    n = vectors.count()
    if n < 2:
        return spark.createDataFrame([], "vec_id bigint, group bigint")
    # Mean and rotations are fitted on a bounded sample, the same for every run; all vectors are coded.
    picked = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow()
    sample = matrix(picked.column(0).combine_chunks())
    sample = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    mean = sample.mean(axis=0)
    flips = flip_rate(sample - mean, threshold)
    bits, tables = table_plan(n, flips)
    rotations = learn_rotations(sample - mean, -(-max(tables * bits, CODE_BITS) // sample.shape[1]))
    # The expected number of differing bits at the threshold, and a margin of four standard deviations.
    radius = int(np.ceil(CODE_BITS * flips + 4 * np.sqrt(CODE_BITS * flips * (1 - flips))))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(start, BLOCK)
                vector = matrix(batch.column(1))
                keys, code = codes_of(vector / np.linalg.norm(vector, axis=1, keepdims=True) - mean, rotations, bits, tables)
                packed = np.repeat(np.array([row.tobytes() for row in code], dtype=object), tables)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.tile(np.arange(tables, dtype=np.int32), len(keys))), pa.array(keys.reshape(-1)),
                     pa.array(np.repeat(batch.column(0).to_numpy(zero_copy_only=False), tables)),
                     pa.array(packed, pa.binary())], ["table", "key", "vec_id", "code"])

    order = ["table", "key", "vec_id"]
    rows = vectors.select("vec_id", "vector").mapInArrow(encode, "table int, key bigint, vec_id bigint, code binary")
    links = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(near_leaders(radius), "a bigint, b bigint")
    links = stored(links.distinct(), "links")
    found = connected_components(links)
    return found.select(F.col("node").alias("vec_id"), F.col("component").alias("group")).unionByName(
        found.select(F.col("component").alias("vec_id"), F.col("component").alias("group")).distinct())


def _linked(threshold: float):
    """The comparison of two blocks of vectors (or of one with itself)."""
    none = np.iinfo(np.int64).max

    def compare(table: pa.Table) -> pa.Table:
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        block = table.column("block").to_numpy()
        one, two = (table.filter(pa.array(block == b)) for b in (low, high))
        a, b = (matrix(t.column("vector").combine_chunks()) for t in (one, two))
        out = [np.empty((0, 3), np.int64)]
        if len(a) and len(b):
            near = (a @ b.T) / np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)) >= threshold
            if low == high:
                np.fill_diagonal(near, False)
            ids, others = one.column("vec_id").to_numpy(), two.column("vec_id").to_numpy()
            # Smallest id that the block's links lead to, for the rows of either side.
            left, right = ids, others
            while True:
                new_left = np.minimum(left, np.where(near, right[None], none).min(axis=1))
                new_right = np.minimum(right, np.where(near, new_left[:, None], none).min(axis=0))
                if (new_left == left).all() and (new_right == right).all():
                    break
                left, right = new_left, new_right
            out.append(np.column_stack([ids, near @ two.column("copies").to_numpy(), left])[near.any(axis=1)])
            if low != high:
                out.append(np.column_stack([others, one.column("copies").to_numpy() @ near, right])[near.any(axis=0)])
        found = np.concatenate(out)
        return pa.table({"vec_id": found[:, 0], "n_links": found[:, 1], "partner": found[:, 2]})

    return compare


def near_embeddings(embeddings: DataFrame, threshold: float = 0.95) -> DataFrame:
    """vec_id, n_links and component_id of each row of ``embeddings`` (vec_id, embedding).

    Links join vectors with a cosine of ``threshold`` or more in double precision.  Vectors that are NULL or
    zero or hold NULL or non-finite components link with nothing.  Equal vectors are compared once for all of them.
    """
    good = stored(good_vectors(embeddings), "vectors")
    unique = stored(good.groupBy("key").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")), "unique")
    groups = stored(coarse_groups(unique, threshold), "groups")
    # A large group is cut into blocks, and each pair of blocks is one comparison.
    sizes = groups.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    rows = (unique.join(groups, "vec_id").join(stored(sizes, "sizes"), "group")
            .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "vec_id", "copies", "vector"))
    links = stored(rows.groupBy("group", "low", "high").applyInArrow(_linked(threshold), "vec_id bigint, n_links bigint, partner bigint"), "links")
    counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("others"))
    components = connected_components(links.select(F.col("vec_id").alias("a"), F.col("partner").alias("b")))
    facts = stored(unique.select("key", "vec_id", "copies").join(counts, "vec_id", "left").join(
        components.select(F.col("node").alias("vec_id"), "component"), "vec_id", "left").select(
        "key", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")), "facts")
    found = good.select("vec_id", "key").join(facts, "key").select("vec_id", "n_links", "component_id")
    rest = embeddings.where(F.col("vec_id").isNull() | ~usable(F.col("embedding"))).select(
        F.col("vec_id").cast("bigint"), F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").cast("bigint").alias("component_id"))
    return found.unionByName(rest)


def group_embeddings(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.95 or more, and the vector to keep of each."""
    found = near_embeddings(read(spark, snapshot_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
