"""Near-duplicate documents by one-permutation MinHash.

One hash per word shingle is enough: the hash range is cut into bins, each
bin keeps its smallest hash, and an empty bin takes the value of an occupied one, chosen by a
fixed random order of its own (optimal densification).  Bins are combined to bands; documents that
share a band fall into one bucket.  The document with the smallest id is the centre of its bucket, and
each document is compared with the centre that it meets most often, so n documents give fewer than n
candidate pairs.  Then all documents of a small bucket that are still apart are compared.  Candidates are confirmed on
their full shingle sets.

A very common passage fills a bucket with documents that are otherwise unlike.  There, two documents are compared if they share
one of their rarest shingles, which documents as alike as asked for always do.  Each document also carries a
parity sketch: two sets differ in at least as many shingles as their sketches differ in bits, which
rules out unlike pairs for certain before any text is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridbook.llm.components import connected_components, with_links
from gridbook.llm.tables import as_bytes, read
from gridbook.session import stored

BANDS, ROWS = 32, 5
BINS = BANDS * ROWS
SMALL_BUCKET = 9  # documents that are compared with each other in full
BLOCK = 2048  # documents of a crowd that one step compares with as many others
PARITY_BITS = 512
_rng = np.random.default_rng(20_250_109)
# For each bin, the order in which it looks for an occupied one.
_ORDER = np.argsort(_rng.random((BINS, BINS)), axis=1).argsort(axis=1).astype(np.int32)
_MIX = _rng.integers(1, 1 << 63, size=(BANDS, ROWS), dtype=np.uint64) | np.uint64(1)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``words`` words.

    Words are runs without ASCII white space, with A-Z in lower case.  A text with fewer words has
    one shingle of all of them, and one without words has none.
    """
    tokens = text.lower().split()
    if not tokens:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), dtype=np.uint64, count=len(tokens))
    n = min(words, len(tokens))
    rolled = hashes[: len(hashes) - n + 1].copy()
    for k in range(1, n):
        rolled = _mixed(rolled * _GOLDEN) + hashes[k: len(hashes) - n + 1 + k]
    return np.unique(_mixed(rolled + np.uint64(n)))


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One bucket key for each band of a non-empty shingle set."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)  # sorted, like the hashes
    occupied, first = np.unique(bins, return_index=True)
    occupied = occupied.astype(np.int64)
    values = np.zeros(BINS, dtype=np.uint64)
    values[occupied] = shingles[first]
    if len(occupied) < BINS:
        empty = np.ones(BINS, dtype=bool)
        empty[occupied] = False
        empty = np.flatnonzero(empty)
        values[empty] = values[occupied[_ORDER[np.ix_(empty, occupied)].argmin(axis=1)]]
    bands = (values.reshape(BANDS, ROWS) * _MIX).sum(axis=1, dtype=np.uint64)
    return _mixed(bands + np.arange(BANDS, dtype=np.uint64) * _GOLDEN).view(np.int64)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit for each of ``PARITY_BITS`` cells, set if an odd number of shingles falls into it, in 64-bit words."""
    cells = (shingles % np.uint64(PARITY_BITS)).astype(np.int64)
    return np.packbits((np.bincount(cells, minlength=PARITY_BITS) & 1).astype(np.uint8)).view(np.int64)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, set_key (128-bit hash of the set), bands and parity of each row of ``docs``; an empty set has only its size."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands, parity = [], [], [], []
            for text in as_bytes(batch.column(1)):
                found = shingle_set(text, words)
                sizes.append(len(found))
                keys.append(xxhash.xxh3_128_digest(found) if len(found) else None)
                bands.append(band_keys(found) if len(found) else None)
                parity.append(parity_sketch(found) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64())),
                 pa.array(parity, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "bands", "parity"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        sketch, "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>, parity array<bigint>")


def star_pairs(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of the centre a of a bucket, its smallest id, and each other id b in it, with their number ``n``.

    So every id that shares a bucket is in one of them.
    ``members`` has bucket and id.  The rows are range-partitioned and sorted, so that a large bucket spreads over several
    partitions.  Each part has a centre of its own; the parts' centres are paired by their bucket.
    """

    def stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = centre = None
        first = True
        for batch in batches:
            if not batch.num_rows:
                continue
            buckets, ids = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            starts = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
            centres = ids[starts]
            if buckets[0] == bucket:
                centres[0] = centre
            every = np.repeat(centres, np.diff(np.r_[starts, len(ids)]))
            pairs = every != ids
            yield _rows(None, every[pairs], ids[pairs])
            if first:
                yield _rows(buckets[:1], ids[:1], ids[:1])
                first = False
            bucket, centre = buckets[-1], centres[-1]
        if bucket is not None:
            yield _rows(np.asarray([bucket]), np.asarray([centre]), np.asarray([centre]))

    def _rows(bucket, a, b) -> pa.RecordBatch:
        cut = pa.nulls(len(a), pa.int64()) if bucket is None else pa.array(bucket)
        return pa.RecordBatch.from_arrays([cut, pa.array(a), pa.array(b)], ["bucket", "a", "b"])

    ordered = members.select("bucket", "id").repartitionByRange("bucket", "id").sortWithinPartitions("bucket", "id")
    found = stored(ordered.mapInArrow(stars, "bucket bigint, a bigint, b bigint").groupBy("bucket", "a", "b").agg(F.count(F.lit(1)).alias("n")), "stars")
    # Centres of the first and last bucket of each partition: two rows a partition, whatever the data.
    ends = found.where(F.col("bucket").isNotNull())
    joined = ends.join(F.broadcast(ends.groupBy("bucket").agg(F.min("a").alias("low"))), "bucket").where("low < a").select(F.col("low").alias("a"), "b", "n")
    return found.where(F.col("bucket").isNull()).select("a", "b", "n").unionByName(joined)


def most_met(stars: DataFrame) -> DataFrame:
    """One pair (a, b) for each b of ``stars``: a is the centre that b meets most often."""
    return stars.groupBy("b").agg(F.max_by("a", F.struct("n", -F.col("a"))).alias("a")).select("a", "b")


def _near(a: str, b: str, percent: int) -> Column:
    """Whether sizes and parity sketches allow the documents with prefixes ``a`` and ``b`` to be ``percent`` per cent similar."""
    size_a, size_b = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    bits = sum((F.bit_count(F.col(f"{a}.parity")[i].bitwiseXOR(F.col(f"{b}.parity")[i])) for i in range(PARITY_BITS // 64)), F.lit(0))
    # Sets of a and b shingles that are p per cent similar differ in at most (a + b) * (100 - p) / (100 + p).
    return (100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b)) & (bits * (100 + percent) <= (size_a + size_b) * (100 - percent))


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def small_bucket_pairs(members: DataFrame, percent: int) -> DataFrame:
    """All pairs (a < b) of the small buckets of ``members`` (bucket, id, component, n_shingles, parity) that may be alike but are apart."""
    few = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    chosen = members.join(few.where((F.col("n") <= SMALL_BUCKET) & (F.col("low") < F.col("high"))).select("bucket"), "bucket", "left_semi")
    apart = (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.component") < F.col("y.component"))
    return _ordered(chosen.alias("x").join(chosen.alias("y"), apart & _near("x", "y", percent)))


def crowded(members: DataFrame) -> DataFrame:
    """The ids in buckets of ``members`` that are not small and hold more than one component."""
    many = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    return members.join(many.where((F.col("n") > SMALL_BUCKET) & (F.col("low") < F.col("high"))).select("bucket"), "bucket", "left_semi").select("id").distinct()


def rare_shingles(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """(id, shingle, slack) of the shingles through which each text of ``texts`` (id, text, n_shingles) can meet a similar one.

    Order all shingles by the number of texts that have them.  Two sets that are ``percent`` per cent similar have few shingles
    before the first one they share, so the rarest of each set are enough to find it.  ``slack`` tells how many they may be:
    a pair can be similar only if the two slacks of that shingle add up to zero or more.  Shingles of one text alone only count.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(as_bytes(batch.column(1))):
                found = shingle_set(text, words).view(np.int64)
                same = lambda column: pa.array(np.full(len(found), batch.column(column)[row].as_py()))
                yield pa.RecordBatch.from_arrays([same(0), same(2), pa.array(found)], ["id", "n_shingles", "shingle"])

    every = texts.select("id", "text", "n_shingles").mapInArrow(spread, "id bigint, n_shingles bigint, shingle bigint")
    common = every.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    sets = every.join(common, "shingle").groupBy("id", "n_shingles").agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("shared"))
    placed = (sets.select("id", "n_shingles", (F.col("n_shingles") - F.size("shared")).alias("own"), F.posexplode("shared").alias("at", "s"))
              .withColumn("before", F.col("own") + F.col("at")).where(100 * F.col("before") <= (100 - percent) * F.col("n_shingles")))
    return placed.select("id", "s.shingle", ((100 - percent) * F.col("n_shingles") - (100 + percent) * F.col("before")).alias("slack"))


def crowded_pairs(members: DataFrame, rare: DataFrame, percent: int) -> DataFrame:
    """All pairs (a < b) of ``members`` (id, component, n_shingles, parity) that may be alike but are apart.

    ``rare`` has the rare shingles of each id with their slack.  First they tell which components may hold such a pair.  Then the
    documents of the smaller component are compared with those of the larger one by size and parity sketch, block by block.
    """
    tokens = rare.join(members.select("id", "component"), "id")
    groups = lambda df, name: df.groupBy("shingle", F.col("component").alias(name)).agg(F.max("slack").alias(f"{name}_slack"))
    met = (groups(tokens.where("slack >= 0"), "one").join(groups(tokens, "other"), "shingle").where("one <> other and one_slack + other_slack >= 0")
           .select(F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other")).distinct())
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    size = lambda name: sizes.select(F.col("component").alias(name), F.col("n").alias(f"n_{name}"))
    one_larger = F.col("n_one") >= F.col("n_other")
    larger = F.when(one_larger, F.struct(F.col("one").alias("home"), F.col("other").alias("from"))).otherwise(F.struct(F.col("other").alias("home"), F.col("one").alias("from")))
    visits = (met.join(size("one"), "one").join(size("other"), "other").select(larger.alias("v")).select("v.*"))
    block = lambda column: F.pmod(F.xxhash64("id"), F.ceil(F.col(column) / BLOCK)).cast("int")
    guests = stored(visits.join(members.withColumnRenamed("component", "from"), "from").select("home", "id", "n_shingles", "parity"), "guests")
    crowds = guests.groupBy("home").agg(F.count(F.lit(1)).alias("n_guests"))
    rounds = sizes.withColumnRenamed("component", "home").join(crowds, "home")
    each = lambda column: F.explode(F.sequence(F.lit(0), (F.ceil(F.col(column) / BLOCK) - 1).cast("int")))
    at_home = (members.withColumnRenamed("component", "home").join(rounds, "home").withColumn("row", block("n")).withColumn("column", each("n_guests"))
               .select("home", "row", "column", "id", "n_shingles", "parity"))
    visiting = (guests.join(rounds, "home").withColumn("column", block("n_guests")).withColumn("row", each("n"))
                .select("home", "row", "column", "id", "n_shingles", "parity"))

    def compare(home: pa.Table, guests: pa.Table) -> pa.Table:
        (ids, sizes, bits), others = _arrays(home), _arrays(guests)
        found = [np.empty((0, 2), dtype=np.int64)]
        for id_, size, sketch in zip(*others, strict=True):
            near = 100 * np.minimum(sizes, size) >= percent * np.maximum(sizes, size)
            apart = np.bitwise_count((bits[near] ^ sketch).view(np.uint64)).sum(axis=1, dtype=np.int64)
            # Sets of a and b shingles that are p per cent similar differ in at most (a + b) * (100 - p) / (100 + p).
            hits = ids[near][apart * (100 + percent) <= (sizes[near] + size) * (100 - percent)]
            found.append(np.column_stack([np.minimum(hits, id_), np.maximum(hits, id_)]))
        pairs = np.concatenate(found)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    cells = ["home", "row", "column"]
    return at_home.groupBy(*cells).cogroup(visiting.groupBy(*cells)).applyInArrow(compare, "a bigint, b bigint").distinct()


def _arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, set sizes and parity sketches."""
    rows = rows.combine_chunks()
    parity = rows["parity"].combine_chunks().flatten().to_numpy(zero_copy_only=False) if len(rows) else np.empty(0, dtype=np.int64)
    return rows["id"].to_numpy(), rows["n_shingles"].to_numpy(), parity.reshape(-1, PARITY_BITS // 64)


def confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) of ``texts`` (id, text) whose full shingle sets share at least ``percent`` per cent of their union."""
    both = (pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").select("a", "b", "text_a", "text_b"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, of_centre = None, None  # the join leaves the rows of a centre together
        for batch in batches:
            keep = []
            text_a = batch.column(2)
            for row, (a, text_b) in enumerate(zip(batch.column(0).to_pylist(), as_bytes(batch.column(3)), strict=True)):
                if a != centre:
                    centre, of_centre = a, shingle_set((text_a[row].as_py() or "").encode(), words)
                other = shingle_set(text_b, words)
                small, large = sorted((of_centre, other), key=len)
                if 100 * len(small) < percent * len(large):
                    keep.append(False)
                    continue
                shared = len(np.intersect1d(small, large, assume_unique=True))
                keep.append(100 * shared >= percent * (len(small) + len(large) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(check, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links of at least ``percent`` per cent
    similarity lead to.  Documents without words link with nothing, and rows without an id have no
    component.  Rows that share an id are one document for the links, each with its own size.
    """
    sketched = stored(sketches(docs, words), "sketches")
    # Equal sets need no comparison: the smallest id stands for all of them.
    unique = stored(sketched.where("doc_id is not null and set_key is not null").groupBy("set_key")
                    .agg(F.min("doc_id").alias("id"), *(F.first(c).alias(c) for c in ("bands", "n_shingles", "parity"))), "sets")
    copies = sketched.where("doc_id is not null").join(unique.select("set_key", "id"), "set_key").where("doc_id <> id")
    links = stored(copies.select(F.col("id").alias("a"), F.col("doc_id").alias("b")), "copies")
    stars = star_pairs(unique.select("id", F.explode("bands").alias("bucket")))
    pairs = stored(most_met(stars), "pairs")
    # Every document that shares a bucket is in the stars, also one that is nobody's chosen centre, so their texts serve all
    # steps.  The join is a shuffle at any size, since the ids grow with the documents.
    wanted = stars.select(F.explode(F.array("a", "b")).alias("id")).distinct().hint("merge")
    texts = stored(docs.select(F.col("doc_id").cast("bigint").alias("id"), "text").join(wanted, "id").dropDuplicates(["id"]), "texts")
    sharing = stored(unique.join(wanted, "id").select("id", "n_shingles", "parity", "bands"), "sharing")
    groups = connected_components(links.unionByName(stored(confirmed(pairs, texts, words, percent), "links")))

    def placed(*columns: str) -> DataFrame:
        found = groups.select(F.col("node").alias("id"), "component")
        return sharing.join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component"), "n_shingles", *columns)

    def linked(candidates: DataFrame) -> DataFrame:
        new = stored(confirmed(stored(candidates.join(pairs, ["a", "b"], "left_anti"), "pairs"), texts, words, percent), "links")
        return groups if new.isEmpty() else with_links(groups, new)

    in_buckets = lambda: placed("parity", F.explode("bands").alias("bucket"))
    groups = linked(small_bucket_pairs(in_buckets(), percent))
    crowd = stored(crowded(in_buckets()), "crowd")
    if not crowd.isEmpty():
        members = stored(placed("parity").join(crowd, "id"), "members")
        rare = rare_shingles(texts.join(members.select("id", "n_shingles"), "id"), words, percent)
        groups = linked(crowded_pairs(members, stored(rare, "rare"), percent))
    found = groups.select(F.col("node").alias("doc_id"), "component")
    return (sketched.select("doc_id", "n_shingles").join(found, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the smallest doc_id of each group of near duplicates; rows without an id stay."""
    gone = near_duplicates(docs, words, percent).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def group_documents(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Groups of documents whose two-word shingles agree to at least 80 per cent, and the one to keep."""
    found = near_duplicates(read(spark, snapshot_dir, "documents"), words=2, percent=80)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
