"""Mix sources, languages and topics to target shares of the tokens.

Iterative proportional fitting (raking) scales the table of token counts until its sums by source, by
language and by topic all meet their targets, staying as close to the observed table as it
can.  A stated share of all tokens is kept: the ratio of fitted to observed tokens is the probability with which a
cell's documents are kept.  A value with fewer tokens than its target stays whole, and the others make up for it, so a
rare value does not scale down the rest.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridbook.functions.common import bounded_broadcast
from gridbook.llm.tables import read
from gridbook.session import stored

TOPICS = 8
TOPIC_SAMPLE = 5000
NAMED_VALUES = 200
EVENNESS = 0.9
KEPT = 0.8


def _words() -> Column:
    return F.filter(F.split(F.translate(F.lower(F.coalesce("text", F.lit(""))), "\n\t\r", "   "), " "), lambda w: w != "")


def with_topics(docs: DataFrame, n_topics: int = TOPICS, sample_rows: int = TOPIC_SAMPLE) -> DataFrame:
    """Add ``_tokens`` (words of ``text``) and ``_topic``: the nearest of ``n_topics`` centres of word frequencies.

    The centres are fitted on a bounded sample, the same for every run; every document is assigned by its whole text.
    """
    words = docs.withColumn("_words", _words())
    model = Pipeline(stages=[HashingTF(inputCol="_words", outputCol="_counts", numFeatures=512), Normalizer(inputCol="_counts", outputCol="_unit"),
                             KMeans(featuresCol="_unit", predictionCol="_cluster", k=n_topics, seed=3, maxIter=10)])
    picked = docs.where(F.length("text") > 0).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows).distinct()
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id"), "topic-sample").withColumn("_words", _words()).where(F.size("_words") > 0)
    tokens = F.size("_words").cast("bigint")
    # Clustering needs clearly more distinct texts than centres; a table with fewer has one topic.
    if sample.select("_words").distinct().limit(8 * n_topics).count() < 8 * n_topics:
        return words.select(*docs.columns, tokens.alias("_tokens"), F.lit("0").alias("_topic"))
    return model.fit(sample).transform(words).select(*docs.columns, tokens.alias("_tokens"), F.col("_cluster").cast("string").alias("_topic"))


def within(target: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Shares in proportion to ``target`` that sum to one, but none above ``most``: what is cut off goes to the others."""
    capped = np.zeros(len(target), dtype=bool)
    while True:
        free = np.where(capped, 0.0, target)
        goal = np.where(capped, most, free * max(0.0, 1 - most[capped].sum()) / max(free.sum(), 1e-300))
        above = ~capped & (goal > most)
        if not above.any():
            return goal
        capped |= above


def rake(observed: np.ndarray, targets: Sequence[np.ndarray], tolerance: float = 1e-6, most_rounds: int = 500, kept: float = 0.0) -> np.ndarray:
    """Scale a table until its sums along each axis are proportional to that axis's target; zero cells stay zero.

    The result sums to one.  If it is to be a sample that holds the share ``kept`` of the observed table, no cell gets more than it has.
    Targets that contradict the zero cells or these limits cannot all be met.
    """
    fitted = observed / max(observed.sum(), 1e-300)
    most = fitted / kept if kept else np.where(fitted > 0, np.inf, 0.0)
    sums_of = lambda table, axis: table.sum(axis=tuple(a for a in range(table.ndim) if a != axis))
    goals = [within(np.where(sums_of(fitted, axis) > 0, target, 0.0), sums_of(most, axis)) for axis, target in enumerate(targets)]
    for _ in range(most_rounds):
        worst = 0.0
        for axis, goal in enumerate(goals):
            sums = sums_of(np.minimum(fitted, most), axis)
            factor = np.divide(goal, sums, out=np.zeros_like(sums), where=sums > 0)
            # Relative, so that rare values meet their targets too.
            worst = max(worst, float(np.divide(np.abs(goal - sums), goal, out=np.zeros_like(sums), where=goal > 0).max(initial=0.0)))
            fitted = fitted * np.expand_dims(factor, tuple(a for a in range(fitted.ndim) if a != axis))
        if worst < tolerance:
            break
    return np.minimum(fitted, most)


def _value(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def with_probability(docs: DataFrame, columns: Sequence[str], tokens: str, targets: Mapping[str, Mapping[str, float]] | None = None,
                     evenness: float = EVENNESS, kept: float = KEPT) -> DataFrame:
    """Add ``_probability``, with which each row is to be kept.

    ``targets`` gives shares of the tokens by column and value; values without one share what is left as they do now.  A column
    without targets aims at its present shares to the power of ``evenness``, which lifts rare values.
    The sample holds the share ``kept`` of all tokens, or less if a share in ``targets`` cannot be met otherwise.
    NULL is a value of its own.  The ``NAMED_VALUES`` largest values of a column and those in ``targets`` are raked one by one, all
    others in classes of similar size (within a factor of two), with the target that they have together.
    """
    keys = [f"v{i}" for i in range(len(columns))]
    cells = stored(docs.groupBy(*[_value(c).alias(k) for c, k in zip(columns, keys, strict=True)]).agg(F.sum(tokens).cast("double").alias("tokens")), "cells")
    total = max(cells.agg(F.sum("tokens")).first()[0] or 0.0, 1e-300)
    placed, values, goals, even = cells, [], [], []
    for i, key in enumerate(keys):
        wanted = {f"={v}": share for v, share in (targets or {}).get(columns[i], {}).items()}
        sums = cells.groupBy(key).agg(F.coalesce(F.sum("tokens"), F.lit(0.0)).alias("n"))
        largest = [f"={r[0]}" for r in sums.orderBy(F.desc("n"), key).limit(NAMED_VALUES).collect()]
        value, size = F.concat(F.lit("="), key), F.floor(F.log2(F.greatest("n", F.lit(1.0)))).cast("string")
        name = F.when(value.isin([*largest, *wanted]), value).otherwise(size).alias(f"name{i}")
        named = stored(sums.select(key, name, "n"), "values")
        aims = dict(named.groupBy(f"name{i}").agg(F.sum(F.pow(F.col("n") / total, F.lit(evenness)))).collect())  # the named ones and some sixty classes
        placed = placed.join(named.drop("n"), key)
        values.append({v: k for k, v in enumerate(dict.fromkeys([*aims, *wanted]))})
        goals.append(wanted)
        even.append(np.asarray([aims.get(v, 0.0) for v in values[i]]))
    placed = stored(placed, "placed")
    table = np.zeros([len(v) for v in values])
    for *names, n in placed.groupBy(*[f"name{i}" for i in range(len(columns))]).agg(F.sum("tokens")).collect():
        table[tuple(values[i][v] for i, v in enumerate(names))] = n or 0.0
    aims = []
    for i, wanted in enumerate(goals):
        shares = table.sum(axis=tuple(a for a in range(table.ndim) if a != i)) / max(table.sum(), 1e-300)
        if wanted:
            given = np.asarray([v in wanted for v in values[i]])
            aim = np.asarray([wanted.get(v, 0.0) for v in values[i]])
            free = np.where(given, 0.0, shares)
            aims.append(aim + free * max(0.0, 1 - aim.sum()) / max(free.sum(), 1e-300))
        else:
            aims.append(even[i])
    observed = table / max(table.sum(), 1e-300)

    def missed(sample: np.ndarray) -> float:
        """How far the sample is from the shares in ``targets``, at most."""
        sums = [sample.sum(axis=tuple(a for a in range(table.ndim) if a != i)) for i in range(table.ndim)]
        return max((abs(sums[i][values[i][v]] - aims[i][values[i][v]]) for i, wanted in enumerate(goals) for v in wanted), default=0.0)

    fitted = rake(observed, aims, kept=kept)
    if any(goals):
        least = missed(rake(observed, aims)) + 1e-5
        while missed(fitted) > least:
            kept *= 0.9
            fitted = rake(observed, aims, kept=kept)
    ratio = np.divide(fitted * kept, observed, out=np.zeros_like(table), where=table > 0)
    names = [list(v) for v in values]
    rates = [(*[names[i][at] for i, at in enumerate(cell)], float(ratio[cell])) for cell in zip(*np.nonzero(table), strict=True)]
    schema = ", ".join(f"name{i} string" for i in range(len(columns)))
    known = docs.sparkSession.createDataFrame(rates, f"{schema}, _probability double")
    rated = placed.join(F.broadcast(known), [f"name{i}" for i in range(len(columns))]).select(*[F.col(k).alias(f"_{k}") for k in keys], "_probability")
    on = reduce(Column.__and__, [_value(c) == F.col(f"_{k}") for c, k in zip(columns, keys, strict=True)])
    # Rows without tokens weigh nothing in any mix, so they stay.
    return docs.join(bounded_broadcast(rated, 100_000), on, "left").select(*docs.columns, F.coalesce("_probability", F.lit(1.0)).alias("_probability"))


def drawn(key: str = "doc_id") -> Column:
    """Whether a row is kept; the draw depends on its key alone, so it is the same in every run."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit("mix"), key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return u < F.col("_probability")


def mixed(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None) -> DataFrame:
    """A sample of ``docs`` (doc_id, text, source, lang) with the token shares of source, language and topic raked to ``targets``.

    All columns stay, whatever their names.  An empty table stays empty.
    """
    packed = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text", "source", "lang")
    rated = with_probability(with_topics(packed), ["source", "lang", "_topic"], "_tokens", targets)
    return rated.where(drawn()).select("row.*")


def mix_documents(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Every document with its topic, its tokens, the probability of being kept and whether the sample holds it."""
    docs = read(spark, snapshot_dir, "documents").select("doc_id", "text", "source", "lang")
    rows = stored(with_topics(docs).drop("text"), "topics")
    return with_probability(rows, ["source", "lang", "_topic"], "_tokens").select(
        "doc_id", "source", "lang", F.col("_topic").alias("topic"), F.col("_tokens").alias("n_tokens"), F.col("_probability").alias("probability"),
        drawn().alias("kept"))
