"""Toxicity of documents: boosted trees over a few dense features, with calibrated scores.

The features are shares and counts of a text: words of two lexicons (a short fixed one and
one learned from labelled documents), how near a second person stands to them, capitals, punctuation and
disguised spellings.  Gradient-boosted trees turn them into a score, and isotonic regression into a probability.
Training uses a bounded sample; every document is scored on its whole text.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from math import log1p

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridbook.functions.common import spare_prefix
from gridbook.llm.tables import as_bytes, read
from gridbook.session import stored

SAMPLE_PER_CLASS = 6000
REJECT_FROM = 0.3
# Insults of the corpus languages (English, French, German, Spanish) and second-person words.
INSULTS = frozenset("""idiot idiots moron morons stupid loser losers scum trash pathetic worthless disgusting clown dumb imbecile jerk
 connard abruti crétin imbécile salaud débile arschloch dummkopf abschaum trottel vollidiot mistkerl idiota imbécil estúpido
 estúpida basura gilipollas cabrón asqueroso""".encode().split())
SECOND_PERSON = frozenset("you your yours yourself u tu te toi ton vous votre du dich dir dein ihr euch usted ustedes ti tus".encode().split())
STEM = 4  # letters of a word's beginning that also count as lexicon entries, for inflected forms
NEAR = 5  # words between an insult and the person it is meant for
_SPACES = bytes(32 if chr(b) in string.punctuation else b for b in range(256))
_PLAIN = bytes.maketrans(b"013457@$!", b"oieastasi")
_DISGUISED = re.compile(rb"[A-Za-z][0-9@$!*._-]+(?=[A-Za-z])")
_CAPITALS, _MARKS, _PUNCTUATION = string.ascii_uppercase.encode(), b"!?", string.punctuation.encode()


def words_of(text: bytes) -> list[bytes]:
    """Lower-case words without ASCII punctuation; disguised ones (1d10t, i.d.i.o.t) follow in plain spelling."""
    words = text.lower().translate(_SPACES).split()
    if _DISGUISED.search(text):
        for token in text.lower().split():
            if _DISGUISED.search(token):
                plain = token.strip(_PUNCTUATION).translate(_PLAIN, b"*._-")
                if plain.isalpha() or not plain.isascii():
                    words.append(plain)
    return words


def entries_of(word: bytes) -> tuple[bytes, bytes]:
    """The lexicon entries that a word can match: itself, and its stem with a star."""
    return word, word.decode(errors="replace")[:STEM].encode() + b"*"


def features_of(text: bytes, lexicon: dict[bytes, float], stems: frozenset[bytes]) -> list[float]:
    """The dense features of a text; ``stems`` holds the starts (in bytes) of the lexicon's starred entries."""
    words = words_of(text)
    n, size = max(1, len(words)), max(1, len(text))
    known = [i for i, w in enumerate(words) if w in INSULTS]
    learned = [i for i, w in enumerate(words) if w in lexicon or w[:STEM] in stems or w[:STEM + 1] in stems or w[:STEM + 2] in stems]
    weights = [max(lexicon.get(e, 0.0) for e in entries_of(words[i])) for i in learned]
    hits = {*known, *learned}
    aimed = sum(any(w in SECOND_PERSON for w in words[max(0, i - NEAR): i + NEAR + 1]) for i in hits)
    rate = lambda chars: 1 - len(text.translate(None, chars)) / size
    return [len(known) / n, log1p(len(known)), sum(weights) / n, log1p(sum(weights)), max(weights, default=0.0), aimed / max(1, len(hits)),
            rate(_CAPITALS), rate(_MARKS), rate(_PUNCTUATION), len(_DISGUISED.findall(text)) / n, log1p(n)]


@dataclass
class ToxicityModel:
    """A fitted scorer; ``trees`` and ``calibration`` are missing if the sample had one class only, of share ``prior``."""

    lexicon: dict[bytes, float]
    prior: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame, out: str) -> DataFrame:
        """``docs`` with the probability ``out`` that ``text`` is toxic; a NULL text scores like an empty one."""
        if self.trees is None:
            return docs.withColumn(out, F.lit(self.prior))
        names, kept = docs.columns, [c for c in docs.columns if c != out]
        scored = self.calibration.transform(_raw_score(self.trees, _with_features(docs, self.lexicon)))
        return scored.select(*[F.col(f"_in.{_quoted(c)}") for c in names if c in kept], F.least(F.greatest("_calibrated", F.lit(0.0)), F.lit(1.0)).alias(out))


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _with_features(docs: DataFrame, lexicon: dict[bytes, float]) -> DataFrame:
    """The rows of ``docs`` as the struct ``_in``, and their ``_features``."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    at = docs.columns.index("text")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = shared.value
        stems = frozenset(e[:-1] for e in entries if e.endswith(b"*"))
        for batch in batches:
            found = [features_of(t, entries, stems) for t in as_bytes(batch.column(0).field(at))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.float64()))], ["_in", "_features"])

    rows = docs.select(F.struct(*[F.col(_quoted(c)) for c in docs.columns]).alias("_in"))
    return rows.mapInArrow(add, T.StructType([*rows.schema, T.StructField("_features", T.ArrayType(T.DoubleType()))]))


def _raw_score(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    found = trees.transform(rows.withColumn("_vector", array_to_vector("_features")))
    return found.withColumn("_raw", vector_to_array("_probability")[1])


def learn_lexicon(sample: DataFrame, least_docs: int = 4, least_weight: float = 2.5, most_entries: int = 5000) -> dict[bytes, float]:
    """Words and stems that toxic documents (``toxic`` 0 or 1) hold much more often than others, with the log ratio of the shares."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(as_bytes(batch.column(0)), batch.column(1).to_pylist(), strict=True):
                entries = list({e for w in set(words_of(text)) for e in entries_of(w)})
                yield pa.RecordBatch.from_arrays([pa.array(entries, pa.binary()), pa.array([toxic] * len(entries), pa.int32())], ["entry", "toxic"])

    sizes = sample.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).first()
    if not sizes["toxic"] or not sizes["clean"]:
        return {}
    share = lambda hits, docs: (F.col(hits) + 0.5) / (docs + 1.0)
    counts = sample.select("text", F.col("toxic").cast("int")).mapInArrow(explode, "entry binary, toxic int").groupBy("entry").agg(
        F.sum("toxic").alias("in_toxic"), F.sum(1 - F.col("toxic")).alias("in_clean"))
    weight = F.log(share("in_toxic", sizes["toxic"]) / share("in_clean", sizes["clean"]))
    rows = (counts.where(F.col("in_toxic") >= least_docs).select("entry", "in_toxic", weight.alias("weight")).where(F.col("weight") >= least_weight)
            .orderBy(F.desc("in_toxic"), "entry").limit(most_entries).collect())
    return {bytes(r["entry"]): r["weight"] for r in rows}


def fit(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit on at most ``per_class`` toxic and as many clean documents of ``docs`` (doc_id, text), marked by ``labels`` (doc_id, toxic).

    Half of the sample teaches the lexicon, three tenths the trees and a fifth the calibration.  Weights restore the
    classes' shares among all labels.  Without documents or labels of both classes, every text gets the share of toxic labels
    (one half if there are none).
    """
    marked = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["n"] for r in marked.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    prior = (sizes.get(1, 0) + 0.5) / (sum(sizes.values()) + 1)
    picked = [marked.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    ids = picked[0].unionByName(picked[1]).dropDuplicates(["doc_id"])  # at most 2 * per_class rows
    weight = F.when(F.col("toxic") == 1, sizes.get(1, 0) / max(1, min(sizes.get(1, 0), per_class))).otherwise(
        sizes.get(0, 0) / max(1, min(sizes.get(0, 0), per_class)))
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").withColumns(
        {"weight": weight, "part": F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(10))}), "sample")
    lexicon = learn_lexicon(sample.where("part < 5"))
    rows = _with_features(sample.where("part >= 5"), lexicon).select("_features", "_in.toxic", "_in.weight", "_in.part")
    rows = stored(rows.coalesce(2), "features").withColumn("_label", F.col("toxic").cast("double"))
    trained, held = rows.where("part < 8"), rows.where("part >= 8")
    if any(len({r["toxic"] for r in part.select("toxic").distinct().collect()}) < 2 for part in (trained, held)):
        return ToxicityModel(lexicon, prior)
    booster = GBTClassifier(featuresCol="_vector", labelCol="_label", weightCol="weight", predictionCol="_class",
                            maxIter=15, maxDepth=3, stepSize=0.3, seed=1).setProbabilityCol("_probability").setRawPredictionCol("_margin")
    trees = booster.fit(trained.withColumn("_vector", array_to_vector("_features")))
    isotonic = IsotonicRegression(featuresCol="_raw", labelCol="_label", weightCol="weight", predictionCol="_calibrated")
    return ToxicityModel(lexicon, prior, trees, isotonic.fit(_raw_score(trees, held)))


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def without_toxic(docs: DataFrame, model: ToxicityModel, reject_from: float = REJECT_FROM) -> DataFrame:
    """The documents that score below ``reject_from``."""
    score = f"{spare_prefix(docs)}toxicity"
    return model.score(docs, score).where(F.col(score) < reject_from).drop(score)


def score_documents(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The toxicity score of every document, from a model that has not seen the labels of the held-out quarter."""
    docs = read(spark, snapshot_dir, "documents").select("doc_id", "text")
    model = fit(docs, read(spark, snapshot_dir, "labels").where(~held_out(F.col("doc_id"))))
    return model.score(docs, "score").select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                             (F.col("score") >= REJECT_FROM).cast("int").alias("predicted"))
