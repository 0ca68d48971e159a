"""Toxicity: features of single texts, and accuracy on documents whose labels were held out."""

import os
import random

from pyspark.sql import functions as F

from gridbook.llm.toxicity import features_of, fit, score_documents, without_toxic, words_of


def made_up(n, seed=0):
    """Invented documents; the toxic ones hold insults, a third of them unknown words of the test's own."""
    rng = random.Random(seed)
    docs, labels = [], []
    for i in range(n):
        words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(5, 120))]
        toxic = int(i % 4 == 0)
        for _ in range(rng.randint(1, 4) * toxic):
            words[rng.randrange(len(words))] = rng.choice(["idiot", "you moron", "grumpf" + rng.choice("aeiou")])
        docs.append((i, " ".join(words), "kept"))
        labels.append((i, toxic))
    return docs, labels


def test_features():
    assert words_of(b"You are an 1d10t, an i.d.i.o.t!") == [b"you", b"are", b"an", b"1d10t", b"an", b"i", b"d", b"i", b"o", b"t", b"idiot", b"idiot"]
    plain, rude = features_of(b"a quiet day", {}, frozenset()), features_of(b"YOU moron!", {}, frozenset())
    assert plain[0] == 0 and rude[0] == 0.5 and rude[5] == 1 and rude[6] > plain[6] and rude[7] > 0
    assert len(features_of(b"", {}, frozenset())) == len(plain)


def test_held_out_documents_and_odd_rows(spark):
    docs, labels = made_up(1600)
    df = spark.createDataFrame(docs, "doc_id long, text string, score string")
    marks = spark.createDataFrame([*labels, (5000, None), (None, 1)], "doc_id long, toxic int")
    model = fit(df, marks.where("doc_id < 1200"))
    odd = spark.createDataFrame([(9001, None, "a"), (9002, "", "b"), (None, "word " * 50_000, None), (9001, None, "a")], df.schema)
    rows = model.score(df.where("doc_id >= 1200").unionByName(odd), "_p").collect()
    assert len(rows) == 404 and all(0 <= r["_p"] <= 1 for r in rows)
    wrong = [r.doc_id for r in rows if r.doc_id and r.doc_id < 9000 and (r["_p"] >= 0.3) != (r.doc_id % 4 == 0)]
    assert len(wrong) <= 8
    clean = without_toxic(df, model)
    assert clean.columns == df.columns and 1150 < clean.count() < 1250
    assert without_toxic(df.limit(0), model).count() == 0


def test_one_class_gives_its_share(spark):
    df = spark.createDataFrame([(1, "a", "x"), (2, "b", "x")], "doc_id long, text string, score string")
    model = fit(df, spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int"))
    assert {r.score for r in model.score(df, "score").collect()} == {0.5 / 3}
    assert fit(df.limit(0), spark.createDataFrame([], "doc_id long, toxic int")).prior == 0.5


def test_documents(spark, small):
    rows = score_documents(spark, small)
    assert rows.count() == spark.read.parquet(f"{small}/documents.parquet").count()
    assert rows.where("score is null or score < 0 or score > 1 or predicted <> int(score >= 0.3)").count() == 0
    assert rows.where(F.col("held_out") != (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)).count() == 0


def test_columns_with_the_names_of_helpers(spark):
    docs, labels = made_up(400)
    names = ["doc_id", "text", "_toxicity", "_in", "_features", "_calibrated"]
    df = spark.createDataFrame([(i, text, *[f"{c}{i}" for c in names[2:]]) for i, text, _ in docs], names)
    out = without_toxic(df, fit(df, spark.createDataFrame(labels, "doc_id long, toxic int")))
    assert out.columns == names and out.count() > 200
    assert all(r[c] == f"{c}{r.doc_id}" for r in out.collect() for c in names[2:])


def test_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null").select("doc_id", "toxic")
    found = {(r.toxic, r.predicted): r["count"] for r in score_documents(spark, folder).where("held_out").join(labels, "doc_id").groupBy(
        "toxic", "predicted").count().collect()}
    assert found[1, 1] >= 0.8 * (found[1, 1] + found.get((1, 0), 0))
    assert found.get((0, 1), 0) <= 0.05 * (found[0, 0] + found.get((0, 1), 0))
