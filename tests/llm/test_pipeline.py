"""The stages together: columns, what they drop, and odd documents."""

import corpus_pipeline
from tests.llm.conftest import texts_of


def test_stages(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, small), "stage")
        assert docs.columns == columns and 0 < docs.count() <= rows
        rows = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small)
    assert packed.select("doc_id").distinct().count() == rows < len(texts_of(spark, small))


def test_odd_documents(spark, small):
    docs = spark.createDataFrame([(None, None, None, None, None), (1, "", "en", "s", 0), (1, "", "en", "s", 0), (2, "a\n" * 60_000, None, "s", 120_000)],
                                 spark.read.parquet(f"{small}/documents.parquet").schema)
    for frame in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            frame = stage(spark, frame, small)
        assert frame.where("length is null").count() == 0
