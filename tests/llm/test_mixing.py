"""Raking meets its targets, and the sample's token shares follow."""

import numpy as np
import pytest

from gridbook.llm.mixing import mix_documents, mixed, rake, with_probability


def test_rake_meets_all_marginals():
    rng = np.random.default_rng(1)
    table = rng.integers(1, 500, (6, 3, 4)).astype(float)
    table[0, 1] = 0
    aims = [rng.dirichlet(np.ones(n) * 5) for n in table.shape]
    fitted = rake(table, aims)
    for axis, aim in enumerate(aims):
        assert np.allclose(fitted.sum(axis=tuple(a for a in range(3) if a != axis)), aim, atol=1e-5)
    assert (fitted[0, 1] == 0).all() and rake(np.zeros((2, 2)), [np.ones(2), np.ones(2)]).sum() == 0


def test_expected_tokens_follow_the_targets(spark):
    rows = [(i, ["a", "a", "a", "b", None][i % 5], ["en", "fr"][i % 7 == 0], 10 + i % 13, "x") for i in range(5000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, lang string, n long, v0 string")
    out = with_probability(df, ["source", "lang"], "n", {"source": {"a": 0.4, "": 0.2}, "lang": {"fr": 0.3}})
    found = out.toPandas()
    found["kept"] = found.n * found["_probability"]
    share = lambda column: (found.groupby(found[column].fillna("")).kept.sum() / found.kept.sum()).to_dict()
    assert share("source") == pytest.approx({"a": 0.4, "b": 0.4, "": 0.2}, abs=1e-4)
    assert share("lang") == pytest.approx({"en": 0.7, "fr": 0.3}, abs=1e-4)
    assert found["_probability"].max() == pytest.approx(1) and "v0" in found


def test_a_rare_source_does_not_shrink_the_sample(spark):
    rows = [(i, f"s{i % 20}", ["en", "fr"][i % 3 == 0], 1000) for i in range(4000)] + [(-1, "rare", "en", 1), (-2, None, "xx", 1)]
    found = with_probability(spark.createDataFrame(rows, "doc_id long, source string, lang string, n long"), ["source", "lang"], "n").toPandas()
    assert (found.n * found["_probability"]).sum() / found.n.sum() == pytest.approx(0.8, abs=1e-3)
    assert found[found.doc_id < 0]["_probability"].tolist() == pytest.approx([1, 1], abs=1e-3)
    assert found["_probability"].min() > 0.75


def test_many_equal_sources_are_kept_alike(spark):
    rows = [(i, f"s{i % 1000}", "en", 1000) for i in range(3000)]
    found = with_probability(spark.createDataFrame(rows, "doc_id long, source string, lang string, n long"), ["source", "lang"], "n").toPandas()
    assert found["_probability"].tolist() == pytest.approx([0.8] * 3000, abs=1e-3)


def test_columns_with_internal_names(spark):
    df = spark.createDataFrame([(i, f"a b {i % 7} c", "s", "en", i, "t", 0.5) for i in range(60)],
                               "doc_id long, text string, source string, lang string, _cluster int, _topic string, _probability double")
    rows = mixed(df).collect()
    assert 30 < len(rows) < 60 and all((r["_cluster"], r["_topic"], r["_probability"]) == (r.doc_id, "t", 0.5) for r in rows)


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None, None, None, 1), (1, None, None, None, 1), (2, "", "s", "en", 2), (None, "a b", "s", "en", 3), (4, "word " * 90_000, "s", "fr", 4)],
                               "doc_id long, text string, source string, lang string, _cluster int")
    out = mixed(df)
    assert out.columns == df.columns and {r.doc_id for r in out.collect()} >= {1, 2}
    assert mixed(df.limit(0)).count() == 0


def test_documents(spark, small):
    rows = mix_documents(spark, small).collect()
    assert len(rows) == spark.read.parquet(f"{small}/documents.parquet").count()
    assert all(0 <= r.probability <= 1 for r in rows) and 0.2 < sum(r.kept for r in rows) / len(rows) < 1
