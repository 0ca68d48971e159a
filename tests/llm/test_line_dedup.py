"""Repeated lines against a plain version over dictionaries."""

import hashlib
from collections import defaultdict

from gridbook.llm.line_dedup import deduplicate_lines, without_repeated_lines
from tests.llm.conftest import texts_of

BLANK = " \t\n\v\f\r"


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(BLANK))


def plain(texts, min_chars=20, min_docs=3):
    holders = defaultdict(set)
    for doc_id, text in texts:
        for line in text.split("\n"):
            holders[key(line)].add(doc_id)
    out = {}
    for doc_id, text in texts:
        lines = text.split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs or doc_id == max(holders[key(x)])]
        out[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_documents(spark, small):
    expected = plain(texts_of(spark, small))
    rows = deduplicate_lines(spark, small).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in rows} == {
        d: (n, k, hashlib.sha256(t.encode()).hexdigest()) for d, (n, k, t) in expected.items()}
    assert len(rows) == len(expected) and any(r.n_dropped for r in rows)


def test_a_very_common_line_over_many_partitions(spark):
    common = "one line that a third of all documents hold"
    texts = [(i, "\n".join([common.upper() + " \t" if i % 3 == 0 else f"own line number {i:06d} here", "short", common if i % 6 == 0 else "",
                            f"a line that five documents share {i // 5}", "é" * (19 + i % 2) + "!"[: i % 2]])) for i in range(1500)]
    df = spark.createDataFrame(texts, "doc_id long, text string").repartition(7)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.doc_id: r.text for r in without_repeated_lines(df).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    assert got == {d: t for d, (_, _, t) in plain(texts).items()}


def test_odd_rows(spark):
    line = "this line stands in several documents"
    rows = [(1, f"{line}\n{line}\nx", 5, "a"), (2, line, None, "b"), (3, f"y\n{line}\n{line}", 1, "c"), (3, f"y\n{line}\n{line}", 1, "c"), (None, line, 2, "d"), (5, None, 0, "e"), (6, "", 0, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, position string")
    out = without_repeated_lines(df).collect()
    assert sorted(((r.doc_id or 0), r.text, r.n_chars, r.position) for r in out if r.text is not None and r.position) == [
        (0, line, len(line), "d"), (1, "x", 1, "a"), (2, "", 0, "b"), *[(3, f"y\n{line}\n{line}", 2 + 2 * len(line) + 1, "c")] * 2]
    assert len(out) == len(rows) and without_repeated_lines(df.limit(0)).count() == 0


def test_columns_with_the_names_of_helpers(spark):
    line = "this line stands in every one of the documents"
    names = ["doc_id", "text", "_keep", "_doc", "_key", "_dropped", "__keep", "n_dropped", "keep", "text_key"]
    df = spark.createDataFrame([(i, f"{line}\n{i}", *[f"{c}{i}" for c in names[2:]]) for i in range(60)], names)
    out = without_repeated_lines(df)
    assert out.columns == names
    assert sorted(map(tuple, out.collect())) == [
        (i, f"{line}\n{i}" if i == 59 else str(i), *[f"{c}{i}" for c in names[2:]]) for i in range(60)]
