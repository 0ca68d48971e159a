"""Row numbering over many partitions: no row lost, no position repeated, whatever columns are read."""

from pyspark.sql import functions as F

from gridbook.functions.ids import global_row_number, number_rows, ranked


def test_positions_of_a_large_table_are_exact(spark):
    n = 1_200_000
    df = (spark.range(0, n, numPartitions=13).select((F.col("id") * 3).alias("key"), F.repeat(F.lit("x"), 20).alias("payload"),
                                                     F.xxhash64("id").alias("h")).orderBy("h"))
    out = global_row_number(df, ["key"], "position")
    wrong = out.where(F.col("position") != F.col("key") / 3 + 1).count()
    total, distinct = out.agg(F.count("payload"), F.countDistinct("position")).first()
    assert (wrong, total, distinct) == (0, n, n)


def test_positions_by_leading_columns(spark):
    df = spark.range(0, 50_000, numPartitions=5).select((F.col("id") % 3).alias("kind"), "id", F.lit(1).alias("sub"))
    out = global_row_number(df, ["kind", "id", "sub"], "position", bucket_by="id", bucket_width=1000)
    rows = sorted(((r.kind, r.id), r.position) for r in out.collect())
    assert [p for _, p in rows] == list(range(1, 50_001))


def test_groups_nulls_and_repeated_rows(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", None), (None, 7), (None, None)], "g string, k long")
    out = number_rows(df, ["g"], [F.col("k")], ["k"], "n")
    assert sorted((r.g or "", r.n) for r in out.collect()) == [("", 1), ("", 2), ("a", 1), ("a", 2), ("a", 3)]
    assert global_row_number(df.limit(0), ["k"], "n").count() == 0


def test_ranks_of_sparse_keys_and_a_hot_group(spark):
    df = spark.range(0, 30_000, numPartitions=7).select(
        F.when(F.col("id") % 3 > 0, F.lit("hot")).when(F.col("id") % 2 > 0, F.col("id").cast("string")).alias("g"),
        (F.col("id") * 1_000_000_007).alias("key"))
    rows = ranked(df, ["g", "key"]).collect()
    rows.sort(key=lambda r: (r.g is not None, r.g or "", r.key))
    assert [r["rank"] for r in rows] == list(range(30_000))
    assert ranked(df.limit(0), ["key"]).count() == 0
