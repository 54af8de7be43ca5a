"""Distributed NTILE and running totals against single-partition windows."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from propspark.operators.ranking import ntile, row_numbers, running_totals


def _expected_ntile(n_rows: int, k: int) -> list[int]:
    q, m = divmod(n_rows, k)
    out = []
    for b in range(1, k + 1):
        size = q + 1 if b <= m else q
        out += [b] * size
    return out


def test_ntile_sizes_match_sql_rule(spark):
    for n in [1, 7, 10, 23, 59, 101]:
        df = spark.range(n).withColumn("score", (F.col("id") * 37 % 11).cast("double"))
        got = ntile(df, 10, "score", [F.col("id").asc()]).orderBy(
            F.col("score").desc(), "id").select("bucket").toPandas()["bucket"].tolist()
        assert got == _expected_ntile(n, 10)[:n] if n >= 10 else got == list(range(1, n + 1))


def test_ntile_matches_window_with_groups_and_hot_key(spark):
    # a third of the rows share one score and one group
    df = spark.range(3000).select(
        F.col("id"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 7).cast("string")).alias("g"),
        F.when(F.col("id") % 3 == 0, F.lit(0.5)).otherwise(F.rand(3)).alias("score"),
    )
    order = [F.col("score").desc(), F.col("id").asc()]
    got = ntile(df, 10, "score", order[1:], ["g"]).select("id", "bucket")
    want = df.select("id", F.ntile(10).over(Window.partitionBy("g").orderBy(*order)).alias("bucket"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_row_numbers_with_exact_copies(spark):
    df = spark.range(500).select((F.col("id") % 2).alias("v"))
    out = row_numbers(df, [F.col("v").asc()]).toPandas()
    assert sorted(out["row_number"]) == list(range(1, 501))
    assert out.sort_values("row_number")["v"].tolist() == [0] * 250 + [1] * 250


def test_ties_across_bucket_edges_do_not_depend_on_partitions(spark):
    # Most rows tie in the score; many of them are exact copies.
    df = spark.range(2000).select(F.lit(0.5).alias("score"), (F.col("id") % 3).alias("label"))
    counts = [
        sorted(ntile(df.repartition(parts), 10, "score").groupBy("bucket", "label").count().collect())
        for parts in (1, 3, 8)
    ]
    assert counts[0] == counts[1] == counts[2]


def test_ntile_with_nan_null_and_repeated_scores(spark):
    scores = [None, float("nan"), 0.0, -1.5, 2.0]
    df = spark.createDataFrame([(i, i % 4 if i % 5 else None, scores[i * i % 5]) for i in range(97)],
                               "id int, g int, score double")
    order = [F.col("score").desc_nulls_last(), F.col("id").asc()]
    for n, groups in ((1, []), (10, []), (4, ["g"]), (200, ["g"])):
        got = ntile(df, n, "score", order[1:], groups).select("id", "bucket")
        want = df.select("id", F.ntile(n).over(Window.partitionBy(*groups).orderBy(*order)).alias("bucket"))
        assert sorted(got.collect()) == sorted(want.collect())
    assert ntile(df.where("false"), 10, "score").count() == 0


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(-5, 5), st.integers(0, 4)), min_size=1, max_size=60))
def test_running_totals_equal_window_sums(spark, rows):
    df = spark.createDataFrame(rows, "g int, k int, w int").dropDuplicates(["g", "k"])
    got = running_totals(df, [F.col("k").asc()], ["w"], partition_by=["g"]).select("g", "k", "before_w")
    w = Window.partitionBy("g").orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("g", "k", F.coalesce(F.sum("w").over(w), F.lit(0)).cast("double").alias("before_w"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_running_totals_across_small_arrow_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        df = spark.range(400).select(
            (F.col("id") % 3).alias("g"), F.col("id").alias("k"), (F.col("id") % 5).alias("w")
        )
        got = running_totals(df, [F.col("k").asc()], ["w"], partition_by=["g"]).select("g", "k", "before_w")
        w = Window.partitionBy("g").orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
        want = df.select("g", "k", F.coalesce(F.sum("w").over(w), F.lit(0)).cast("double").alias("before_w"))
        assert sorted(got.collect()) == sorted(want.collect())
        flat = running_totals(df, [F.col("k").desc()], ["w"]).select("k", "before_w")
        w2 = Window.orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, -1)
        want2 = df.select("k", F.coalesce(F.sum("w").over(w2), F.lit(0)).cast("double").alias("before_w"))
        assert sorted(flat.collect()) == sorted(want2.collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_running_totals_with_null_groups_across_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        df = spark.range(120).select(
            F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(F.col("id") % 3).cast("int").alias("g"),
            F.col("id").alias("k"), F.lit(1).alias("w"),
        )
        got = running_totals(df, [F.col("k").asc()], ["w"], partition_by=["g"]).select("g", "k", "before_w")
        w = Window.partitionBy("g").orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
        want = df.select("g", "k", F.coalesce(F.sum("w").over(w), F.lit(0)).cast("double").alias("before_w"))
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
