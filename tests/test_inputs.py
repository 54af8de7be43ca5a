"""Tables whose columns differ from the declared ones, and jobs that go on from earlier runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from propspark.operators.modeling import TreeParams
from propspark.plans import evaluation, modeling, quality, reports, streams
from propspark.sources.registry import ModelNotReady
from propspark.sources.storage import Workspace
from propspark.sources.tables import SchemaMismatch, cluster_by_key, read_table, replace_table

FAST = TreeParams(max_depth=2, n_estimators=2)


@pytest.fixture
def changed(spark, sf0001, tmp_path):
    """Write a changed copy of a snapshot and return its folder."""

    def write(change, name="scoring_snapshot"):
        change(spark.read.parquet(f"{sf0001}/{name}.parquet")).write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def test_missing_column_and_changed_type_raise(spark, changed):
    with pytest.raises(SchemaMismatch, match="region is missing"):
        read_table(spark, changed(lambda t: t.withColumnRenamed("region", "area")), "scoring_snapshot")
    with pytest.raises(SchemaMismatch, match="order_count is string"):
        read_table(spark, changed(lambda t: t.withColumn("order_count", F.lit("1"))), "scoring_snapshot")


def test_leaking_columns_may_be_absent_and_others_added(spark, changed):
    folder = changed(lambda t: t.drop("next_30d_spend").withColumn("Extra Score", F.lit(1.5)))
    names = {r.original_name: r.standard_name for r in quality.standardize_names(spark, folder).collect()}
    assert "next_30d_spend" not in names and names["Extra Score"] == "extra_score"


def test_colliding_names_raise(spark, changed):
    with pytest.raises(ValueError):
        quality.standardize_names(spark, changed(lambda t: t.withColumn("a b", F.lit(1)).withColumn("a_b", F.lit(1))))


def test_column_without_values_keeps_its_row(spark, changed):
    folder = changed(lambda t: t.withColumn("email_open_rate", F.lit(None).cast("double")), "training_snapshot")
    found = {r.column_name: r for r in evaluation.feature_target_auc(spark, folder).collect()}
    assert found["email_open_rate"][1:] == (0, None)


def test_streams_read_their_own_table_only(spark, changed, tmp_path):
    folder = changed(lambda t: t)
    rows = spark.read.parquet(f"{folder}/scoring_snapshot.parquet")
    rows.write.parquet(f"{folder}/scoring_snapshot_backup.parquet")
    ws = Workspace(f"{tmp_path}/ws")
    assert streams.streaming_snapshot_ingest(spark, folder, ws).count() == rows.count()
    assert streams.streaming_snapshot_ingest(spark, folder, ws).count() == rows.count()  # nothing new


def test_existing_tables_are_replaced_in_their_schema(spark):
    spark.sql("CREATE SCHEMA shop")
    spark.range(5).write.saveAsTable("shop.visits")
    spark.range(7).write.saveAsTable("visits")
    before = spark.table("shop.visits")
    replace_table(spark.table("shop.visits").where("id > 2"), "visits", "shop")  # reads what it replaces
    assert spark.table("shop.visits").count() == 2 and spark.table("visits").count() == 7 and before.count() == 5
    replace_table(spark.range(3).withColumn("page", F.lit("home")), "visits", "shop")
    assert spark.table("shop.visits").columns == ["id", "page"] and spark.table("shop.visits").count() == 3
    assert sorted(t.name[:12] for t in spark.catalog.listTables("shop")) == ["visits", "visits_until"]


def test_tables_of_other_formats_and_views_are_replaced(spark):
    spark.range(5).write.format("json").saveAsTable("counts_json")
    spark.sql("CREATE VIEW counts_view AS SELECT 1L AS id")
    for name in ("counts_json", "counts_view"):
        for n in (3, 4):
            replace_table(spark.range(n), name)
            assert spark.table(name).count() == n


def test_a_stopped_build_leaves_the_earlier_one(spark):
    replace_table(spark.range(5), "stock")
    with pytest.raises(Exception, match="half-way"):
        replace_table(spark.range(9).select(F.expr("IF(id < 8, id, raise_error('half-way'))").alias("id")), "stock")
    assert spark.table("stock").count() == 5


def test_tables_are_read_and_written_by_name(spark, sf0001):
    built = modeling.training_features(spark, sf0001)
    modeling.training_features(spark, sf0001)
    assert spark.table("training_features").columns == built.columns
    assert spark.table("training_features").count() == built.count()
    spark.sql(f"CREATE OR REPLACE VIEW scoring_snapshot AS SELECT * FROM parquet.`{sf0001}/scoring_snapshot.parquet`")
    named = modeling.scoring_features(spark, "catalog:default")
    assert named.count() == read_table(spark, sf0001, "scoring_snapshot").count()


def test_versions_add_up_and_can_be_named(spark, sf0001, tmp_path):
    ws = Workspace(f"{tmp_path}/models")
    first, second = (modeling.train_model(spark, sf0001, FAST, workspace=ws).first() for _ in range(2))
    assert second.model_version == first.model_version + 1
    scored = modeling.batch_inference(spark, sf0001, first.model_name, version=first.model_version, workspace=ws)
    assert scored.select("model_version").distinct().collect() == [(first.model_version,)]
    with pytest.raises(ModelNotReady):
        modeling.batch_inference(spark, sf0001, first.model_name, version=999, workspace=ws)


def test_a_very_frequent_key_spreads_over_several_tasks(spark):
    rows = spark.range(9000).select(F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("k"), "id")
    task = F.spark_partition_id().alias("task")
    assert cluster_by_key(rows, "k", 12).where("k = 'hot'").select(task).distinct().count() >= 3


def test_ranking_leaves_nothing_cached(spark, sf0001):
    cached = lambda: len(spark.sparkContext._jsc.getPersistentRDDs())
    before = cached()
    reports.lift_by_segment(spark, sf0001).collect()
    assert cached() == before
