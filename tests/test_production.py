"""Incremental scoring and the choice of the version in production."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from propspark.operators.modeling import TreeParams
from propspark.plans import modeling, production
from propspark.sources.registry import ModelNotReady, ModelRegistry
from propspark.sources.storage import Workspace
from propspark.sources.tables import read_table

FAST = TreeParams(max_depth=3, learning_rate=0.3, n_estimators=3)


@pytest.fixture(scope="module")
def trained(spark, sf0001, tmp_path_factory):
    """A workspace with one published version, and that version."""
    ws = Workspace(str(tmp_path_factory.mktemp("models")))
    return ws, modeling.train_model(spark, sf0001, FAST, workspace=ws).first()


def test_only_new_and_changed_customers_are_scored(spark, sf0001, trained):
    ws, published = trained
    stored = read_table(spark, sf0001, "propensity_predictions")
    snapshot = read_table(spark, sf0001, "scoring_snapshot")
    now = "2026-06-01T00:00:00+00:00"
    result = production.incremental_scoring(spark, sf0001, scored_at=now, workspace=ws)
    assert result.dtypes == stored.dtypes

    last = {r[0]: r[1] for r in stored.groupBy("customer_id").agg(F.max(F.to_timestamp("scored_at"))).collect()}
    due = {r.customer_id for r in snapshot.collect() if last.get(r.customer_id) is None or r.record_updated_at > last[r.customer_id]}
    new = result.where(F.col("scored_at") == now).collect()
    assert 0 < len(due) and sorted(r.customer_id for r in new) == sorted(due)
    assert {r.model_version for r in new} == {published.model_version}
    kept = stored.where(~F.col("customer_id").isin(list(due)))
    old = result.where(F.col("scored_at") != now)
    assert kept.exceptAll(old).count() == 0 == old.exceptAll(kept).count()

    again = production.incremental_scoring(spark, sf0001, workspace=ws, predictions=spark.table("propensity_predictions"))
    assert again.exceptAll(result).count() == 0 == result.exceptAll(again).count()
    assert spark.table("propensity_predictions").count() == result.count()


def test_scores_equal_those_of_the_latest_row(spark, sf0001, trained):
    ws, _ = trained
    nothing = read_table(spark, sf0001, "propensity_predictions").where("false")
    result = production.incremental_scoring(spark, sf0001, workspace=ws, predictions=nothing)
    everyone = modeling.batch_inference(spark, sf0001, version=trained[1].model_version, workspace=ws)
    once = read_table(spark, sf0001, "scoring_snapshot").groupBy("customer_id").count().where("count = 1")
    both = result.join(once, "customer_id").join(everyone.select("customer_id", F.col("propensity_score").alias("all")), "customer_id")
    assert both.count() == once.count() and both.where("propensity_score != all").count() == 0


def test_a_refused_version_writes_nothing(spark, sf0001, trained):
    spark.sql("CREATE SCHEMA untouched")
    with pytest.raises(ModelNotReady):
        production.incremental_scoring(spark, sf0001, version=6, workspace=trained[0], schema="untouched")
    assert not spark.catalog.listTables("untouched")


def test_the_better_version_goes_into_production(spark, sf0001, tmp_path, monkeypatch):
    ws = Workspace(f"{tmp_path}/ws")
    registry = ModelRegistry(ws.registry_table, ws.model_store)
    first = production.retrain_and_promote(spark, sf0001, params=FAST, workspace=ws).collect()
    assert [(r.role, r.in_production) for r in first] == [("challenger", True)]
    name, version = first[0].model_name, first[0].model_version

    same = production.retrain_and_promote(spark, sf0001, params=FAST, workspace=ws).collect()
    assert [(r.role, r.model_version, r.in_production) for r in same] == [
        ("champion", version, True), ("challenger", version + 1, False)]  # equal models: the old one stays
    assert same[0].n_validation == same[1].n_validation and same[0].val_roc_auc == same[1].val_roc_auc

    deeper = TreeParams(max_depth=5, learning_rate=0.1, n_estimators=12)
    for params in (deeper, TreeParams(max_depth=1, learning_rate=0.1, n_estimators=1)):
        rows = production.retrain_and_promote(spark, sf0001, params=params, workspace=ws).collect()
        best = max(rows, key=lambda r: r.val_roc_auc)
        assert best.in_production and sum(r.in_production for r in rows) == 1
        assert registry.production_version(spark, name) == best.model_version

    def fail(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(modeling, "validation_metrics", fail)
    before = registry.production_version(spark, name)
    with pytest.raises(RuntimeError, match="stopped"):
        production.retrain_and_promote(spark, sf0001, params=FAST, workspace=ws)
    assert registry.production_version(spark, name) == before
    assert production.stored_model(spark, sf0001, name, None, ws)[2] == before


def test_expected_spend(spark, sf001, tmp_path):
    ws = Workspace(f"{tmp_path}/ws")
    version = modeling.train_model(spark, sf001, FAST, workspace=ws).first().model_version
    scores = production.expected_spend_scores(spark, sf001, version=version, workspace=ws)
    snapshot = read_table(spark, sf001, "scoring_snapshot")
    assert scores.count() == snapshot.count()
    assert scores.where("spend_if_purchase < 0 OR expected_spend != propensity_score * spend_if_purchase").count() == 0
    once = snapshot.groupBy("customer_id").agg(F.count("*").alias("n"), F.first("purchased_next_30d").alias("bought"),
                                               F.first("next_30d_spend").alias("spent")).where("n = 1 AND bought = 1")
    found = scores.join(once, "customer_id").agg(F.count("*"), F.avg("spend_if_purchase"), F.avg("spent")).first()
    assert found[0] > 1000 and found[1] == pytest.approx(found[2], rel=0.1)
    assert spark.read.parquet(ws.table("run_metrics")).where("metric = 'val_spend_error' AND value > 0").count() == 1


def test_backtest(spark, sf0001):
    rows = production.backtest_over_time(spark, sf0001, production.TEST_DAYS[:2], FAST).collect()
    assert [r.test_day for r in rows] == sorted(production.TEST_DAYS[:2])
    assert rows[0].roc_auc == rows[0].first_model_roc_auc
    nobody = production.backtest_over_time(spark, sf0001, [production.date(1900, 1, 1)], FAST).first()
    assert nobody[1:] == (rows[0].n_customers, 0, None, None)
