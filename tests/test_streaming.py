"""Streaming jobs: files landing in several batches, restarts, and batch equivalence."""

from __future__ import annotations

import pyarrow.parquet as pq

from propspark.operators import monitoring
from propspark.operators.cleaning import clean_features
from propspark.sources.tables import read_table
from propspark.streaming import jobs


def _land(src: str, landing, name: str, parts: int, start: int = 0, stop: int | None = None) -> None:
    """Copy a table into ``parts`` files in the landing folder, writing files ``start``..``stop``."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    for i in range(parts)[start:stop]:
        pq.write_table(table.slice(i * step, step), str(landing / f"{name}-{i:03d}.parquet"))


def test_ingest_and_store_counts_survive_restart(spark, sf0001, tmp_path, same_rows):
    landing = tmp_path / "landing"
    landing.mkdir()
    src = f"{sf0001}/scoring_snapshot.parquet"
    _land(src, landing, "scoring_snapshot", 4, 0, 2)
    pattern = f"{landing}/scoring_snapshot*.parquet"
    table, ck = str(tmp_path / "features"), str(tmp_path / "ck_ingest")
    stores, ck2 = "test_store", str(tmp_path / "ck_stores")

    def run():
        raw = jobs.snapshot_stream(spark, pattern, max_files_per_trigger=1)
        jobs.run_to_end(jobs.start_feature_ingest(raw, table, ck))
        jobs.run_to_end(jobs.start_store_counts(raw, stores, ck2))

    run()
    run()  # a restart with nothing new changes nothing
    _land(src, landing, "scoring_snapshot", 4, 2, None)
    run()
    batch = clean_features(read_table(spark, sf0001, "scoring_snapshot"))
    got = spark.read.parquet(table)
    assert got.count() == batch.count()
    assert got.exceptAll(batch.select(*got.columns)).count() == 0
    from tests.conftest import duck_for
    same_rows(jobs.read_store_counts(spark, stores), duck_for(sf0001).sql(monitoring.STORE_COUNTS_SQL))


def test_upsert_and_summary_equal_batch_results(spark, sf0001, tmp_path, same_rows):
    from tests.conftest import duck_for

    landing = tmp_path / "landing"
    landing.mkdir()
    src = f"{sf0001}/propensity_predictions.parquet"
    # later files first, so arrival order differs from table order
    _land(src, landing, "propensity_predictions", 3, 2, None)
    pattern = f"{landing}/propensity_predictions*.parquet"
    up, ck = str(tmp_path / "current"), str(tmp_path / "ck_up")
    summ, ck2 = "test_summary", str(tmp_path / "ck_summ")

    def run():
        preds = jobs.predictions_stream(spark, pattern, max_files_per_trigger=1)
        jobs.run_to_end(jobs.start_prediction_upsert(preds, up, ck))
        jobs.run_to_end(jobs.start_score_summary(preds, summ, ck2))

    run()
    _land(src, landing, "propensity_predictions", 3, 0, 2)
    run()
    run()
    duck = duck_for(sf0001)
    same_rows(jobs.read_upserted(spark, up), duck.sql(monitoring.LATEST_PREDICTION_SQL))
    same_rows(spark.table(summ), duck.sql(monitoring.STREAM_SUMMARY_SQL))


def test_stream_scoring_equals_batch_scoring(spark, sf0001, tmp_path):
    from propspark.operators import modeling as mdl

    feats = clean_features(read_table(spark, sf0001, "training_snapshot"))
    model = mdl.fit_model(feats, mdl.TreeParams(max_depth=3, learning_rate=0.3, n_estimators=5))
    landing = tmp_path / "landing"
    landing.mkdir()
    _land(f"{sf0001}/scoring_snapshot.parquet", landing, "scoring_snapshot", 3)
    raw = jobs.snapshot_stream(spark, f"{landing}/scoring_snapshot*.parquet", max_files_per_trigger=1)
    table = str(tmp_path / "preds")
    jobs.run_to_end(jobs.start_stream_scoring(raw, model, "m", 1, "2026-01-01T00:00:00+00:00", table,
                                              str(tmp_path / "ck")))
    got = spark.read.parquet(table)
    want = mdl.score(model, clean_features(read_table(spark, sf0001, "scoring_snapshot")), "customer_id")
    assert got.count() == want.count()
    assert got.select("customer_id", "propensity_score", "propensity_label").exceptAll(want).count() == 0
    assert got.select("scored_at").distinct().count() == 1
