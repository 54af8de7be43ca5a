"""Streaming jobs over a table folder, drained to the end and read back.

Snapshot and prediction files are picked up as they land in the folder
(``<name>.parquet`` or ``<name>-<number>.parquet``). Each call runs the stream
with an available-now trigger, waits until every file present has been
processed, and returns the sink table. Calls with one ``workspace`` share their
checkpoint, so a later call only processes files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propspark.plans import modeling as pmod
from propspark.sources.storage import Workspace
from propspark.streaming import jobs


def landing_pattern(data_dir: str, name: str) -> str:
    """Files of table ``name`` as they land in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}{{.parquet,-[0-9]*.parquet}}"


def streaming_snapshot_ingest(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Keep the scoring feature table current from snapshot files read as a stream."""
    ws = workspace or Workspace.fresh(spark, "stream-ingest")
    raw = jobs.snapshot_stream(spark, landing_pattern(data_dir, "scoring_snapshot"))
    jobs.run_to_end(jobs.start_feature_ingest(raw, ws.table("scoring_features"), ws.checkpoint("ingest")))
    return spark.read.parquet(ws.table("scoring_features"))


def streaming_batch_inference(spark: SparkSession, data_dir: str, name: str | None = None,
                              scored_at: str | None = None, version: int | None = None,
                              workspace: Workspace | None = None) -> DataFrame:
    """Score snapshot rows as they arrive with a pinned READY version into the predictions table.

    ``version`` names a version published in ``workspace``; without one, a
    version is trained and published first. The stream loads exactly that
    version (the READY check) before its first row is written.
    """
    ws = workspace or Workspace.fresh(spark, "stream-scoring")
    registry = pmod.workspace_registry(spark, data_dir, ws)
    name = name or pmod.default_model_name(registry.read(spark))
    if version is None:
        version = pmod.train_and_publish(spark, data_dir, ws, registry, name).first()["model_version"]
    model = registry.load(spark, name, version)
    raw = jobs.snapshot_stream(spark, landing_pattern(data_dir, "scoring_snapshot"))
    table = ws.table("propensity_predictions")
    jobs.run_to_end(jobs.start_stream_scoring(raw, model, name, version, scored_at or pmod.run_time(), table,
                                              ws.checkpoint("scoring")))
    return spark.read.parquet(table)


def streaming_score_summary(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Running per-run volume, positives and mean score over streamed predictions."""
    ws = workspace or Workspace.fresh(spark, "stream-summary")
    preds = jobs.predictions_stream(spark, landing_pattern(data_dir, "propensity_predictions"))
    jobs.run_to_end(jobs.start_score_summary(preds, "streamed_score_summary", ws.checkpoint("summary")))
    return jobs.streamed_table(spark, "streamed_score_summary")


def streaming_prediction_upsert(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """One current prediction per customer, merged as predictions stream in."""
    ws = workspace or Workspace.fresh(spark, "stream-upsert")
    preds = jobs.predictions_stream(spark, landing_pattern(data_dir, "propensity_predictions"))
    jobs.run_to_end(jobs.start_prediction_upsert(preds, ws.table("current_predictions"), ws.checkpoint("upsert")))
    return jobs.read_upserted(spark, ws.table("current_predictions"))


def streaming_store_counts(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Running rows and distinct customers per home store while scoring rows stream in."""
    ws = workspace or Workspace.fresh(spark, "stream-stores")
    raw = jobs.snapshot_stream(spark, landing_pattern(data_dir, "scoring_snapshot"))
    jobs.run_to_end(jobs.start_store_counts(raw, "streamed_store", ws.checkpoint("stores")))
    return jobs.read_store_counts(spark, "streamed_store")
