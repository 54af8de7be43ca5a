"""Experiment tracking tables: tuning trials, run metrics and the model registry.

These tables are small (one row per trial, metric or model version), but the
operators are still plain grouped aggregations so they behave the same when a
team keeps years of history in them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

READY = "READY"


def latest_run_metrics(metrics: DataFrame) -> DataFrame:
    """Per (run_id, metric): the value at the highest step, then the latest log time."""
    best = metrics.groupBy("run_id", "metric").agg(
        F.max(F.struct("step", "logged_at", "value")).alias("b")
    )
    return best.select("run_id", "metric", "b.value", "b.step", "b.logged_at")


def model_leaderboard(registry: DataFrame, metrics: DataFrame) -> DataFrame:
    """Registry rows with their latest val_roc_auc and val_f1, ranked among READY versions."""
    latest = latest_run_metrics(metrics).where(F.col("metric").isin("val_roc_auc", "val_f1"))
    per_run = latest.groupBy("run_id").agg(
        F.max(F.when(F.col("metric") == "val_roc_auc", F.col("value"))).alias("val_roc_auc"),
        F.max(F.when(F.col("metric") == "val_f1", F.col("value"))).alias("val_f1"),
    )
    rows = registry.join(per_run, "run_id", "left")
    rankable = (F.col("status") == READY) & F.col("val_roc_auc").isNotNull()
    w = Window.partitionBy("name", rankable.alias("r")).orderBy(
        F.col("val_roc_auc").desc(), F.col("version").desc()
    )
    return rows.select(
        "name",
        "version",
        "status",
        "val_roc_auc",
        "val_f1",
        F.when(rankable, F.row_number().over(w)).cast("int").alias("ready_rank"),
    )


def finished_trials(trials: DataFrame) -> DataFrame:
    """Distinct FINISHED trials whose AUC is a number."""
    return trials.dropDuplicates(["parent_run_id", "trial_id"]).where(
        (F.col("status") == "FINISHED") & F.col("roc_auc").isNotNull() & ~F.isnan("roc_auc")
    )


def best_trial(trials: DataFrame) -> DataFrame:
    """Per tuning run, the highest-AUC finished trial; ties go to the lowest trial_id."""
    best = finished_trials(trials).groupBy("parent_run_id").agg(
        F.max(
            F.struct(
                F.col("roc_auc").alias("a"),
                (-F.col("trial_id")).alias("neg_trial"),
                "trial_id",
                "max_depth",
                "learning_rate",
                "n_estimators",
            )
        ).alias("b")
    )
    return best.select(
        "parent_run_id", "b.trial_id", "b.max_depth", "b.learning_rate", "b.n_estimators",
        F.col("b.a").alias("roc_auc"),
    )


def trial_summary(trials: DataFrame) -> DataFrame:
    """Per tuning run: trial counts by status, best AUC and the wall-clock span."""
    t = trials.dropDuplicates(["parent_run_id", "trial_id"])
    auc_ok = F.col("roc_auc").isNotNull() & ~F.isnan("roc_auc")
    return t.groupBy("parent_run_id").agg(
        F.count_distinct("trial_id").alias("trials"),
        F.count_distinct(F.when(F.col("status") == "FINISHED", F.col("trial_id"))).alias("finished"),
        F.count_distinct(F.when(F.col("status") == "FAILED", F.col("trial_id"))).alias("failed"),
        F.max(F.when(auc_ok, F.col("roc_auc"))).alias("best_roc_auc"),
        F.min("started_at").alias("first_start"),
        F.max("ended_at").alias("last_end"),
    )


def latest_ready_version(registry: DataFrame) -> DataFrame:
    """Per model name, the highest version whose status is READY."""
    best = registry.where(F.col("status") == READY).groupBy("name").agg(
        F.max(F.struct("version", "model_uri", "run_id", "created_at")).alias("b")
    )
    return best.select("name", "b.version", "b.model_uri", "b.run_id", "b.created_at")


LATEST_RUN_METRICS_SQL = """
SELECT DISTINCT ON (run_id, metric) run_id, metric, value, step, logged_at
FROM run_metrics ORDER BY run_id, metric, step DESC, logged_at DESC, value DESC
"""

MODEL_LEADERBOARD_SQL = """
WITH m AS (
  SELECT DISTINCT ON (run_id, metric) run_id, metric, value
  FROM run_metrics ORDER BY run_id, metric, step DESC, logged_at DESC, value DESC
), r AS (
  SELECT g.name, g.version, g.status,
         (SELECT value FROM m WHERE m.run_id = g.run_id AND m.metric = 'val_roc_auc') AS val_roc_auc,
         (SELECT value FROM m WHERE m.run_id = g.run_id AND m.metric = 'val_f1') AS val_f1
  FROM model_registry g
)
SELECT name, version, status, val_roc_auc, val_f1,
       CASE WHEN status = 'READY' AND val_roc_auc IS NOT NULL THEN CAST(row_number() OVER (
         PARTITION BY name, (status = 'READY' AND val_roc_auc IS NOT NULL)
         ORDER BY val_roc_auc DESC, version DESC) AS INTEGER) END AS ready_rank
FROM r
"""

BEST_TRIAL_SQL = """
SELECT DISTINCT ON (parent_run_id) parent_run_id, trial_id, max_depth, learning_rate, n_estimators, roc_auc
FROM tuning_trials
WHERE status = 'FINISHED' AND roc_auc IS NOT NULL AND NOT CAST(roc_auc AS VARCHAR) IN ('nan', '-nan')
ORDER BY parent_run_id, roc_auc DESC, trial_id
"""

TRIAL_SUMMARY_SQL = """
WITH t AS (SELECT DISTINCT ON (parent_run_id, trial_id) * FROM tuning_trials ORDER BY parent_run_id, trial_id)
SELECT parent_run_id, count(DISTINCT trial_id) AS trials,
       count(DISTINCT trial_id) FILTER (WHERE status = 'FINISHED') AS finished,
       count(DISTINCT trial_id) FILTER (WHERE status = 'FAILED') AS failed,
       max(roc_auc) FILTER (WHERE roc_auc IS NOT NULL AND NOT CAST(roc_auc AS VARCHAR) IN ('nan', '-nan')) AS best_roc_auc,
       min(started_at) AS first_start, max(ended_at) AS last_end
FROM t GROUP BY 1
"""

LATEST_READY_VERSION_SQL = """
SELECT DISTINCT ON (name) name, version, model_uri, run_id, created_at
FROM model_registry WHERE status = 'READY' ORDER BY name, version DESC
"""
