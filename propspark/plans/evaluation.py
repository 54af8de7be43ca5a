"""Evaluation of stored scores against the observed target, over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propspark.functions.exprs import segment_key
from propspark.functions.roles import TARGET_COLUMN
from propspark.operators import calibration, comparison
from propspark.operators import evaluation as ev
from propspark.operators.cleaning import numeric_columns
from propspark.sources.tables import read_table


def _pairs(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    return ev.evaluation_pairs(
        read_table(spark, data_dir, "scoring_snapshot"),
        read_table(spark, data_dir, "propensity_predictions"),
        *extra,
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of stored scores against the observed purchase target."""
    return ev.exact_auc(_pairs(spark, data_dir), "propensity_score", "actual")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and rates of the stored labels against the observed target."""
    return ev.classification_metrics(_pairs(spark, data_dir))


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC, accuracy and positive rate within each normalised market segment."""
    return ev.segment_metrics(_pairs(spark, data_dir, "market_segment"), segment_key("market_segment"))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and volume at the cut-offs 0.05, 0.10, ..., 0.95."""
    return ev.threshold_sweep(_pairs(spark, data_dir))


def calibration_by_score_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted probability against observed purchase rate in ten score bins."""
    return ev.calibration(_pairs(spark, data_dir))


def binned_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC estimated from a 1,000-bin score histogram in one pass.

    The same pass bounds the estimate's error; in the rare case the bound
    exceeds 0.01 (scores crowded into few bins) the exact AUC is computed
    instead, so the answer is always within 0.01.
    """
    return ev.bounded_auc(_pairs(spark, data_dir))


def feature_target_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-column AUC of every numeric raw column against the training target.

    The columns are unpivoted into (column_name, value, target) rows so all
    of them are ranked in one distributed pass, one group per column.
    """
    raw = read_table(spark, data_dir, "training_snapshot")
    cols = numeric_columns(raw, exclude=[TARGET_COLUMN])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols])
    long = raw.select(F.col(TARGET_COLUMN).alias("y"), F.inline(entries))
    auc = ev.exact_auc(long, "v", "y", ["column_name"])
    return auc.select(
        "column_name",
        (F.col("positives") + F.col("negatives")).alias("rows"),
        "roc_auc",
    )


def proxy_label_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of stored scores against the lift report's proxy label, per scoring run.

    The lift report judges scores by the simulated propensity; this says in one
    number per run how well the scores rank customers by that same label.
    Pairs are the left join of the lift report restricted to scored rows.
    """
    from propspark.functions.exprs import proxy_label as proxy

    snap = read_table(spark, data_dir, "scoring_snapshot").select(
        F.col("customer_id").alias("__sid"), proxy("synthetic_true_propensity").alias("proxy"))
    preds = read_table(spark, data_dir, "propensity_predictions")
    pairs = snap.join(preds, snap["__sid"] == preds["customer_id"], "inner")
    return ev.exact_auc(pairs, "propensity_score", "proxy", ["model_name", "model_version", "scored_at"])


def calibrated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored scores corrected to observed purchase rates, so that expected buyers can be added up."""
    predictions = read_table(spark, data_dir, "propensity_predictions")
    counts = calibration.label_counts(read_table(spark, data_dir, "scoring_snapshot"), predictions)
    return calibration.calibrated(predictions, calibration.rising_rates(counts))


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC difference of every two model versions on the customers both scored, with its 95% interval."""
    return comparison.compared_versions(comparison.scored_by_both(
        read_table(spark, data_dir, "scoring_snapshot"), read_table(spark, data_dir, "prediction_history")))
