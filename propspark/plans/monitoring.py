"""Monitoring queries over stored predictions and the scoring snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propspark.operators import approx, drift, monitoring as mon
from propspark.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def join_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scoring snapshot row with its predictions; unscored rows kept with nulls."""
    return mon.join_predictions(_t(spark, data_dir, "scoring_snapshot"), _t(spark, data_dir, "propensity_predictions"))


def latest_prediction_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current prediction per customer."""
    return mon.latest_per_customer(_t(spark, data_dir, "propensity_predictions"))


def prediction_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, customers, positives and score range of each scoring run."""
    return mon.run_summary(_t(spark, data_dir, "propensity_predictions"))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-bin score histogram per model version."""
    return mon.score_distribution(_t(spark, data_dir, "propensity_predictions"))


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prediction with its equal-count score decile, bucket 1 highest."""
    return mon.score_deciles(_t(spark, data_dir, "propensity_predictions"))


def top_customers_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best-scored customers of every home store."""
    return mon.top_customers_per_store(
        _t(spark, data_dir, "scoring_snapshot"), _t(spark, data_dir, "propensity_predictions")
    )


def store_propensity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per home store: scored pairs, customers, mean score and predicted buyers."""
    return mon.store_summary(_t(spark, data_dir, "scoring_snapshot"), _t(spark, data_dir, "propensity_predictions"))


def unscored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring customers without any prediction."""
    return mon.unscored_customers(
        _t(spark, data_dir, "scoring_snapshot"), _t(spark, data_dir, "propensity_predictions")
    )


def seen_vs_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored scores of customers seen in training against those never seen."""
    return mon.seen_vs_new(
        _t(spark, data_dir, "training_snapshot"),
        _t(spark, data_dir, "scoring_snapshot"),
        _t(spark, data_dir, "propensity_predictions"),
    )


def approx_score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate decile cut points of the stored scores."""
    return approx.approx_deciles(_t(spark, data_dir, "propensity_predictions"))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers per home store of the scoring snapshot."""
    return approx.approx_distinct_per_store(_t(spark, data_dir, "scoring_snapshot"))


def score_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of the score distribution between consecutive scoring runs of each model."""
    return drift.score_stability(_t(spark, data_dir, "propensity_predictions"))
