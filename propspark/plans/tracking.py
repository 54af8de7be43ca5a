"""Queries over the tracking tables: trials, run metrics and the model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propspark.operators import tracking as tr
from propspark.sources.tables import read_table


def latest_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current value of every validation metric per training run."""
    return tr.latest_run_metrics(read_table(spark, data_dir, "run_metrics"))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered versions with their latest AUC and F1, ranked among READY versions."""
    return tr.model_leaderboard(read_table(spark, data_dir, "model_registry"), read_table(spark, data_dir, "run_metrics"))


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning parameter set of every logged tuning run."""
    return tr.best_trial(read_table(spark, data_dir, "tuning_trials"))


def trial_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trial counts, best AUC and time span of every logged tuning run."""
    return tr.trial_summary(read_table(spark, data_dir, "tuning_trials"))


def latest_ready_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest READY version of every registered model name."""
    return tr.latest_ready_version(read_table(spark, data_dir, "model_registry"))
