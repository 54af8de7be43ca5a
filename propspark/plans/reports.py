"""Score reports over a folder of tables: lift, gains and per-segment lift.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propspark.operators import lift
from propspark.sources.tables import read_table


def _scored(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "scoring_snapshot"),
        read_table(spark, data_dir, "propensity_predictions"),
    )


def lift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decile lift of stored scores against the synthetic proxy label."""
    return lift.lift_report(*_scored(spark, data_dir))


def cumulative_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative gains and lift by score decile."""
    return lift.cumulative_gains(lift.lift_report(*_scored(spark, data_dir)))


def lift_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decile lift inside each normalised market segment."""
    return lift.lift_by_segment(*_scored(spark, data_dir))
