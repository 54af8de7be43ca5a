"""Data-quality and cleaning queries over the raw snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propspark.functions.exprs import proxy_label as proxy_expr
from propspark.functions.naming import standard_names
from propspark.functions.roles import ID_COLUMN, TARGET_COLUMN
from propspark.operators import approx, cleaning, drift, profiling
from propspark.sources.tables import read_table


def _train(spark, data_dir):
    return read_table(spark, data_dir, "training_snapshot")


def _score(spark, data_dir):
    return read_table(spark, data_dir, "scoring_snapshot")


def drop_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training snapshot without the identity and target-leaking columns."""
    return cleaning.drop_leakage(_train(spark, data_dir))


def impute_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns of the training snapshot with null and NaN set to 0."""
    raw = _train(spark, data_dir)
    cols = cleaning.numeric_columns(raw, exclude=[TARGET_COLUMN])
    return cleaning.impute_numeric(raw, cols).select(ID_COLUMN, *cols)


def impute_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """String columns of the training snapshot with null set to UNKNOWN."""
    raw = _train(spark, data_dir)
    cols = cleaning.string_columns(raw, exclude=[ID_COLUMN])
    return cleaning.impute_categorical(raw, cols).select(ID_COLUMN, *cols)


def proxy_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's synthetic actual label of every scoring row."""
    return _score(spark, data_dir).select(
        "customer_id", "synthetic_true_propensity",
        proxy_expr("synthetic_true_propensity").alias("synthetic_propensity_label"),
    )


def standardize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard name of every scoring-snapshot column; fails on collisions."""
    names = _score(spark, data_dir).columns
    rows = [(i + 1, n, s) for i, (n, s) in enumerate(zip(names, standard_names(names)))]
    return spark.createDataFrame(rows, "position int, original_name string, standard_name string")


def feature_columns_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role of every training-snapshot column, read from its schema."""
    rows = profiling.column_roles(_train(spark, data_dir).schema)
    return spark.createDataFrame(
        rows, "position int, column_name string, feature_name string, data_type string, role string"
    )


def complete_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each raw training row has every feature present (no null or NaN)."""
    return profiling.complete_rows(_train(spark, data_dir))


def training_target_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and customers per training target value, flagged valid for 0 and 1."""
    return profiling.target_check(_train(spark, data_dir))


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, NaNs and empty strings per column of both raw snapshots."""
    return profiling.null_profile(_train(spark, data_dir), "training").unionByName(
        profiling.null_profile(_score(spark, data_dir), "scoring")
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target class counts of both snapshots."""
    return profiling.class_balance(_train(spark, data_dir), "training").unionByName(
        profiling.class_balance(_score(spark, data_dir), "scoring")
    )


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids on more than one row of either snapshot."""
    return profiling.duplicate_customers(_train(spark, data_dir), "training").unionByName(
        profiling.duplicate_customers(_score(spark, data_dir), "scoring")
    )


def customer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers only in training, only in scoring, and in both."""
    return profiling.customer_overlap(_train(spark, data_dir), _score(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, purchase rate and mean propensity per normalised market segment."""
    return profiling.segment_summary(_train(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of total spend per segment."""
    return approx.spend_quantiles_per_segment(_train(spark, data_dir))


def categorical_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of each categorical feature between training and scoring."""
    return drift.categorical_drift(_train(spark, data_dir), _score(spark, data_dir))


def numeric_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of each numeric feature on bins cut at training deciles (feature tables)."""
    return drift.numeric_drift(
        cleaning.clean_features(_train(spark, data_dir)), cleaning.clean_features(_score(spark, data_dir))
    )


def recency_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training purchase rate by days since the last purchase, in bands.

    Bands: never (no purchase), negative (purchase after the snapshot cutoff,
    a late row), 0-30, 31-90, 91-180, 181-365 and over 365 days. Recency is
    the strongest behavioural signal of the model, so a flat curve here
    flags a broken upstream aggregation.
    """
    return profiling.recency_bands(_train(spark, data_dir))
