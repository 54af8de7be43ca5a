"""Declared schemas of the project's tables.

Tables are checked against these schemas when they are read, so a missing
column or a changed type in an upstream file raises an error. Streams, whose
files arrive later, are read with them.
"""

from __future__ import annotations

from pyspark.sql import types as T

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("market_segment", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("home_store", T.StringType()),
        T.StructField("loyalty_tier", T.StringType()),
        T.StructField("preferred_channel", T.StringType()),
        T.StructField("account_balance_usd", T.DoubleType()),
        T.StructField("credit_limit", T.DecimalType(12, 2)),
        T.StructField("order_count", T.IntegerType()),
        T.StructField("total_spend", T.DoubleType()),
        T.StructField("avg_order_value", T.DoubleType()),
        T.StructField("spend_growth_ratio", T.FloatType()),
        T.StructField("email_open_rate", T.DoubleType()),
        T.StructField("web_visits_30d", T.LongType()),
        T.StructField("support_tickets_90d", T.IntegerType()),
        T.StructField("tenure_months", T.ShortType()),
        T.StructField("has_mobile_app", T.BooleanType()),
        T.StructField("days_since_last_purchase", T.IntegerType()),
        T.StructField("last_purchase_date", T.DateType()),
        T.StructField("record_updated_at", T.TimestampType()),
        T.StructField("synthetic_true_propensity", T.DoubleType()),
        T.StructField("next_30d_spend", T.DoubleType()),
        T.StructField("purchased_next_30d", T.IntegerType()),
    ]
)

PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("propensity_score", T.DoubleType()),
        T.StructField("propensity_label", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("model_version", T.LongType()),
        T.StructField("scored_at", T.StringType()),
    ]
)

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("model_uri", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("description", T.StringType()),
    ]
)

TRIALS_SCHEMA = T.StructType(
    [
        T.StructField("parent_run_id", T.StringType()),
        T.StructField("trial_id", T.LongType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("learning_rate", T.DoubleType()),
        T.StructField("n_estimators", T.IntegerType()),
        T.StructField("roc_auc", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
    ]
)

RUN_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("step", T.LongType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

DECLARED = {
    "training_snapshot": SNAPSHOT_SCHEMA,
    "scoring_snapshot": SNAPSHOT_SCHEMA,
    "propensity_predictions": PREDICTIONS_SCHEMA,
    "prediction_history": PREDICTIONS_SCHEMA,
    "model_registry": REGISTRY_SCHEMA,
    "tuning_trials": TRIALS_SCHEMA,
    "run_metrics": RUN_METRICS_SCHEMA,
}
