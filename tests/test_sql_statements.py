"""Each query against its SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from propspark.operators import cleaning, evaluation, monitoring, profiling, tracking
from propspark.operators.drift import CATEGORICAL_DRIFT_SQL
from propspark.plans import evaluation as pe
from propspark.plans import monitoring as pm
from propspark.plans import quality as pq
from propspark.plans import streams as ps
from propspark.plans import tracking as pt

CASES = {
    "roc_auc": (pe.roc_auc, evaluation.ROC_AUC_SQL),
    "classification_metrics": (pe.classification_metrics, evaluation.CLASSIFICATION_METRICS_SQL),
    "metrics_by_segment": (pe.metrics_by_segment, evaluation.METRICS_BY_SEGMENT_SQL),
    "threshold_sweep": (pe.threshold_sweep, evaluation.THRESHOLD_SWEEP_SQL),
    "calibration_by_score_bin": (pe.calibration_by_score_bin, evaluation.CALIBRATION_SQL),
    "join_predictions": (pm.join_predictions, monitoring.JOIN_PREDICTIONS_SQL),
    "latest_prediction_per_customer": (pm.latest_prediction_per_customer, monitoring.LATEST_PREDICTION_SQL),
    "prediction_run_summary": (pm.prediction_run_summary, monitoring.RUN_SUMMARY_SQL),
    "score_distribution": (pm.score_distribution, monitoring.SCORE_DISTRIBUTION_SQL),
    "score_deciles": (pm.score_deciles, monitoring.SCORE_DECILES_SQL),
    "top_customers_per_store": (pm.top_customers_per_store, monitoring.TOP_CUSTOMERS_PER_STORE_SQL),
    "store_propensity_summary": (pm.store_propensity_summary, monitoring.STORE_SUMMARY_SQL),
    "unscored_customers": (pm.unscored_customers, monitoring.UNSCORED_CUSTOMERS_SQL),
    "seen_vs_new_customers": (pm.seen_vs_new_customers, monitoring.SEEN_VS_NEW_SQL),
    "latest_run_metrics": (pt.latest_run_metrics, tracking.LATEST_RUN_METRICS_SQL),
    "model_leaderboard": (pt.model_leaderboard, tracking.MODEL_LEADERBOARD_SQL),
    "best_trial": (pt.best_trial, tracking.BEST_TRIAL_SQL),
    "trial_summary": (pt.trial_summary, tracking.TRIAL_SUMMARY_SQL),
    "latest_ready_version": (pt.latest_ready_version, tracking.LATEST_READY_VERSION_SQL),
    "drop_leakage": (pq.drop_leakage, cleaning.DROP_LEAKAGE_SQL),
    "impute_numeric": (pq.impute_numeric, cleaning.IMPUTE_NUMERIC_SQL),
    "impute_categorical": (pq.impute_categorical, cleaning.IMPUTE_CATEGORICAL_SQL),
    "proxy_label": (pq.proxy_label, cleaning.PROXY_LABEL_SQL),
    "complete_feature_rows": (pq.complete_feature_rows, profiling.COMPLETE_ROWS_SQL),
    "training_target_check": (pq.training_target_check, profiling.TARGET_CHECK_SQL),
    "class_balance": (pq.class_balance, profiling.CLASS_BALANCE_SQL),
    "duplicate_customers": (pq.duplicate_customers, profiling.DUPLICATE_CUSTOMERS_SQL),
    "customer_overlap": (pq.customer_overlap, profiling.CUSTOMER_OVERLAP_SQL),
    "segment_summary": (pq.segment_summary, profiling.SEGMENT_SUMMARY_SQL),
    "categorical_drift": (pq.categorical_drift, CATEGORICAL_DRIFT_SQL),
    "proxy_label_auc": (pe.proxy_label_auc, evaluation.PROXY_LABEL_AUC_SQL),
    "feature_target_auc": (pe.feature_target_auc, evaluation.FEATURE_TARGET_AUC_SQL),
    "column_null_profile": (pq.column_null_profile, profiling.COLUMN_NULL_PROFILE_SQL),
    "standardize_names": (pq.standardize_names, profiling.STANDARDIZE_NAMES_SQL),
    "feature_columns_by_type": (pq.feature_columns_by_type, profiling.FEATURE_COLUMNS_BY_TYPE_SQL),
    "streaming_snapshot_ingest": (ps.streaming_snapshot_ingest, cleaning.SCORING_FEATURES_SQL),
    "streaming_score_summary": (ps.streaming_score_summary, monitoring.STREAM_SUMMARY_SQL),
    "streaming_prediction_upsert": (ps.streaming_prediction_upsert, monitoring.LATEST_PREDICTION_SQL),
    "streaming_store_counts": (ps.streaming_store_counts, monitoring.STORE_COUNTS_SQL),
    "recency_purchase_rate": (pq.recency_purchase_rate, profiling.RECENCY_PURCHASE_RATE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(name, spark, sf001, duck, same_rows):
    query, sql = CASES[name]
    got = query(spark, sf001)
    same_rows(got, duck.sql(sql), rel=1e-9, abs_=1e-9)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql_on_odd_rows(name, spark, odd_dir, duck_odd, same_rows):
    query, sql = CASES[name]
    got = query(spark, odd_dir)
    same_rows(got, duck_odd.sql(sql), rel=1e-9, abs_=1e-9)
