"""Cleaning raw snapshots into feature tables.

The rules, applied in this order, are the same for training and scoring:

1. drop the identity and target-leaking columns that are present;
2. fill null and NaN in numeric features with 0, keeping each column's type
   (infinity and negative values stay);
3. fill null in categorical features with ``UNKNOWN`` (empty strings, case
   and blanks stay as they are);
4. rename every column to its standard name, failing on collisions.

All four are projections, so Catalyst collapses them into one ``Project``
over the scan and the whole cleaning runs inside one code-generated stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propspark.functions.exprs import UNKNOWN, col
from propspark.functions.naming import standardize_columns
from propspark.functions.roles import DEFAULT_ROLES, LEAKAGE_COLUMNS, ColumnRoles


def drop_leakage(df: DataFrame, leakage: Sequence[str] = LEAKAGE_COLUMNS) -> DataFrame:
    """Drop the named columns that are present (exact case); missing ones are no error."""
    present = [c for c in leakage if c in df.columns]
    return df.drop(*present)


def _zero_filled(f: T.StructField) -> Column:
    c = col(f.name)
    missing = c.isNull()
    if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
        missing = missing | F.isnan(c)
    return F.when(missing, F.lit(0).cast(f.dataType)).otherwise(c).cast(f.dataType).alias(f.name)


def impute_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """0 for null and NaN in ``columns``; every column keeps its name, type and position."""
    wanted = set(columns)
    return df.select(*[_zero_filled(f) if f.name in wanted else col(f.name) for f in df.schema.fields])


def impute_categorical(df: DataFrame, columns: Sequence[str], fill: str = UNKNOWN) -> DataFrame:
    """``fill`` for null in ``columns``; nothing else changes."""
    wanted = set(columns)
    return df.select(
        *[F.coalesce(col(f.name), F.lit(fill)).alias(f.name) if f.name in wanted else col(f.name)
          for f in df.schema.fields]
    )


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    skip = set(exclude)
    return [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, (T.IntegerType, T.LongType, T.FloatType, T.DoubleType)) and f.name not in skip
    ]


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in skip]


def clean_features(df: DataFrame, roles: ColumnRoles = DEFAULT_ROLES) -> DataFrame:
    """Raw snapshot -> leakage-free, imputed, renamed feature rows (one per input row)."""
    kept = drop_leakage(df, roles.leakage)
    kept = impute_numeric(kept, roles.numeric(kept.schema))
    kept = impute_categorical(kept, roles.categorical(kept.schema))
    return standardize_columns(kept)


DROP_LEAKAGE_SQL = """
SELECT * EXCLUDE (customer_name, last_purchase_date, synthetic_true_propensity, next_30d_spend)
FROM training_snapshot
"""

_FEATURE_SELECT = """
SELECT customer_id, coalesce(market_segment, 'UNKNOWN') AS market_segment,
       coalesce(region, 'UNKNOWN') AS region, coalesce(home_store, 'UNKNOWN') AS home_store,
       coalesce(loyalty_tier, 'UNKNOWN') AS loyalty_tier, coalesce(preferred_channel, 'UNKNOWN') AS preferred_channel,
       CASE WHEN account_balance_usd IS NULL OR CAST(account_balance_usd AS VARCHAR) IN ('nan', '-nan') THEN 0 ELSE account_balance_usd END
         AS account_balance_usd,
       credit_limit, coalesce(order_count, 0) AS order_count,
       CASE WHEN total_spend IS NULL OR CAST(total_spend AS VARCHAR) IN ('nan', '-nan') THEN 0 ELSE total_spend END AS total_spend,
       CASE WHEN avg_order_value IS NULL OR CAST(avg_order_value AS VARCHAR) IN ('nan', '-nan') THEN 0 ELSE avg_order_value END AS avg_order_value,
       CAST(CASE WHEN spend_growth_ratio IS NULL OR CAST(spend_growth_ratio AS VARCHAR) IN ('nan', '-nan') THEN 0 ELSE spend_growth_ratio END
         AS FLOAT) AS spend_growth_ratio,
       CASE WHEN email_open_rate IS NULL OR CAST(email_open_rate AS VARCHAR) IN ('nan', '-nan') THEN 0 ELSE email_open_rate END AS email_open_rate,
       coalesce(web_visits_30d, 0) AS web_visits_30d, coalesce(support_tickets_90d, 0) AS support_tickets_90d,
       tenure_months, has_mobile_app, coalesce(days_since_last_purchase, 0) AS days_since_last_purchase,
       record_updated_at, purchased_next_30d
"""

TRAINING_FEATURES_SQL = _FEATURE_SELECT + "FROM training_snapshot\n"
SCORING_FEATURES_SQL = _FEATURE_SELECT + "FROM scoring_snapshot\n"

IMPUTE_NUMERIC_SQL = """
SELECT customer_id,
       CASE WHEN account_balance_usd IS NULL OR CAST(account_balance_usd AS VARCHAR) IN ('nan', '-nan') THEN 0 ELSE account_balance_usd END
         AS account_balance_usd,
       coalesce(order_count, 0) AS order_count,
       CASE WHEN total_spend IS NULL OR CAST(total_spend AS VARCHAR) IN ('nan', '-nan') THEN 0 ELSE total_spend END AS total_spend,
       CASE WHEN avg_order_value IS NULL OR CAST(avg_order_value AS VARCHAR) IN ('nan', '-nan') THEN 0 ELSE avg_order_value END AS avg_order_value,
       CAST(CASE WHEN spend_growth_ratio IS NULL OR CAST(spend_growth_ratio AS VARCHAR) IN ('nan', '-nan') THEN 0 ELSE spend_growth_ratio END
         AS FLOAT) AS spend_growth_ratio,
       CASE WHEN email_open_rate IS NULL OR CAST(email_open_rate AS VARCHAR) IN ('nan', '-nan') THEN 0 ELSE email_open_rate END AS email_open_rate,
       coalesce(web_visits_30d, 0) AS web_visits_30d, coalesce(support_tickets_90d, 0) AS support_tickets_90d,
       coalesce(days_since_last_purchase, 0) AS days_since_last_purchase,
       CASE WHEN synthetic_true_propensity IS NULL OR CAST(synthetic_true_propensity AS VARCHAR) IN ('nan', '-nan') THEN 0
            ELSE synthetic_true_propensity END AS synthetic_true_propensity,
       CASE WHEN next_30d_spend IS NULL OR CAST(next_30d_spend AS VARCHAR) IN ('nan', '-nan') THEN 0 ELSE next_30d_spend END AS next_30d_spend
FROM training_snapshot
"""

IMPUTE_CATEGORICAL_SQL = """
SELECT customer_id, coalesce(customer_name, 'UNKNOWN') AS customer_name,
       coalesce(market_segment, 'UNKNOWN') AS market_segment, coalesce(region, 'UNKNOWN') AS region,
       coalesce(home_store, 'UNKNOWN') AS home_store, coalesce(loyalty_tier, 'UNKNOWN') AS loyalty_tier,
       coalesce(preferred_channel, 'UNKNOWN') AS preferred_channel
FROM training_snapshot
"""

PROXY_LABEL_SQL = """
SELECT customer_id, synthetic_true_propensity,
       CASE WHEN synthetic_true_propensity > 50 THEN 1 ELSE 0 END AS synthetic_propensity_label
FROM scoring_snapshot
"""
