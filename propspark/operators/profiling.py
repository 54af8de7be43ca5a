"""Data-quality profiles of the raw snapshots.

Each profile is a single aggregation pass per table (wide aggregates, then an
unpivot to one row per column), so its cost is one scan however many columns
the snapshot has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propspark.functions.exprs import ratio, segment_key
from propspark.functions.naming import standard_name
from propspark.functions.roles import DEFAULT_ROLES, ColumnRoles

_FLOATING = (T.FloatType, T.DoubleType)


def null_profile(df: DataFrame, label: str) -> DataFrame:
    """One row per column: rows, null_count, nan_count, empty_count."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        nan = F.count_if(F.isnan(c)) if isinstance(f.dataType, _FLOATING) else F.lit(0).cast("long")
        aggs.append(nan.alias(f"x{i}"))
        empty = F.count_if(c == F.lit("")) if isinstance(f.dataType, T.StringType) else F.lit(0).cast("long")
        aggs.append(empty.alias(f"e{i}"))
    wide = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"n{i}").alias("null_count"),
                F.col(f"x{i}").cast("long").alias("nan_count"),
                F.col(f"e{i}").cast("long").alias("empty_count"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return wide.select(F.col("__rows").alias("rows"), F.inline(entries)).select(
        F.lit(label).alias("snapshot"), "column_name", "rows", "null_count", "nan_count", "empty_count"
    )


def class_balance(df: DataFrame, label: str, target: str = "purchased_next_30d") -> DataFrame:
    t = F.col(target)
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(t == 1).alias("positives"),
        F.count_if(t == 0).alias("negatives"),
        F.count_if(t.isNull()).alias("unlabelled"),
    ).select(
        F.lit(label).alias("snapshot"),
        "rows",
        "positives",
        "negatives",
        "unlabelled",
        ratio(F.col("positives"), F.col("positives") + F.col("negatives")).alias("positive_rate"),
    )


def duplicate_customers(df: DataFrame, label: str) -> DataFrame:
    """Ids on more than one row, with how many distinct rows and versions they have.

    Most ids occur once, so the repeated ids are found first from the id
    column alone; only their rows go through the wide whole-row distinct
    count.
    """
    repeated = df.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    ids = repeated.select(F.col("customer_id").alias("__rid"))
    rows = df.join(ids, df["customer_id"].eqNullSafe(ids["__rid"]), "left_semi")
    whole_row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    detail = rows.groupBy(F.col("customer_id").alias("__did")).agg(
        F.count_distinct(whole_row).alias("distinct_rows"),
        F.count_distinct("record_updated_at").alias("versions"),
        F.max("record_updated_at").alias("last_updated"),
    )
    return repeated.join(detail, repeated["customer_id"].eqNullSafe(detail["__did"])).select(
        F.lit(label).alias("snapshot"), "customer_id", "rows", "distinct_rows", "versions", "last_updated"
    )


def customer_overlap(training: DataFrame, scoring: DataFrame) -> DataFrame:
    """Distinct ids only in training, only in scoring, and in both; one shuffle, no join."""
    ids = training.select("customer_id", F.lit(1).alias("t"), F.lit(0).alias("s")).unionByName(
        scoring.select("customer_id", F.lit(0).alias("t"), F.lit(1).alias("s"))
    )
    per_id = ids.groupBy("customer_id").agg(F.max("t").alias("t"), F.max("s").alias("s"))
    counts = per_id.agg(
        F.count_if((F.col("t") == 1) & (F.col("s") == 0)).alias("training_only"),
        F.count_if((F.col("t") == 0) & (F.col("s") == 1)).alias("scoring_only"),
        F.count_if((F.col("t") == 1) & (F.col("s") == 1)).alias("both"),
    )
    return counts.withColumn(
        "scoring_seen_share", ratio(F.col("both"), F.col("both") + F.col("scoring_only"))
    )


def segment_summary(training: DataFrame) -> DataFrame:
    return training.groupBy(segment_key("market_segment").alias("segment")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("customer_id").alias("customers"),
        F.avg(F.col("purchased_next_30d").cast("double")).alias("purchase_rate"),
        F.avg("synthetic_true_propensity").alias("mean_propensity"),
        F.avg("total_spend").alias("mean_spend"),
    )


def complete_rows(df: DataFrame, roles: ColumnRoles = DEFAULT_ROLES) -> DataFrame:
    """Each row's id and update time, and whether no feature column is null or NaN."""
    checks = []
    for f in df.schema.fields:
        if roles.role(f) not in ("numeric", "categorical"):
            continue
        c = F.col(f"`{f.name}`")
        bad = c.isNull()
        if isinstance(f.dataType, _FLOATING):
            bad = bad | F.isnan(c)
        checks.append(bad)
    missing = F.lit(False)
    for b in checks:
        missing = missing | b
    return df.select("customer_id", "record_updated_at", (~missing).alias("complete"))


def target_check(df: DataFrame, target: str = "purchased_next_30d") -> DataFrame:
    """One row per target value (null included): rows, distinct customers, and validity."""
    return df.groupBy(F.col(target).alias("target_value")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("customer_id").alias("customers")
    ).withColumn("valid", F.coalesce(F.col("target_value").isin(0, 1), F.lit(False)))


def require_binary_target(df: DataFrame, target: str = "purchased_next_30d") -> None:
    """Raise before fitting when any row's target is null or not 0/1."""
    bad = df.where(~F.coalesce(F.col(target).isin(0, 1), F.lit(False))).limit(1).count()
    if bad:
        raise ValueError(f"target column {target!r} has null or non-binary values; refusing to fit")


def recency_bands(training: DataFrame) -> DataFrame:
    """Per recency band: rows, labelled rows, purchase rate."""
    d = F.col("days_since_last_purchase")
    band = (
        F.when(d.isNull(), F.lit("never"))
        .when(d < 0, F.lit("negative"))
        .when(d <= 30, F.lit("0-30"))
        .when(d <= 90, F.lit("31-90"))
        .when(d <= 180, F.lit("91-180"))
        .when(d <= 365, F.lit("181-365"))
        .otherwise(F.lit("over 365"))
    )
    return training.groupBy(band.alias("recency_band")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("purchased_next_30d").alias("labelled"),
        F.avg(F.col("purchased_next_30d").cast("double")).alias("purchase_rate"),
    )


def column_roles(schema: T.StructType, roles: ColumnRoles = DEFAULT_ROLES) -> list[tuple]:
    """(position, column_name, feature_name, data_type, role) for every column."""
    return [
        (i + 1, f.name, standard_name(f.name), f.dataType.simpleString(), roles.role(f))
        for i, f in enumerate(schema.fields)
    ]


_SNAPSHOTS = """
  SELECT 'training' AS snapshot, * FROM training_snapshot
  UNION ALL BY NAME SELECT 'scoring' AS snapshot, * FROM scoring_snapshot
"""

CLASS_BALANCE_SQL = f"""
SELECT snapshot, count(*) AS rows, count(*) FILTER (WHERE purchased_next_30d = 1) AS positives,
       count(*) FILTER (WHERE purchased_next_30d = 0) AS negatives,
       count(*) FILTER (WHERE purchased_next_30d IS NULL) AS unlabelled,
       count(*) FILTER (WHERE purchased_next_30d = 1)
         / NULLIF(count(*) FILTER (WHERE purchased_next_30d IN (0, 1)), 0) AS positive_rate
FROM ({_SNAPSHOTS}) GROUP BY 1
"""

DUPLICATE_CUSTOMERS_SQL = f"""
WITH d AS (
  SELECT snapshot, customer_id, count(*) AS rows,
         count(DISTINCT record_updated_at) AS versions, max(record_updated_at) AS last_updated
  FROM ({_SNAPSHOTS}) GROUP BY 1, 2 HAVING count(*) > 1
), w AS (
  SELECT snapshot, customer_id, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM ({_SNAPSHOTS})) GROUP BY 1, 2
)
SELECT d.snapshot, d.customer_id, d.rows, w.distinct_rows, d.versions, d.last_updated
FROM d JOIN w USING (snapshot, customer_id)
"""

CUSTOMER_OVERLAP_SQL = """
WITH t AS (SELECT DISTINCT customer_id FROM training_snapshot),
     s AS (SELECT DISTINCT customer_id FROM scoring_snapshot),
     c AS (
       SELECT (SELECT count(*) FROM t WHERE customer_id NOT IN (SELECT customer_id FROM s)) AS training_only,
              (SELECT count(*) FROM s WHERE customer_id NOT IN (SELECT customer_id FROM t)) AS scoring_only,
              (SELECT count(*) FROM t WHERE customer_id IN (SELECT customer_id FROM s)) AS "both"
     )
SELECT training_only, scoring_only, "both", "both" / NULLIF("both" + scoring_only, 0) AS scoring_seen_share FROM c
"""

SEGMENT_SUMMARY_SQL = """
SELECT coalesce(upper(trim(market_segment)), 'UNKNOWN') AS segment, count(*) AS rows,
       count(DISTINCT customer_id) AS customers, avg(purchased_next_30d) AS purchase_rate,
       avg(synthetic_true_propensity) AS mean_propensity, avg(total_spend) AS mean_spend
FROM training_snapshot GROUP BY 1
"""

TARGET_CHECK_SQL = """
SELECT purchased_next_30d AS target_value, count(*) AS rows, count(DISTINCT customer_id) AS customers,
       coalesce(purchased_next_30d IN (0, 1), false) AS valid
FROM training_snapshot GROUP BY 1
"""

COMPLETE_ROWS_SQL = """
SELECT customer_id, record_updated_at,
       NOT (market_segment IS NULL OR region IS NULL OR home_store IS NULL OR loyalty_tier IS NULL
            OR preferred_channel IS NULL OR account_balance_usd IS NULL OR CAST(account_balance_usd AS VARCHAR) IN ('nan', '-nan')
            OR order_count IS NULL OR total_spend IS NULL OR CAST(total_spend AS VARCHAR) IN ('nan', '-nan')
            OR avg_order_value IS NULL OR CAST(avg_order_value AS VARCHAR) IN ('nan', '-nan')
            OR spend_growth_ratio IS NULL OR CAST(spend_growth_ratio AS VARCHAR) IN ('nan', '-nan')
            OR email_open_rate IS NULL OR CAST(email_open_rate AS VARCHAR) IN ('nan', '-nan') OR web_visits_30d IS NULL
            OR support_tickets_90d IS NULL OR days_since_last_purchase IS NULL) AS complete
FROM training_snapshot
"""

SEGMENT_SPEND_EXACT_SQL = """
SELECT coalesce(upper(trim(market_segment)), 'UNKNOWN') AS segment, count(total_spend) AS n
FROM training_snapshot GROUP BY 1 HAVING count(total_spend) > 0
"""

RECENCY_PURCHASE_RATE_SQL = """
SELECT CASE WHEN days_since_last_purchase IS NULL THEN 'never'
            WHEN days_since_last_purchase < 0 THEN 'negative'
            WHEN days_since_last_purchase <= 30 THEN '0-30'
            WHEN days_since_last_purchase <= 90 THEN '31-90'
            WHEN days_since_last_purchase <= 180 THEN '91-180'
            WHEN days_since_last_purchase <= 365 THEN '181-365'
            ELSE 'over 365' END AS recency_band,
       count(*) AS rows, count(purchased_next_30d) AS labelled, avg(purchased_next_30d) AS purchase_rate
FROM training_snapshot GROUP BY 1
"""


def _null_profile_sql() -> str:
    from propspark.sources.schemas import SNAPSHOT_SCHEMA

    parts = []
    for snapshot, table in (("training", "training_snapshot"), ("scoring", "scoring_snapshot")):
        for f in SNAPSHOT_SCHEMA.fields:
            nan = (f"count(*) FILTER (WHERE CAST({f.name} AS VARCHAR) IN ('nan', '-nan'))"
                   if isinstance(f.dataType, _FLOATING) else "0")
            empty = f"count(*) FILTER (WHERE {f.name} = '')" if isinstance(f.dataType, T.StringType) else "0"
            parts.append(
                f"SELECT '{snapshot}' AS snapshot, '{f.name}' AS column_name, count(*) AS rows, "
                f"count(*) FILTER (WHERE {f.name} IS NULL) AS null_count, CAST({nan} AS BIGINT) AS nan_count, "
                f"CAST({empty} AS BIGINT) AS empty_count FROM {table}"
            )
    return "\nUNION ALL ".join(parts)


# Nulls, NaNs and empty strings per column of both snapshots, one SELECT per column.
COLUMN_NULL_PROFILE_SQL = _null_profile_sql()

_STANDARD_NAME_SQL = "lower(trim(regexp_replace(column_name, '[ ,;{}()\n\t=]+', '_', 'g'), '_'))"

STANDARDIZE_NAMES_SQL = f"""
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name AS original_name,
       {_STANDARD_NAME_SQL} AS standard_name
FROM information_schema.columns WHERE table_name = 'scoring_snapshot'
"""

FEATURE_COLUMNS_BY_TYPE_SQL = f"""
WITH c AS (
  SELECT ordinal_position, column_name,
         CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                        WHEN 'FLOAT' THEN 'float' WHEN 'SMALLINT' THEN 'smallint' WHEN 'BOOLEAN' THEN 'boolean'
                        WHEN 'DATE' THEN 'date' WHEN 'VARCHAR' THEN 'string'
                        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                        ELSE lower(data_type) END AS data_type
  FROM information_schema.columns WHERE table_name = 'training_snapshot'
)
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name, {_STANDARD_NAME_SQL} AS feature_name, data_type,
       CASE WHEN column_name = 'customer_id' THEN 'id'
            WHEN column_name = 'purchased_next_30d' THEN 'target'
            WHEN column_name IN ('customer_name', 'last_purchase_date', 'synthetic_true_propensity', 'next_30d_spend')
              THEN 'leakage'
            WHEN data_type IN ('int', 'bigint', 'float', 'double') THEN 'numeric'
            WHEN data_type = 'string' THEN 'categorical'
            ELSE 'ignored' END AS role
FROM c
"""
