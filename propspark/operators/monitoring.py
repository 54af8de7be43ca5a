"""Monitoring of stored predictions: coverage, runs, distributions, stores.

All of these are joins and grouped aggregations that Spark partitions by key;
per-group top-k uses a window with a rank filter, which Spark executes with a
partial per-partition limit before the shuffle, so even the very large online
store sends only a handful of candidates per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propspark.functions.exprs import or_unknown, ratio, score_label
from propspark.operators.ranking import ntile


def join_predictions(snapshot: DataFrame, predictions: DataFrame) -> DataFrame:
    """Every snapshot row with each of its predictions (left join on the exact id)."""
    s = snapshot.select(
        F.col("customer_id").alias("snapshot_customer_id"), "record_updated_at", "synthetic_true_propensity"
    )
    p = predictions.select("customer_id", "propensity_score", "propensity_label")
    return s.join(p, s["snapshot_customer_id"] == p["customer_id"], "left")


def scored_at_time(col: str = "scored_at"):
    """The ISO-8601 run time as a timestamp (null when unparseable)."""
    return F.try_to_timestamp(F.col(col))


def latest_per_customer(predictions: DataFrame) -> DataFrame:
    """One prediction per customer: latest run time, then highest version, then highest score.

    A grouped ``max`` over a struct of the ordering fields is a combinable
    aggregate, so repeated and superseded rows collapse map-side before the
    shuffle and a customer with very many rows stays cheap.
    """
    best = predictions.groupBy("customer_id").agg(
        F.max(
            F.struct(
                scored_at_time().alias("t"),
                F.col("model_version").alias("v"),
                F.col("propensity_score").alias("s"),
                F.col("propensity_label").alias("l"),
                F.col("model_name").alias("n"),
                F.col("scored_at").alias("a"),
            )
        ).alias("b")
    )
    return best.select(
        "customer_id",
        F.col("b.s").alias("propensity_score"),
        F.col("b.l").alias("propensity_label"),
        F.col("b.n").alias("model_name"),
        F.col("b.v").alias("model_version"),
        F.col("b.a").alias("scored_at"),
    )


def run_summary(predictions: DataFrame) -> DataFrame:
    """Per scoring run: volume, distinct customers, positives, score range, label mismatches."""
    return predictions.groupBy("model_name", "model_version", "scored_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_if(F.col("propensity_label") == 1).alias("predicted_positive"),
        F.avg("propensity_score").alias("mean_score"),
        F.min("propensity_score").alias("min_score"),
        F.max("propensity_score").alias("max_score"),
        F.count_if(F.col("propensity_label") != score_label("propensity_score")).alias("label_mismatch"),
    )


def score_distribution(predictions: DataFrame, bins: int = 20) -> DataFrame:
    """Histogram of scores in fixed bins per model version; 1.0 joins the top bin."""
    b = F.least(F.floor(F.col("propensity_score") * bins), F.lit(bins - 1)).cast("int")
    return (
        predictions.groupBy("model_name", "model_version", b.alias("bin"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("propensity_label") == 1).alias("predicted_positive"),
        )
        .select(
            "model_name",
            "model_version",
            "bin",
            (F.col("bin") / F.lit(float(bins))).alias("lower"),
            ((F.col("bin") + 1) / F.lit(float(bins))).alias("upper"),
            "rows",
            "predicted_positive",
        )
    )


def score_deciles(predictions: DataFrame, n: int = 10) -> DataFrame:
    """Every prediction with its equal-count score bucket, bucket 1 highest."""
    rows = predictions.select("customer_id", "propensity_score")
    return ntile(rows, n, "propensity_score", [F.col("customer_id").asc()])


def store_pairs(snapshot: DataFrame, predictions: DataFrame) -> DataFrame:
    s = snapshot.select(F.col("customer_id").alias("__sid"), or_unknown("home_store").alias("store"))
    p = predictions.select("customer_id", "propensity_score", "propensity_label")
    return s.join(p, s["__sid"] == p["customer_id"], "inner").drop("__sid")


def top_customers_per_store(snapshot: DataFrame, predictions: DataFrame, k: int = 5) -> DataFrame:
    """The k best-scored customers of each home store."""
    best = store_pairs(snapshot, predictions).groupBy("store", "customer_id").agg(
        F.max("propensity_score").alias("propensity_score")
    )
    w = Window.partitionBy("store").orderBy(F.col("propensity_score").desc(), F.col("customer_id").asc())
    return (
        best.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("store", F.col("rank").cast("int").alias("rank"), "customer_id", "propensity_score")
    )


def store_summary(snapshot: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per home store: pairs, distinct customers, mean score, distinct predicted buyers."""
    return store_pairs(snapshot, predictions).groupBy("store").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_distinct("customer_id").alias("customers"),
        F.avg("propensity_score").alias("mean_score"),
        F.count_distinct(F.when(F.col("propensity_label") == 1, F.col("customer_id"))).alias("predicted_buyers"),
    )


def unscored_customers(snapshot: DataFrame, predictions: DataFrame) -> DataFrame:
    """Snapshot customer ids with no prediction at all, with their snapshot row counts."""
    per_id = snapshot.groupBy("customer_id").agg(F.count(F.lit(1)).alias("snapshot_rows"))
    scored = predictions.select("customer_id").distinct()
    return per_id.join(scored, "customer_id", "left_anti")


def seen_vs_new(training: DataFrame, scoring: DataFrame, predictions: DataFrame) -> DataFrame:
    """Stored scores of scoring customers split by whether training ever saw them."""
    in_scoring = scoring.select("customer_id").distinct()
    seen = training.select("customer_id").distinct().withColumn("__seen", F.lit(True))
    rows = (
        predictions.join(in_scoring, "customer_id", "left_semi")
        .join(seen, "customer_id", "left")
        .withColumn("group_name", F.when(F.col("__seen"), F.lit("seen")).otherwise(F.lit("new")))
    )
    return rows.groupBy("group_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("customer_id").alias("customers"),
        F.avg("propensity_score").alias("mean_score"),
        ratio(F.count_if(F.col("propensity_label") == 1), F.count(F.lit(1))).alias("positive_share"),
    )


JOIN_PREDICTIONS_SQL = """
SELECT s.customer_id AS snapshot_customer_id, s.record_updated_at, s.synthetic_true_propensity,
       p.customer_id, p.propensity_score, p.propensity_label
FROM scoring_snapshot s LEFT JOIN propensity_predictions p ON p.customer_id = s.customer_id
"""

LATEST_PREDICTION_SQL = """
SELECT DISTINCT ON (customer_id) customer_id, propensity_score, propensity_label, model_name,
       model_version, scored_at
FROM propensity_predictions
ORDER BY customer_id, CAST(scored_at AS TIMESTAMPTZ) DESC, model_version DESC, propensity_score DESC,
         propensity_label DESC, model_name DESC, scored_at DESC
"""

RUN_SUMMARY_SQL = """
SELECT model_name, model_version, scored_at, count(*) AS rows, count(DISTINCT customer_id) AS customers,
       count(*) FILTER (WHERE propensity_label = 1) AS predicted_positive,
       avg(propensity_score) AS mean_score, min(propensity_score) AS min_score, max(propensity_score) AS max_score,
       count(*) FILTER (WHERE propensity_label <> CASE WHEN propensity_score > 0.5 THEN 1 ELSE 0 END) AS label_mismatch
FROM propensity_predictions GROUP BY 1, 2, 3
"""

SCORE_DISTRIBUTION_SQL = """
SELECT model_name, model_version, CAST(least(floor(20 * propensity_score), 19) AS INTEGER) AS bin,
       least(floor(20 * propensity_score), 19) / 20 AS lower, (least(floor(20 * propensity_score), 19) + 1) / 20 AS upper,
       count(*) AS rows, count(*) FILTER (WHERE propensity_label = 1) AS predicted_positive
FROM propensity_predictions GROUP BY 1, 2, 3, 4, 5
"""

SCORE_DECILES_SQL = """
SELECT customer_id, propensity_score,
       CAST(NTILE(10) OVER (ORDER BY propensity_score DESC, customer_id) AS INTEGER) AS bucket
FROM propensity_predictions
"""

TOP_CUSTOMERS_PER_STORE_SQL = """
WITH best AS (
  SELECT coalesce(s.home_store, 'UNKNOWN') AS store, p.customer_id, max(p.propensity_score) AS propensity_score
  FROM scoring_snapshot s JOIN propensity_predictions p ON p.customer_id = s.customer_id
  GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY store ORDER BY propensity_score DESC, customer_id) AS INTEGER) AS rank
  FROM best
)
SELECT store, rank, customer_id, propensity_score FROM ranked WHERE rank <= 5
"""

STORE_SUMMARY_SQL = """
SELECT coalesce(s.home_store, 'UNKNOWN') AS store, count(*) AS pairs, count(DISTINCT p.customer_id) AS customers,
       avg(p.propensity_score) AS mean_score,
       count(DISTINCT CASE WHEN p.propensity_label = 1 THEN p.customer_id END) AS predicted_buyers
FROM scoring_snapshot s JOIN propensity_predictions p ON p.customer_id = s.customer_id
GROUP BY 1
"""

UNSCORED_CUSTOMERS_SQL = """
SELECT customer_id, count(*) AS snapshot_rows FROM scoring_snapshot s
WHERE NOT EXISTS (SELECT 1 FROM propensity_predictions p WHERE p.customer_id = s.customer_id)
GROUP BY 1
"""

SEEN_VS_NEW_SQL = """
SELECT CASE WHEN EXISTS (SELECT 1 FROM training_snapshot t WHERE t.customer_id = p.customer_id)
            THEN 'seen' ELSE 'new' END AS group_name,
       count(*) AS rows, count(DISTINCT customer_id) AS customers, avg(propensity_score) AS mean_score,
       count(*) FILTER (WHERE propensity_label = 1) / count(*) AS positive_share
FROM propensity_predictions p
WHERE EXISTS (SELECT 1 FROM scoring_snapshot s WHERE s.customer_id = p.customer_id)
GROUP BY 1
"""

STREAM_SUMMARY_SQL = """
SELECT model_name, model_version, scored_at, count(*) AS rows,
       count(*) FILTER (WHERE propensity_label = 1) AS predicted_positive, avg(propensity_score) AS mean_score
FROM propensity_predictions GROUP BY 1, 2, 3
"""

STORE_COUNTS_SQL = """
SELECT coalesce(home_store, 'UNKNOWN') AS store, count(*) AS rows, count(DISTINCT customer_id) AS customers
FROM scoring_snapshot GROUP BY 1
"""
