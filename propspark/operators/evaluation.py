"""Classification metrics computed as distributed aggregations.

Every metric here is exact unless its name says otherwise, and none collects
rows: the ROC AUC counts, for each positive, the negatives scored below it by
grouping rows per distinct score and taking running totals over scores in a
range-partitioned order (:func:`propspark.operators.ranking.running_totals`).
Equal scores count one half, which equals the trapezoidal area under the ROC
curve.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propspark.functions.exprs import ratio, ratio_or_zero
from propspark.operators.ranking import running_totals


def evaluation_pairs(snapshot: DataFrame, predictions: DataFrame, *extra: str) -> DataFrame:
    """Snapshot rows joined to their predictions on the exact customer id.

    Keeps pairs whose observed target is known; repeated rows on either side
    give repeated pairs. Columns: customer_id, propensity_score,
    propensity_label, actual, plus ``extra`` snapshot columns.
    """
    s = snapshot.where(F.col("purchased_next_30d").isNotNull()).select(
        F.col("customer_id").alias("__snap_id"),
        F.col("purchased_next_30d").alias("actual"),
        *extra,
    )
    p = predictions.select("customer_id", "propensity_score", "propensity_label")
    return s.join(p, s["__snap_id"] == p["customer_id"], "inner").drop("__snap_id")


def exact_auc(
    df: DataFrame,
    score: str | Column,
    label: str | Column,
    group_by: Sequence[str] = (),
    sums: Mapping[str, Column] = MappingProxyType({}),
) -> DataFrame:
    """Exact ROC AUC per group: group columns, roc_auc, positives, negatives.

    Rows whose label is not 0 or 1, or whose score is null or NaN, do not
    count. roc_auc is null when a group lacks either class. ``sums`` adds
    columns with the sum of a number over all rows of the group, whatever
    their score, from the same pass.
    """
    group_by = list(group_by)
    s = F.col(score) if isinstance(score, str) else score
    y = F.col(label) if isinstance(label, str) else label
    rows = df.select(*group_by, s.cast("double").alias("__score"), y.alias("__y"),
                     *(c.cast("long").alias(name) for name, c in sums.items()))
    scored = F.col("__score").isNotNull() & ~F.isnan("__score")
    per_score = rows.groupBy(*group_by, "__score").agg(
        F.count_if((F.col("__y") == 1) & scored).alias("__pos"),
        F.count_if((F.col("__y") == 0) & scored).alias("__neg"),
        *(F.sum(name).alias(name) for name in sums),
    )
    with_below = running_totals(per_score, [F.col("__score").asc()], ["__neg"], group_by)
    totals = with_below.groupBy(*group_by).agg(
        F.sum(F.col("__pos") * (F.col("before___neg") + F.col("__neg") / F.lit(2.0))).alias("__num"),
        F.coalesce(F.sum("__pos"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.sum("__neg"), F.lit(0)).cast("long").alias("negatives"),
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in sums),
    )
    return totals.select(
        *group_by,
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("__num") / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
        ).alias("roc_auc"),
        "positives",
        "negatives",
        *sums,
    )


def confusion_counts(df: DataFrame, predicted: str | Column, actual: str | Column,
                     group_by: Sequence[str] = ()) -> DataFrame:
    """tp, fp, fn, tn per group."""
    p = F.col(predicted) if isinstance(predicted, str) else predicted
    a = F.col(actual) if isinstance(actual, str) else actual
    return df.groupBy(*group_by).agg(
        F.count_if((p == 1) & (a == 1)).alias("tp"),
        F.count_if((p == 1) & (a == 0)).alias("fp"),
        F.count_if((p == 0) & (a == 1)).alias("fn"),
        F.count_if((p == 0) & (a == 0)).alias("tn"),
    )


def with_rates(counts: DataFrame) -> DataFrame:
    """Add accuracy, f1, precision, recall (positive class; 0 when undefined)."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return counts.withColumns(
        {
            "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
            "f1": ratio_or_zero(F.lit(2) * tp, F.lit(2) * tp + fp + fn),
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
        }
    )


def classification_metrics(df: DataFrame, predicted: str | Column = "propensity_label",
                           actual: str | Column = "actual") -> DataFrame:
    """One row: tp, fp, fn, tn, accuracy, f1, precision, recall."""
    return with_rates(confusion_counts(df, predicted, actual))


def binned_auc(df: DataFrame, score: str = "propensity_score", label: str = "actual",
               bins: int = 1000) -> DataFrame:
    """ROC AUC from a fixed-width score histogram on [0, 1] in one pass.

    Scores in one bin are treated as tied, so the estimate differs from the
    exact AUC by at most ``max_error``: half the share of (positive,
    negative) pairs that share a bin, which the same pass computes.
    positives and negatives are exact.
    """
    b = F.least(F.greatest(F.floor(F.col(score) * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    hist = (
        df.where(F.col(label).isin(0, 1) & F.col(score).isNotNull())
        .groupBy(b.alias("bin"))
        .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    )
    # At most ``bins`` rows: one small ordered window.
    below = F.coalesce(
        F.sum("neg").over(Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    parts = hist.select(
        "pos", "neg",
        (F.col("pos") * (below + F.col("neg") / F.lit(2.0))).alias("num"),
        (F.col("pos").cast("double") * F.col("neg").cast("double")).alias("tied"),
    )
    agg = parts.agg(
        F.sum("num").alias("num"),
        F.sum("tied").alias("tied"),
        F.coalesce(F.sum("pos"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("long").alias("negatives"),
    )
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    pairs = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select(
        F.when(both, F.col("num") / pairs).alias("roc_auc_estimate"),
        "positives",
        "negatives",
        F.when(both, F.col("tied") / pairs / F.lit(2.0)).alias("max_error"),
    )


def bounded_auc(df: DataFrame, score: str = "propensity_score", label: str = "actual",
                bins: int = 1000, tolerance: float = 0.01) -> DataFrame:
    """The one-pass histogram AUC when its error bound is within ``tolerance``, else the exact AUC.

    Only the single summary row of the histogram reaches the driver to make
    the choice.
    """
    est = binned_auc(df, score, label, bins).first()
    spark = df.sparkSession
    out_schema = "roc_auc_estimate double, positives bigint, negatives bigint"
    if est["max_error"] is None or est["max_error"] <= tolerance:
        return spark.createDataFrame([(est["roc_auc_estimate"], est["positives"], est["negatives"])], out_schema)
    return exact_auc(df, score, label).select(
        F.col("roc_auc").alias("roc_auc_estimate"), "positives", "negatives")


def threshold_sweep(df: DataFrame, score: str = "propensity_score", actual: str = "actual",
                    steps: int = 20) -> DataFrame:
    """Precision, recall and volume at cut-offs k / steps for k = 1 .. steps - 1.

    Each row falls in the band of the highest cut-off it exceeds, so only
    ``steps`` counts are shuffled; summing them from the top gives every
    cut-off. Band 0 holds rows that exceed none.
    """
    over = [F.coalesce((F.col(score) > k / steps).cast("int"), F.lit(0)) for k in range(1, steps)]
    bands = df.select(reduce(add, over, F.lit(0)).alias("k"), F.col(actual).alias("y")).groupBy("k").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("y") == 1).alias("pos"))
    all_k = df.sparkSession.range(0, steps).select(F.col("id").cast("int").alias("k"))
    from_top = Window.orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding, 0)  # ``steps`` rows
    table = all_k.join(bands, "k", "left").select(
        "k", F.sum("n").over(from_top).alias("pp"), F.sum("pos").over(from_top).alias("tp_"),
        F.sum("pos").over(Window.partitionBy()).alias("actual_positive"))
    pp = F.coalesce(F.col("pp"), F.lit(0)).cast("long")
    tp = F.coalesce(F.col("tp_"), F.lit(0)).cast("long")
    return table.where(F.col("k") >= 1).select(
        (F.col("k") / F.lit(float(steps))).alias("threshold"),
        pp.alias("predicted_positive"),
        tp.alias("tp"),
        ratio_or_zero(tp, pp).alias("precision"),
        ratio_or_zero(tp, F.col("actual_positive")).alias("recall"),
    )


def calibration(df: DataFrame, score: str = "propensity_score", actual: str = "actual",
                bins: int = 10) -> DataFrame:
    """Mean score against observed rate in fixed score bins; a score of 1.0 joins the top bin."""
    b = F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).cast("int")
    return (
        df.groupBy(b.alias("bin"))
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.avg(score).alias("mean_score"),
            F.avg(F.col(actual).cast("double")).alias("observed_rate"),
        )
        .withColumn("gap", F.col("mean_score") - F.col("observed_rate"))
    )


def segment_metrics(pairs: DataFrame, segment: Column) -> DataFrame:
    """Per segment: pairs, positives, positive_rate, accuracy and exact roc_auc."""
    actual = F.col("actual")
    found = exact_auc(pairs.withColumn("segment", segment), "propensity_score", "actual", ["segment"], {
        "pairs": F.lit(1), "positive": F.coalesce(actual == 1, F.lit(False)).cast("int"),
        "right": F.coalesce(F.col("propensity_label") == actual, F.lit(False)).cast("int")})
    return found.select(
        "segment",
        "pairs",
        F.col("positive").alias("positives"),
        ratio(F.col("positive"), F.col("pairs")).alias("positive_rate"),
        ratio(F.col("right"), F.col("pairs")).alias("accuracy"),
        "roc_auc",
    )


_PAIRS_SQL = """
  SELECT p.customer_id, p.propensity_score, p.propensity_label, s.purchased_next_30d AS actual,
         s.market_segment, s.home_store
  FROM scoring_snapshot s JOIN propensity_predictions p ON p.customer_id = s.customer_id
  WHERE s.purchased_next_30d IS NOT NULL
"""

# Exact AUC by brute force over all (positive, negative) pairs of distinct scores.
ROC_AUC_SQL = f"""
WITH pairs AS ({_PAIRS_SQL}),
per_score AS (
  SELECT propensity_score AS s, count(*) FILTER (WHERE actual = 1) AS pos,
         count(*) FILTER (WHERE actual = 0) AS neg
  FROM pairs GROUP BY 1
), agg AS (
  SELECT (SELECT sum(pos) FROM per_score) AS positives, (SELECT sum(neg) FROM per_score) AS negatives,
         (SELECT sum(a.pos * b.neg * CASE WHEN a.s > b.s THEN 1.0 WHEN a.s = b.s THEN 0.5 ELSE 0 END)
          FROM per_score a, per_score b) AS num
)
SELECT CASE WHEN positives > 0 AND negatives > 0 THEN num / (positives * negatives) END AS roc_auc,
       CAST(positives AS BIGINT) AS positives, CAST(negatives AS BIGINT) AS negatives
FROM agg
"""

CLASSIFICATION_METRICS_SQL = f"""
WITH pairs AS ({_PAIRS_SQL}),
c AS (
  SELECT count(*) FILTER (WHERE propensity_label = 1 AND actual = 1) AS tp,
         count(*) FILTER (WHERE propensity_label = 1 AND actual = 0) AS fp,
         count(*) FILTER (WHERE propensity_label = 0 AND actual = 1) AS fn,
         count(*) FILTER (WHERE propensity_label = 0 AND actual = 0) AS tn
  FROM pairs
)
SELECT tp, fp, fn, tn,
       coalesce((tp + tn) / NULLIF(tp + fp + fn + tn, 0), 0) AS accuracy,
       coalesce(2 * tp / NULLIF(2 * tp + fp + fn, 0), 0) AS f1,
       coalesce(tp / NULLIF(tp + fp, 0), 0) AS precision,
       coalesce(tp / NULLIF(tp + fn, 0), 0) AS recall
FROM c
"""

METRICS_BY_SEGMENT_SQL = f"""
WITH pairs AS (SELECT *, coalesce(upper(trim(market_segment)), 'UNKNOWN') AS segment FROM ({_PAIRS_SQL})),
per_score AS (
  SELECT segment, propensity_score AS s, count(*) FILTER (WHERE actual = 1) AS pos,
         count(*) FILTER (WHERE actual = 0) AS neg
  FROM pairs GROUP BY 1, 2
), auc AS (
  SELECT a.segment, sum(a.pos * b.neg * CASE WHEN a.s > b.s THEN 1.0 WHEN a.s = b.s THEN 0.5 ELSE 0 END) AS num
  FROM per_score a JOIN per_score b ON a.segment = b.segment GROUP BY 1
), base AS (
  SELECT segment, count(*) AS pairs, count(*) FILTER (WHERE actual = 1) AS positives,
         count(*) FILTER (WHERE actual = 0) AS negatives,
         count(*) FILTER (WHERE propensity_label = actual) AS right_
  FROM pairs GROUP BY 1
)
SELECT b.segment, b.pairs, b.positives, b.positives / b.pairs AS positive_rate, b.right_ / b.pairs AS accuracy,
       CASE WHEN b.positives > 0 AND b.negatives > 0 THEN a.num / (b.positives * b.negatives) END AS roc_auc
FROM base b LEFT JOIN auc a ON a.segment = b.segment
"""

THRESHOLD_SWEEP_SQL = f"""
WITH pairs AS ({_PAIRS_SQL}),
ks AS (SELECT range AS k FROM range(1, 20))
SELECT k / 20 AS threshold,
       count(p.customer_id) FILTER (WHERE p.propensity_score > k / 20) AS predicted_positive,
       count(p.customer_id) FILTER (WHERE p.propensity_score > k / 20 AND p.actual = 1) AS tp,
       coalesce(count(p.customer_id) FILTER (WHERE p.propensity_score > k / 20 AND p.actual = 1)
         / NULLIF(count(p.customer_id) FILTER (WHERE p.propensity_score > k / 20), 0), 0) AS precision,
       coalesce(count(p.customer_id) FILTER (WHERE p.propensity_score > k / 20 AND p.actual = 1)
         / NULLIF(count(p.customer_id) FILTER (WHERE p.actual = 1), 0), 0) AS recall
FROM ks LEFT JOIN pairs p ON true
GROUP BY k
"""

CALIBRATION_SQL = f"""
WITH pairs AS ({_PAIRS_SQL})
SELECT CAST(least(floor(10 * propensity_score), 9) AS INTEGER) AS bin, count(*) AS pairs,
       avg(propensity_score) AS mean_score, avg(actual) AS observed_rate,
       avg(propensity_score) - avg(actual) AS gap
FROM pairs GROUP BY 1
"""

# Exact AUC against the report's proxy label per scoring run, by pair counting.
PROXY_LABEL_AUC_SQL = """
WITH pairs AS (
  SELECT p.model_name, p.model_version, p.scored_at, p.propensity_score AS s,
         CASE WHEN s.synthetic_true_propensity > 50 THEN 1 ELSE 0 END AS y
  FROM scoring_snapshot s JOIN propensity_predictions p ON p.customer_id = s.customer_id
), per_score AS (
  SELECT model_name, model_version, scored_at, s, count(*) FILTER (WHERE y = 1) AS pos,
         count(*) FILTER (WHERE y = 0) AS neg
  FROM pairs GROUP BY 1, 2, 3, 4
), num AS (
  SELECT a.model_name, a.model_version, a.scored_at,
         sum(a.pos * b.neg * CASE WHEN a.s > b.s THEN 1.0 WHEN a.s = b.s THEN 0.5 ELSE 0 END) AS num
  FROM per_score a JOIN per_score b USING (model_name, model_version, scored_at) GROUP BY 1, 2, 3
), tot AS (
  SELECT model_name, model_version, scored_at, sum(pos) AS positives, sum(neg) AS negatives
  FROM per_score GROUP BY 1, 2, 3
)
SELECT t.model_name, t.model_version, t.scored_at,
       CASE WHEN positives > 0 AND negatives > 0 THEN num / (positives * negatives) END AS roc_auc,
       CAST(positives AS BIGINT) AS positives, CAST(negatives AS BIGINT) AS negatives
FROM tot t JOIN num n USING (model_name, model_version, scored_at)
"""

# Single-column AUC of each numeric raw column against the training target,
# by the rank-sum (Mann-Whitney) identity with mid-ranks for ties.
FEATURE_TARGET_AUC_SQL = """
WITH wide AS (
  SELECT purchased_next_30d AS y,
         CAST(account_balance_usd AS DOUBLE) AS account_balance_usd, CAST(order_count AS DOUBLE) AS order_count,
         CAST(total_spend AS DOUBLE) AS total_spend, CAST(avg_order_value AS DOUBLE) AS avg_order_value,
         CAST(spend_growth_ratio AS DOUBLE) AS spend_growth_ratio, CAST(email_open_rate AS DOUBLE) AS email_open_rate,
         CAST(web_visits_30d AS DOUBLE) AS web_visits_30d, CAST(support_tickets_90d AS DOUBLE) AS support_tickets_90d,
         CAST(days_since_last_purchase AS DOUBLE) AS days_since_last_purchase,
         CAST(synthetic_true_propensity AS DOUBLE) AS synthetic_true_propensity,
         CAST(next_30d_spend AS DOUBLE) AS next_30d_spend
  FROM training_snapshot
), long AS (
  UNPIVOT wide ON COLUMNS(* EXCLUDE (y)) INTO NAME column_name VALUE v
), kept AS (
  SELECT * FROM long WHERE v IS NOT NULL AND CAST(v AS VARCHAR) NOT IN ('nan', '-nan') AND y IN (0, 1)
), ranked AS (
  SELECT column_name, y, rank() OVER (PARTITION BY column_name ORDER BY v) AS r,
         count(*) OVER (PARTITION BY column_name, v) AS ties
  FROM kept
), agg AS (
  SELECT column_name, count(*) AS rows, count(*) FILTER (WHERE y = 1) AS p, count(*) FILTER (WHERE y = 0) AS n,
         sum(CASE WHEN y = 1 THEN r + (ties - 1) / 2.0 END) AS rank_sum
  FROM ranked GROUP BY 1
)
SELECT column_name, rows,
       CASE WHEN p > 0 AND n > 0 THEN (rank_sum - p * (p + 1) / 2.0) / (p * n) END AS roc_auc
FROM agg
"""
