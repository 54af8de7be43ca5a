"""Population stability index (PSI) between the training and scoring populations.

psi = sum over bins of (s - t) * ln(s / t), with t and s a bin's share of
training and scoring rows and a zero share replaced by 0.0001. Categorical
features use their values as bins; numeric features use bins cut at the
training deciles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propspark.functions.exprs import UNKNOWN, col

ZERO_SHARE = 0.0001
CATEGORICAL_FEATURES = ("market_segment", "region", "home_store", "loyalty_tier", "preferred_channel")
NUMERIC_FEATURES = (
    "account_balance_usd", "order_count", "total_spend", "avg_order_value", "spend_growth_ratio",
    "email_open_rate", "web_visits_30d", "support_tickets_90d", "days_since_last_purchase",
)


def _long_form(training: DataFrame, scoring: DataFrame, values: dict[str, "F.Column"]) -> DataFrame:
    """(column_name, value, is_train) rows for every row and column of both sides."""
    def stacked(df: DataFrame, is_train: bool) -> DataFrame:
        entries = F.array(*[F.struct(F.lit(name).alias("column_name"), v.alias("value"))
                            for name, v in values.items()])
        return df.select(F.inline(entries)).withColumn("is_train", F.lit(is_train))
    return stacked(training, True).unionByName(stacked(scoring, False))


def _psi_from_counts(counts: DataFrame) -> DataFrame:
    """counts(column_name, value, tn, sn) -> per column psi and value counts."""
    totals = counts.groupBy("column_name").agg(F.sum("tn").alias("t_rows"), F.sum("sn").alias("s_rows"))
    t = F.when(F.col("tn") == 0, F.lit(ZERO_SHARE)).otherwise(F.col("tn") / F.col("t_rows"))
    s = F.when(F.col("sn") == 0, F.lit(ZERO_SHARE)).otherwise(F.col("sn") / F.col("s_rows"))
    # One row of totals per compared column.
    terms = counts.join(F.broadcast(totals), "column_name").withColumn("term", (s - t) * F.log(s / t))
    return terms.groupBy("column_name").agg(
        F.sum("term").alias("psi"),
        F.count_if(F.col("tn") > 0).alias("train_values"),
        F.count_if(F.col("sn") > 0).alias("score_values"),
        F.count_if((F.col("sn") > 0) & (F.col("tn") == 0)).alias("new_values"),
    )


def categorical_drift(training: DataFrame, scoring: DataFrame,
                      columns: Sequence[str] = CATEGORICAL_FEATURES) -> DataFrame:
    values = {c: F.coalesce(col(c), F.lit(UNKNOWN)) for c in columns}
    counts = _long_form(training, scoring, values).groupBy("column_name", "value").agg(
        F.count_if(F.col("is_train")).alias("tn"), F.count_if(~F.col("is_train")).alias("sn")
    )
    return _psi_from_counts(counts)


def numeric_drift(training: DataFrame, scoring: DataFrame,
                  columns: Sequence[str] = NUMERIC_FEATURES, n_bins: int = 10,
                  accuracy: int = 10_000) -> DataFrame:
    """PSI of numeric features on bins cut at the training deciles.

    ``training`` and ``scoring`` are feature tables (already imputed). The
    decile cut points are a quantile sketch of the training side: at most
    ``n_bins - 1`` numbers per column reach the driver. A value equal to a
    cut point falls in the lower bin.
    """
    probs = [k / n_bins for k in range(1, n_bins)]
    sketch = training.agg(
        *[F.percentile_approx(col(c).cast("double"), probs, accuracy).alias(f"q{i}") for i, c in enumerate(columns)]
    ).first()
    values = {}
    for i, c in enumerate(columns):
        cuts = sorted(set(float(x) for x in (sketch[f"q{i}"] or [])))
        v = col(c).cast("double")
        b = F.lit(0)
        for cut in cuts:
            b = b + F.when(v > F.lit(cut), F.lit(1)).otherwise(F.lit(0))
        values[c] = b.cast("string")
    counts = _long_form(training, scoring, values).groupBy("column_name", "value").agg(
        F.count_if(F.col("is_train")).alias("tn"), F.count_if(~F.col("is_train")).alias("sn")
    )
    psi = _psi_from_counts(counts)
    return psi.select(
        "column_name",
        "psi",
        F.col("train_values").cast("int").alias("train_bins"),
        F.col("score_values").cast("int").alias("score_bins"),
    )


def score_stability(predictions: DataFrame, bins: int = 20) -> DataFrame:
    """PSI of the score histogram between consecutive scoring runs of each model name.

    Runs are (model_name, model_version, scored_at) ordered by run time; each
    run is compared with the previous run of the same name on ``bins`` fixed
    score bins (1.0 joins the top bin). Only per-bin counts are shuffled.
    """
    b = F.least(F.floor(F.col("propensity_score") * bins), F.lit(bins - 1)).cast("int")
    run_time = F.try_to_timestamp(F.col("scored_at"))
    counts = predictions.groupBy("model_name", "model_version", "scored_at", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"))
    runs = counts.select("model_name", "model_version", "scored_at").distinct()
    order = Window.partitionBy("model_name").orderBy(run_time, "model_version", "scored_at")
    pairs = runs.select(
        "model_name",
        F.lag("model_version").over(order).alias("from_version"),
        F.lag("scored_at").over(order).alias("from_scored_at"),
        F.col("model_version").alias("to_version"),
        F.col("scored_at").alias("to_scored_at"),
    ).where(F.col("from_scored_at").isNotNull())
    run_total = Window.partitionBy("model_name", "model_version", "scored_at")
    shares = counts.withColumn("share", F.col("n") / F.sum("n").over(run_total))
    old = shares.select("model_name", F.col("model_version").alias("from_version"),
                        F.col("scored_at").alias("from_scored_at"), "bin", F.col("share").alias("t"))
    new = shares.select("model_name", F.col("model_version").alias("to_version"),
                        F.col("scored_at").alias("to_scored_at"), "bin", F.col("share").alias("s"))
    keys = ["model_name", "from_version", "from_scored_at", "to_version", "to_scored_at"]
    left = pairs.join(old, ["model_name", "from_version", "from_scored_at"])
    right = pairs.join(new, ["model_name", "to_version", "to_scored_at"])
    both = left.join(right, keys + ["bin"], "full")
    t = F.coalesce(F.col("t"), F.lit(ZERO_SHARE))
    s_ = F.coalesce(F.col("s"), F.lit(ZERO_SHARE))
    return both.groupBy(*keys).agg(F.sum((s_ - t) * F.log(s_ / t)).alias("psi"))


CATEGORICAL_DRIFT_SQL = """
WITH long AS (
  SELECT c.column_name, c.value, c.is_train FROM (
    SELECT true AS is_train, * FROM training_snapshot UNION ALL BY NAME SELECT false AS is_train, * FROM scoring_snapshot
  ) t, LATERAL (VALUES
    ('market_segment', coalesce(t.market_segment, 'UNKNOWN'), t.is_train),
    ('region', coalesce(t.region, 'UNKNOWN'), t.is_train),
    ('home_store', coalesce(t.home_store, 'UNKNOWN'), t.is_train),
    ('loyalty_tier', coalesce(t.loyalty_tier, 'UNKNOWN'), t.is_train),
    ('preferred_channel', coalesce(t.preferred_channel, 'UNKNOWN'), t.is_train)
  ) AS c(column_name, value, is_train)
), counts AS (
  SELECT column_name, value, count(*) FILTER (WHERE is_train) AS tn, count(*) FILTER (WHERE NOT is_train) AS sn
  FROM long GROUP BY 1, 2
), shares AS (
  SELECT *, CASE WHEN tn = 0 THEN 0.0001 ELSE tn / sum(tn) OVER (PARTITION BY column_name) END AS t,
            CASE WHEN sn = 0 THEN 0.0001 ELSE sn / sum(sn) OVER (PARTITION BY column_name) END AS s
  FROM counts
)
SELECT column_name, sum((s - t) * ln(s / t)) AS psi, count(*) FILTER (WHERE tn > 0) AS train_values,
       count(*) FILTER (WHERE sn > 0) AS score_values, count(*) FILTER (WHERE sn > 0 AND tn = 0) AS new_values
FROM shares GROUP BY 1
"""
