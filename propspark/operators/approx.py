"""Approximate summaries for very large tables.

Each is a single pass with a mergeable sketch (quantile summaries, HyperLogLog++)
that Spark combines map-side, so a skewed group costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propspark.functions.exprs import or_unknown, segment_key

# Quantile-sketch accuracy: the rank error is at most rows / ACCURACY.
ACCURACY = 10_000
# Size of the distinct-count sketch: 2^14 buckets once it is dense, about
# 0.8% relative standard error. Small groups stay in the sketch's sparse
# (coupon list) mode, which is exact up to rare 26-bit hash collisions.
DISTINCT_LG_K = 14


def approx_deciles(df: DataFrame, column: str = "propensity_score", n: int = 10) -> DataFrame:
    """Cut points k = 1 .. n-1 of ``column`` (values present in it), non-decreasing in k."""
    probs = [k / n for k in range(1, n)]
    cuts = df.agg(F.percentile_approx(column, probs, ACCURACY).alias("cuts"))
    return cuts.select(F.posexplode("cuts").alias("pos", "cut")).select(
        (F.col("pos") + 1).cast("int").alias("k"), "cut"
    )


def approx_distinct_per_store(snapshot: DataFrame) -> DataFrame:
    """Estimated distinct customers per home store with a mergeable HLL sketch."""
    sketch = F.hll_sketch_agg("customer_id", DISTINCT_LG_K)
    return snapshot.groupBy(or_unknown("home_store").alias("store")).agg(
        F.hll_sketch_estimate(sketch).alias("customers_estimate")
    )


def spend_quantiles_per_segment(training: DataFrame) -> DataFrame:
    q = F.percentile_approx("total_spend", [0.5, 0.9], ACCURACY)
    return (
        training.groupBy(segment_key("market_segment").alias("segment"))
        .agg(F.count("total_spend").alias("n"), q.alias("q"))
        .where(F.col("n") > 0)
        .select("segment", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )
