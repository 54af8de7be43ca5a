"""Whether one model version ranks buyers better than another, or only by chance.

Two AUCs over the same customers are compared by DeLong's method. Every buyer has
the share of non-buyers that a version scored lower, every non-buyer the share of
buyers scored higher. The differences of these shares between the versions give
the variance of the AUC difference. The shares come from running totals over
distinct scores, so no buyer meets a non-buyer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propspark.operators.ranking import running_totals

PAIR = ["model_name_a", "model_version_a", "model_name_b", "model_version_b"]
CONFIDENCE = 1.96


def scored_by_both(snapshot: DataFrame, history: DataFrame) -> DataFrame:
    """Each labelled customer's latest scores, for every two versions that scored them, and ``buyer``.

    The label is that of the customer's latest snapshot row. Repeated rows change nothing.
    """
    labels = snapshot.groupBy("customer_id").agg(
        F.max_by("purchased_next_30d", "record_updated_at").alias("buyer")).where("buyer IS NOT NULL")
    latest = history.groupBy("customer_id", "model_name", "model_version").agg(
        F.max_by("propensity_score", "scored_at").alias("score"))
    versions = latest.groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct("model_name", "model_version", "score"))).alias("versions"))
    pairs = versions.select("customer_id", "versions", F.posexplode("versions").alias("place", "a")).select(
        "customer_id", "a", F.explode(F.expr("slice(versions, place + 2, size(versions))")).alias("b"))
    return pairs.join(labels, "customer_id").select(
        F.col("a.model_name").alias("model_name_a"), F.col("a.model_version").alias("model_version_a"),
        F.col("b.model_name").alias("model_name_b"), F.col("b.model_version").alias("model_version_b"),
        F.col("a.score").alias("score_a"), F.col("b.score").alias("score_b"), "buyer")


def compared_versions(pairs: DataFrame) -> DataFrame:
    """AUCs of both versions of each pair, their difference, its standard error and 95% interval.

    AUCs are null without both buyers and non-buyers, errors with fewer than two of either.
    """
    sizes = pairs.groupBy(*PAIR).agg(
        F.count("*").alias("customers"), F.count_if(F.col("buyer") == 1).alias("buyers"))
    sides = F.inline(F.array(*(F.struct(F.lit(s).alias("side"), F.col(f"score_{s}").alias("score")) for s in "ab")))
    counts = pairs.select(*PAIR, "buyer", sides).groupBy(*PAIR, "side", "score").agg(
        F.count_if(F.col("buyer") == 1).alias("bought"), F.count_if(F.col("buyer") != 1).alias("others"))
    totals = running_totals(counts, [F.col("score").asc()], ["bought", "others"], [*PAIR, "side"])
    shares = totals.join(sizes, PAIR).select(
        *PAIR, "side", "score",
        F.try_divide(F.col("before_others") + F.col("others") / 2, F.col("customers") - F.col("buyers")).alias("lower"),
        F.try_divide(F.col("buyers") - F.col("before_bought") - F.col("bought") / 2, F.col("buyers")).alias("higher"))
    rows = pairs
    for s in "ab":
        share = shares.where(F.col("side") == s).select(
            *PAIR, F.col("score").alias(f"score_{s}"), F.col("lower").alias(f"lower_{s}"), F.col("higher").alias(f"higher_{s}"))
        rows = rows.join(share, [*PAIR, f"score_{s}"])
    bought = F.col("buyer") == 1
    measured = rows.groupBy(*PAIR).agg(
        F.count("*").alias("customers"), F.count_if(bought).alias("buyers"),
        F.avg(F.when(bought, F.col("lower_a"))).alias("auc_a"), F.avg(F.when(bought, F.col("lower_b"))).alias("auc_b"),
        F.var_samp(F.when(bought, F.col("lower_b") - F.col("lower_a"))).alias("var_d"),
        F.var_samp(F.when(~bought, F.col("higher_b") - F.col("higher_a"))).alias("var_e"))
    others = F.col("customers") - F.col("buyers")
    error = F.when((F.col("buyers") >= 2) & (others >= 2), F.sqrt(F.col("var_d") / F.col("buyers") + F.col("var_e") / others))
    difference = F.col("auc_b") - F.col("auc_a")
    return measured.select(
        *PAIR, "customers", "buyers", "auc_a", "auc_b", difference.alias("auc_difference"), error.alias("standard_error"),
        (difference - CONFIDENCE * error).alias("ci_low"), (difference + CONFIDENCE * error).alias("ci_high"))
