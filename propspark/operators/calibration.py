"""Scores corrected to observed purchase rates by isotonic regression.

The labels are counted per distinct score first. Neighbouring scores whose rates
fall as the score rises are pooled into blocks, within range partitions and then
across them; pooling in any order gives the same blocks, and whole counts are
compared exactly, so the partitioning never shows. Rates of 0/1 labels form few
blocks: n labels have at most about n**(2/3) different rising rates, in practice
near n**(1/3), which is what the second step handles per model.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MODEL = ["model_name", "model_version"]
BLOCK_SCHEMA = "model_name string, model_version long, low double, high double, n long, buyers long"
# Slices of [0, 1] in which predictions meet the curve.
SLICES = 1024


def label_counts(snapshot: DataFrame, predictions: DataFrame) -> DataFrame:
    """Pairs and buyers per model and score, over all pairs of a labelled snapshot row and a prediction.

    Rows are counted per customer before the join, so repeated rows form no pairs.
    """
    labels = snapshot.where("purchased_next_30d IS NOT NULL").groupBy("customer_id").agg(
        F.count("*").alias("n"), F.sum("purchased_next_30d").alias("buyers"))
    scores = predictions.groupBy("customer_id", *MODEL, "propensity_score").agg(F.count("*").alias("times"))
    return scores.join(labels, "customer_id").groupBy(*MODEL, F.col("propensity_score").alias("low")).agg(
        F.sum(F.col("times") * F.col("n")).alias("n"), F.sum(F.col("times") * F.col("buyers")).alias("buyers"))


def _pooled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge neighbours of one model until the rates rise; rows come in the order of model and score."""
    blocks: list[list] = []
    for batch in batches:
        for name, version, low, high, n, buyers in batch.itertuples(index=False, name=None):
            while blocks and blocks[-1][:2] == [name, version] and blocks[-1][5] * n >= buyers * blocks[-1][4]:
                _, _, low, _, more, bought = blocks.pop()
                n, buyers = n + more, buyers + bought
            blocks.append([name, version, low, high, n, buyers])
    yield pd.DataFrame(blocks, columns=[*MODEL, "low", "high", "n", "buyers"])


def rising_rates(counts: DataFrame) -> DataFrame:
    """The least-squares curve that never falls, as blocks of scores with one rate each.

    ``counts`` has ``n`` pairs and ``buyers`` per model and score ``low``.
    """
    rows = counts.select(*MODEL, "low", F.col("low").alias("high"), "n", "buyers")
    order = [*MODEL, "low"]
    local = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(_pooled, BLOCK_SCHEMA)
    return local.repartition(*MODEL).sortWithinPartitions(*order).mapInPandas(_pooled, BLOCK_SCHEMA)


def _slice(score: Column) -> Column:
    return F.least(F.greatest(F.floor(score * SLICES), F.lit(0)), F.lit(SLICES - 1))


def calibrated(predictions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every prediction with ``calibrated_score``, null for models without a curve.

    Scores between two blocks lie on the straight line between them; scores
    beyond the curve get its end's rate.
    """
    following = Window.partitionBy(*MODEL).orderBy("low")
    rates = blocks.withColumn("rate", F.col("buyers") / F.col("n"))
    curve = rates.select(
        *(F.col(c).alias(f"of_{c}") for c in MODEL), "high", "rate",
        F.when(F.lag("low").over(following).isNotNull(), F.col("low")).alias("from"),
        F.lead("low").over(following).alias("upto"), F.lead("rate").over(following).alias("next_rate"))
    first, last = _slice(F.coalesce("from", F.lit(0.0))), _slice(F.coalesce("upto", F.lit(1.0)))
    pieces = curve.withColumn("slice", F.explode(F.sequence(first, last)))
    score = F.col("propensity_score")
    meets = ((F.col("of_model_name") == F.col("model_name")) & (F.col("of_model_version") == F.col("model_version"))
             & (F.col("slice") == _slice(score))
             & (F.col("from").isNull() | (score >= F.col("from"))) & (F.col("upto").isNull() | (score < F.col("upto"))))
    between = F.col("rate") + (F.col("next_rate") - F.col("rate")) * (score - F.col("high")) / (F.col("upto") - F.col("high"))
    value = F.when((score <= F.col("high")) | F.col("upto").isNull(), F.col("rate")).otherwise(between)
    return predictions.join(pieces, meets, "left").select(
        "customer_id", *MODEL, "propensity_score", value.alias("calibrated_score"))
