"""Connected components of a large graph in a few rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """Map each node of ``edges`` (long columns a, b) to the smallest node it is connected to.

    Alternates two steps until nothing changes: every node passes its smallest
    neighbour to its larger neighbours, then to its smaller ones. Neighbour
    lists are never gathered: only minima are, which combine before the
    shuffle. Each round is stored in ``folder``, so lost executors cost one
    round at most. Returns columns node and root; isolated nodes do not occur.
    """
    spark = edges.sparkSession

    def stored(found: DataFrame, name: str) -> DataFrame:
        found.where("a <> b").distinct().write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    now = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "edges-0")
    state, rounds = None, 0
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            low.withColumnRenamed("low", "b"))
        rounds += 1
        now = stored(small, f"edges-{rounds}")
        new = tuple(now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if new == state or new[0] == 0:
            roots = now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
        state = new
