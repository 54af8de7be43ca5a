"""Uniform shuffle of a table into shards of exact sizes.

How many rows each input partition sends to each shard is one row of a matrix
whose row and column sums are fixed. Drawn from the multivariate hypergeometric
distribution, it equals what a shuffle of the whole table would give. Every task
draws its own row: it walks from the whole table down to its partition, halving
the partitions at each step, with random numbers that all tasks share. It then
deals the shards to its rows in random order. After the exchange, each task
orders its part of a shard at random, and the parts' sizes give the places.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Row ids hold the partition above this many bits and the place in the partition below.
PLACE_BITS = 33
# numpy draws exactly from populations below this size.
MOST_FOR_NUMPY = 1_000_000_000


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """Number of good items among ``drawn`` ones of a population of any size."""
    if good + bad < MOST_FOR_NUMPY:
        return int(rng.hypergeometric(good, bad, drawn))
    total = good + bad
    share = drawn / total
    spread = (good * share * (1 - share) * (bad / total)) ** 0.5
    # Beyond twelve standard deviations the probability is below any double's precision.
    reach = int(12 * spread) + 50
    middle = int(good * share)
    low, high = max(0, drawn - bad, middle - reach), min(good, drawn, middle + reach)
    k = np.arange(low, high, dtype=np.float64)
    # Logarithms of the probability of k + 1 over that of k.
    steps = np.log(good - k) + np.log(drawn - k) - np.log(k + 1) - np.log(bad - drawn + k + 1)
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    weights = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(weights, rng.random() * weights[-1], side="right"))


@lru_cache(maxsize=256)
def _shares(seed: int, first: int, last: int, rows: int, sizes: tuple[int, ...]) -> tuple[int, ...]:
    """How many of the first ``rows`` rows of partitions first to last go to each shard."""
    rng = np.random.default_rng([seed, first, last])
    left, found = sum(sizes), []
    for size in sizes:
        left -= size
        found.append(draw_hypergeometric(rng, size, left, rows) if rows else 0)
        rows -= found[-1]
    return tuple(found)


def rows_per_shard(seed: int, before: np.ndarray, sizes: tuple[int, ...], partition: int) -> tuple[int, ...]:
    """One row of the matrix: rows that ``partition`` sends to each shard.

    ``before`` has the number of rows in all earlier partitions and, last, in
    all; ``sizes`` are the rows of each shard.
    """
    first, last = 0, len(before) - 1
    while last - first > 1:
        middle = (first + last) // 2
        head = _shares(seed, first, last, int(before[middle] - before[first]), sizes)
        if partition < middle:
            last, sizes = middle, head
        else:
            first, sizes = middle, tuple(s - h for s, h in zip(sizes, head))
    return sizes


def _dealer(seed: int, before: np.ndarray, sizes: tuple[int, ...]):
    """Function of row ids that gives each row its shard."""

    def deal(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shards, seen = np.zeros(0, np.int32), 0
        for batch in ids:
            if len(batch) and not seen:
                partition = batch[0].as_py() >> PLACE_BITS
                shards = np.repeat(np.arange(len(sizes), dtype=np.int32), rows_per_shard(seed, before, sizes, partition))
                np.random.default_rng([seed, partition]).shuffle(shards)
            seen += len(batch)
            if seen <= len(shards):
                yield pa.array(shards[seen - len(batch) : seen])
            else:
                break
        if seen != len(shards):
            raise RuntimeError("partitions changed while the table was read; store the table first")

    return deal


def shuffled_into_shards(rows: DataFrame, shards: int = 8, seed: int = 7) -> DataFrame:
    """Every row as ``row``, with its ``shard`` (from 0) and its ``slot`` there (from 0, without gaps).

    Shards differ by one row at most, and every order of the rows is equally
    likely. ``rows`` must come from stored files, so that a repeated task sees
    the same rows in the same order. Rows are never compared: nulls and repeated
    rows are dealt like any other. Each task of the result holds one stretch of
    one shard in slot order; an empty table gives no rows.
    """
    counted = rows.groupBy(F.spark_partition_id().alias("partition")).count().collect()  # one row per task
    per_partition = np.zeros(max((r["partition"] for r in counted), default=0) + 1, np.int64)
    for r in counted:
        per_partition[r["partition"]] = r["count"]
    before = np.concatenate([[0], np.cumsum(per_partition)])
    total = int(before[-1])
    sizes = tuple(total // shards + (s < total % shards) for s in range(shards))
    stretches = -(-len(per_partition) // shards)  # of each shard, so that tasks stay as large as those before
    deal = F.arrow_udf(_dealer(seed, before, sizes), "int").asNondeterministic()

    def placed(columns: list[Column]) -> DataFrame:
        numbered = rows.select(*columns, F.monotonically_increasing_id().alias("id"))
        dealt = numbered.select("*", deal("id").alias("shard"), F.xxhash64(F.lit(seed), "id").alias("order"))
        return dealt.withColumn("stretch", (F.col("shard") * stretches + F.pmod("order", F.lit(stretches))).cast("int"))

    # The places follow from the row ids alone, so no column is read to count them.
    counts = {r["stretch"]: r["count"] for r in placed([]).groupBy("stretch").count().collect()}  # one row per task
    starts, start = [], 0
    for stretch in range(shards * stretches):
        start = start if stretch % stretches else 0
        starts.append((stretch, start))
        start += counts.get(stretch, 0)
    begins = rows.sparkSession.createDataFrame(starts, "stretch int, begin long")
    moved = placed([F.struct("*").alias("row")]).repartitionById(shards * stretches, F.col("stretch"))
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    ordered = moved.sortWithinPartitions("order", "id").select("row", "shard", "stretch", place.alias("place"))
    return ordered.join(F.broadcast(begins), "stretch").select(
        "row", "shard", (F.col("begin") + F.col("place")).alias("slot"))
