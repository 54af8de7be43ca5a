"""Shard sizes, places and evenness of the shuffle."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from propspark.llm import sharding
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Write a table as several files, since the shuffle reads stored tables."""

    def store(rows, files=5):
        path = str(tmp_path_factory.mktemp("stored") / "rows")
        rows.repartition(files).write.parquet(path)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
        return spark.read.parquet(path)

    yield store
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_sizes_are_exact_and_places_have_no_gaps(spark, documents, odd_texts, stored):
    rows = stored(documents(odd_texts * 9).withColumn("shard", F.lit("x")).withColumn("slot", F.lit(None).cast("int")))
    found = sharding.shuffled_into_shards(rows, shards=8).collect()
    places = defaultdict(list)
    for r in found:
        places[r.shard].append(r.slot)
    n = len(odd_texts) * 9
    assert sorted(map(len, places.values())) == sorted(n // 8 + (i < n % 8) for i in range(8))
    assert all(sorted(slots) == list(range(len(slots))) for slots in places.values())
    assert Counter((r.row.doc_id, r.row.text, r.row.shard) for r in found) == Counter(
        (r.doc_id, r.text, r.shard) for r in rows.collect())


def test_fewer_rows_than_shards_and_none(spark, stored):
    assert sorted(r.shard for r in sharding.shuffled_into_shards(stored(spark.range(3), 1), shards=8).collect()) == [0, 1, 2]
    assert sharding.shuffled_into_shards(stored(spark.range(0), 1)).count() == 0


def test_every_matrix_has_the_given_margins():
    before, sizes = np.array([0, 40, 40, 41, 90, 100]), (34, 33, 33)
    for seed in range(50):
        matrix = np.array([sharding.rows_per_shard(seed, before, sizes, p) for p in range(5)])
        assert (matrix.sum(1) == np.diff(before)).all() and (matrix.sum(0) == sizes).all()


def test_counts_follow_the_hypergeometric_distribution(monkeypatch):
    before, sizes = np.array([0, 30, 60, 100]), (50, 50)
    drawn = [sharding.rows_per_shard(seed, before, sizes, 2)[0] for seed in range(4000)]
    # 40 of 100 rows, half of them for the shard: mean 20, variance 40 * 1/2 * 1/2 * 60/99.
    assert abs(np.mean(drawn) - 20) < 0.2 and abs(np.var(drawn) - 6.06) < 0.5
    monkeypatch.setattr(sharding, "MOST_FOR_NUMPY", 0)  # the way for very large tables
    rng = np.random.default_rng(1)
    large = [sharding.draw_hypergeometric(rng, 50, 50, 40) for _ in range(4000)]
    assert abs(np.mean(large) - 20) < 0.2 and abs(np.var(large) - 6.06) < 0.5
    assert [sharding.draw_hypergeometric(rng, 5, 0, 3), sharding.draw_hypergeometric(rng, 0, 5, 3)] == [3, 0]


def test_neighbours_part_and_reruns_agree(spark, stored):
    rows = stored(spark.range(4000))
    first = {r.row.id: (r.shard, r.slot) for r in sharding.shuffled_into_shards(rows, shards=4).collect()}
    assert first == {r.row.id: (r.shard, r.slot) for r in sharding.shuffled_into_shards(rows, shards=4).collect()}
    places = np.array([first[i][0] * 1000 + first[i][1] for i in range(4000)])
    assert abs(np.corrcoef(np.arange(4000), places)[0, 1]) < 0.06
    other = {r.row.id: r.shard for r in sharding.shuffled_into_shards(rows, shards=4, seed=8).collect()}
    assert 800 < sum(other[i] == first[i][0] for i in other) < 1200
