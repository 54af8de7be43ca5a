"""Customer snapshots from orders, and snapshots cleaned to one row per customer."""

from __future__ import annotations

from datetime import date, datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from propspark.operators import customers
from propspark.plans import customers as jobs
from propspark.sources.schemas import SNAPSHOT_SCHEMA
from propspark.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_snapshot_from_orders_equals_sql(spark, folder, request, same_rows):
    folder = request.getfixturevalue(folder)
    duck = duckdb.connect()
    for name in ("customer", "orders"):
        duck.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    same_rows(jobs.build_customer_snapshot(spark, folder), duck.sql(customers.CUSTOMER_SNAPSHOT_SQL))


def test_later_orders_never_change_what_was_known(spark, sf0001):
    people, orders = (read_table(spark, sf0001, name) for name in ("customer", "orders"))
    cutoff = date(2001, 7, 1)
    known = ["customer_id", "order_count", "total_spend", "avg_order_value", "last_purchase_date",
             "days_since_last_purchase"]
    later = orders.withColumn("o_orderdate", F.lit(cutoff)).withColumn("o_totalprice", F.lit(1e9))
    before = orders.where(F.col("o_orderdate") < F.lit(cutoff))
    both = [customers.customer_snapshot(people, o, cutoff) for o in (before, before.unionByName(later))]
    seen = [sorted(df.select(known).collect(), key=str) for df in both]
    assert seen[0] == seen[1]
    assert both[0].agg(F.sum("purchased_next_30d")).first()[0] == 0 < both[1].agg(F.sum("purchased_next_30d")).first()[0]


def test_edges_of_the_outcome_window(spark):
    people = spark.createDataFrame([(1, "a", 0.5), (2, None, None)], "c_custkey long, c_mktsegment string, c_acctbal double")
    days = ["2001-06-30", "2001-07-01", "2001-07-30", "2001-07-31", None]
    orders = spark.createDataFrame([(1, d and datetime.fromisoformat(d), p) for d, p in zip(days, [1.0, 2.0, 4.0, 8.0, 16.0])]
                                   + [(1, datetime(2001, 6, 1), float("nan")), (None, datetime(2001, 6, 1), 32.0)],
                                   "o_custkey long, o_orderdate timestamp_ntz, o_totalprice double")
    one, two = customers.customer_snapshot(people, orders, date(2001, 7, 1)).orderBy("customer_id").collect()
    assert one[3:] == (2, 1.0, 1.0, date(2001, 6, 30), 1, 6.0, 1)
    assert two == ("2", None, None, 0, None, None, None, None, 0.0, 0)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_cleaned_snapshots_equal_sql_and_stay_clean(spark, folder, request, same_rows):
    from tests.conftest import duck_for

    folder = request.getfixturevalue(folder)
    cleaned = jobs.clean_customer_snapshots(spark, folder)
    same_rows(cleaned, duck_for(folder).sql(customers.CURRENT_ROWS_SQL))
    again = customers.current_rows(cleaned.where("snapshot = 'scoring'").drop("snapshot"))
    assert again.exceptAll(cleaned.where("snapshot = 'scoring'").select(again.columns)).count() == 0
    # Every row is either rejected or a candidate for its customer's current row.
    rejected = spark.table("rejected_customer_rows")
    late = (F.col("days_since_last_purchase") < 0) | (F.col("last_purchase_date") > date(2025, 7, 1))
    raw = read_table(spark, folder, "training_snapshot").where(late)
    kept = rejected.where("snapshot = 'training'").drop("snapshot")
    assert raw.count() == kept.count() and raw.exceptAll(kept.select(raw.columns)).count() == 0
    assert spark.table("current_customers").count() == cleaned.count()


def test_ties_and_blanks_in_ids(spark):
    rows = [("a ", 1, 5), (" a", 1, 6), ("A", 1, 7), ("a", 0, 8)]
    table = spark.createDataFrame(
        [tuple({"customer_id": i, "record_updated_at": datetime(2025, 1, 1 + day), "order_count": n}.get(f.name)
               for f in SNAPSHOT_SCHEMA) for i, day, n in rows], SNAPSHOT_SCHEMA)
    assert sorted((r.customer_id, r.order_count) for r in customers.current_rows(table).collect()) == [("A", 7), ("a", 6)]


def observed(spark, rows):
    return spark.createDataFrame(
        [tuple({"customer_id": i, "record_updated_at": datetime(2025, 1, day), "region": r, "total_spend": s}.get(f.name)
               for f in SNAPSHOT_SCHEMA) for i, day, r, s in rows], SNAPSHOT_SCHEMA)


def test_history_keeps_every_state(spark):
    nan = float("nan")
    first = observed(spark, [("a", 1, "x", nan), ("a", 5, "x", nan), ("a", 5, "x", nan), ("b", 2, None, None), ("b", 3, None, None)])
    late = observed(spark, [("a", 3, "y", nan), ("b", 3, "z", 1.0)])
    found = lambda *d: sorted([(r.customer_id, r.region, r.valid_from.day, r.valid_to and r.valid_to.day)
                               for r in customers.states(customers.observations(list(d))).collect()], key=str)
    assert found(first) == [("a", "x", 1, None), ("b", None, 2, None)]
    both = [("a", "x", 1, 3), ("a", "x", 5, None), ("a", "y", 3, 5), ("b", None, 2, 3), ("b", "z", 3, None)]
    assert found(first, late) == sorted(both, key=str)
    kept = customers.observations([first])
    assert found(kept, late) == found(first, late, late) == sorted(both, key=str)


def test_history_of_whole_snapshots(spark, sf0001):
    history = jobs.customer_history(spark, sf0001)
    again = jobs.customer_history(spark, sf0001, spark.table("customer_observations"))
    assert history.exceptAll(again).count() == 0 == again.exceptAll(history).count()
    assert history.groupBy("customer_id", "valid_from").count().where("count > 1").count() == 0
    ids = lambda name: read_table(spark, sf0001, name).select("customer_id")
    everyone = ids("training_snapshot").union(ids("scoring_snapshot")).distinct().count()
    assert history.where("valid_to IS NULL").count() == everyone == history.select("customer_id").distinct().count()


def test_campaign_audience(spark, sf0001):
    audience = jobs.campaign_audience(spark, sf0001, "Spring sale").collect()
    current = jobs.latest_per_customer(read_table(spark, sf0001, "propensity_predictions")).collect()
    best = sorted(current, key=lambda r: (-r.propensity_score, r.customer_id))
    assert {r.customer_id for r in audience} == {r.customer_id for r in best[: -(-len(best) // 10)]}
    group = lambda rows: {r.customer_id: r.campaign_group for r in rows}
    larger = group(jobs.campaign_audience(spark, sf0001, "Spring sale", size=len(best)).collect())
    assert len(larger) == len(best) and group(audience).items() <= larger.items()
    assert spark.table(customers.campaign_table("Spring sale")).count() == len(best)
    assert customers.campaign_table("a b") != customers.campaign_table("a_b") == "campaign_audience_a_b"
    many = spark.range(20_000).selectExpr("cast(id AS string) AS customer_id", "rand(1) AS propensity_score")
    shares = [group(customers.audience(many, name, 20_000, 0.1).collect()) for name in ("one", "two")]
    controls = [{i for i, g in s.items() if g == "control"} for s in shares]
    assert all(abs(len(c) / 20_000 - 0.1) < 0.015 for c in controls)
    assert len(controls[0] & controls[1]) < 400  # independent draws share a hundredth
