"""Cleaning rules, name standardisation and the feature tables."""

from __future__ import annotations

import glob
import math
from datetime import date, datetime, timezone
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from propspark.functions.naming import standard_name, standard_names, standardize_columns
from propspark.operators import cleaning, profiling
from propspark.plans import modeling as pmod
from propspark.plans import quality as pq_plans
from propspark.sources.schemas import SNAPSHOT_SCHEMA


def test_standard_name_examples():
    assert standard_name("Account Balance (USD)") == "account_balance_usd"
    assert standard_name("a=b;c") == "a_b_c"
    assert standard_name("Rate-%") == "rate-%"
    assert standard_name("a.b") == "a.b"
    assert standard_name("Días\tSince") == "días_since"


@given(st.text(min_size=1, max_size=30))
def test_standard_name_is_idempotent(name):
    once = standard_name(name)
    assert standard_name(once) == once


def test_collisions_and_empty_names_fail():
    with pytest.raises(ValueError, match="'A B'.*'a_b'|'a_b'.*'A B'"):
        standard_names(["A B", "a_b"])
    with pytest.raises(ValueError, match="empty"):
        standard_names(["ok", "(  )"])


def test_standardize_columns_handles_dotted_names(spark):
    df = spark.createDataFrame([(1, 2)], "`Rate.x` int, `Days Since` int")
    assert standardize_columns(df).columns == ["rate.x", "days_since"]


def test_drop_leakage_tolerates_missing_columns(spark):
    df = spark.createDataFrame([("C1", 1.0)], "customer_id string, next_30d_spend double")
    assert cleaning.drop_leakage(df).columns == ["customer_id"]
    df2 = spark.createDataFrame([("C1",)], "customer_id string")
    assert cleaning.drop_leakage(df2).columns == ["customer_id"]


def _odd_snapshot(spark):
    # Made-up rows for the test: nulls in every kind of column, a NaN, an infinity.
    rows = [
        ("C1", None, None, "", None, None, None, float("nan"), None, None, None, float("nan"),
         float("inf"), None, None, None, None, None, None, None,
         datetime(2025, 6, 30, tzinfo=timezone.utc), 60.0, 1.0, None),
        (None, "Ann", " Retail", "East", "S-0001", "Gold", "Web", -5.0, Decimal("10.00"), 3, 10.0, 3.3,
         1.5, 0.2, 7, 1, 12, True, 5, date(2025, 6, 1),
         datetime(2025, 6, 30, tzinfo=timezone.utc), 40.0, 0.0, 1),
    ]
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def test_clean_features_rules_on_odd_rows(spark):
    out = cleaning.clean_features(_odd_snapshot(spark))
    assert "customer_name" not in out.columns and "next_30d_spend" not in out.columns
    by_id = {r["customer_id"]: r for r in out.collect()}
    r = by_id["C1"]
    assert r["market_segment"] == "UNKNOWN" and r["region"] == ""
    assert r["order_count"] == 0 and isinstance(r["order_count"], int)
    assert r["account_balance_usd"] == 0.0 and r["avg_order_value"] == 0.0
    assert math.isinf(r["spend_growth_ratio"])
    assert r["credit_limit"] is None and r["has_mobile_app"] is None and r["tenure_months"] is None
    assert r["purchased_next_30d"] is None
    assert by_id[None]["market_segment"] == " Retail"
    assert dict(out.dtypes)["spend_growth_ratio"] == "float"
    assert dict(out.dtypes)["web_visits_30d"] == "bigint"


def test_column_roles_of_training_schema(spark, sf001):
    df = pq_plans.feature_columns_by_type(spark, sf001)
    roles = {r["column_name"]: (r["role"], r["data_type"], r["feature_name"]) for r in df.collect()}
    assert roles["customer_id"][0] == "id"
    assert roles["purchased_next_30d"][0] == "target"
    assert roles["next_30d_spend"][0] == "leakage"
    assert roles["credit_limit"] == ("ignored", "decimal(12,2)", "credit_limit")
    assert roles["tenure_months"][0] == "ignored"
    assert roles["web_visits_30d"][:2] == ("numeric", "bigint")
    assert roles["home_store"][0] == "categorical"
    assert sorted(r["position"] for r in df.collect()) == list(range(1, 25))


def test_standardize_names_query(spark, sf001):
    rows = pq_plans.standardize_names(spark, sf001).orderBy("position").collect()
    assert [r["original_name"] for r in rows] == list(SNAPSHOT_SCHEMA.fieldNames())
    assert all(r["standard_name"] == r["original_name"] for r in rows)


def test_column_null_profile_matches_brute_force(spark, sf0001):
    got = {(r["snapshot"], r["column_name"]): r for r in pq_plans.column_null_profile(spark, sf0001).collect()}
    for label, name in (("training", "training_snapshot"), ("scoring", "scoring_snapshot")):
        table = pq.read_table(f"{sf0001}/{name}.parquet").to_pylist()
        for col in SNAPSHOT_SCHEMA.fieldNames():
            vals = [row[col] for row in table]
            r = got[(label, col)]
            assert r["rows"] == len(vals)
            assert r["null_count"] == sum(v is None for v in vals)
            assert r["nan_count"] == sum(isinstance(v, float) and math.isnan(v) for v in vals)
            assert r["empty_count"] == sum(v == "" for v in vals if isinstance(v, str))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feature_tables_match_sql_and_are_clustered(spark, folder, same_rows):
    from tests.conftest import data_root, duck_for

    d = f"{data_root()}/{folder}"
    duck = duck_for(d)
    train = pmod.training_features(spark, d)
    same_rows(train, duck.sql(cleaning.TRAINING_FEATURES_SQL))
    same_rows(pmod.scoring_features(spark, d), duck.sql(cleaning.SCORING_FEATURES_SQL))
    files = sorted(f for f in glob.glob(train.inputFiles()[0].replace("file:", "").rsplit("/", 1)[0] + "/*.parquet"))
    ranges = []
    for f in files:
        ids = pq.read_table(f, columns=["customer_id"]).column(0).to_pylist()
        if ids:
            assert ids == sorted(ids, key=lambda s: s.encode())
            ranges.append((ids[0], ids[-1]))
    ranges.sort()
    for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
        assert hi1 <= lo2  # the rows of one id may go on in the next file


def test_complete_rows_flags(spark):
    out = {r["customer_id"]: r["complete"] for r in profiling.complete_rows(_odd_snapshot(spark)).collect()}
    assert out == {"C1": False, None: True}


def test_required_target(spark):
    df = spark.createDataFrame([("a", 1), ("b", None)], "customer_id string, purchased_next_30d int")
    with pytest.raises(ValueError):
        profiling.require_binary_target(df)
    profiling.require_binary_target(df.where("purchased_next_30d is not null"))


def test_rebuilding_a_feature_table_replaces_its_content(spark, sf0001):
    first = pmod.training_features(spark, sf0001)
    second = pmod.training_features(spark, sf0001)
    assert spark.table("training_features").inputFiles() == second.inputFiles() != first.inputFiles()
