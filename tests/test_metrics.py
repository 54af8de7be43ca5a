"""Exact and approximate metrics against brute force and their allowed errors."""

from __future__ import annotations

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from propspark.operators import evaluation as ev
from propspark.plans import evaluation as pe
from propspark.plans import monitoring as pm
from propspark.plans import quality as pq


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    num = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return num / (len(pos) * len(neg))


def test_auc_hand_case(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)], "s double, y int")
    assert ev.exact_auc(df, "s", "y").first()["roc_auc"] == pytest.approx(0.875)


def test_auc_one_class_is_null(spark):
    df = spark.createDataFrame([(0.1, 1), (0.4, 1)], "s double, y int")
    r = ev.exact_auc(df, "s", "y").first()
    assert r["roc_auc"] is None and r["positives"] == 2 and r["negatives"] == 0


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 6), st.integers(0, 1), st.sampled_from(["a", "b"])), min_size=1, max_size=40))
def test_grouped_auc_equals_pair_counting(spark, rows):
    df = spark.createDataFrame([(s / 4.0, y, g) for s, y, g in rows], "s double, y int, g string")
    got = {r["g"]: r["roc_auc"] for r in ev.exact_auc(df, "s", "y", ["g"]).collect()}
    for g in {g for _, _, g in rows}:
        want = _brute_auc([(s / 4.0, y) for s, y, gg in rows if gg == g])
        assert (got[g] is None and want is None) or got[g] == pytest.approx(want)


def test_rates_example(spark):
    counts = spark.createDataFrame([(2, 1, 3, 4)], "tp bigint, fp bigint, fn bigint, tn bigint")
    r = ev.with_rates(counts).first()
    assert r["accuracy"] == pytest.approx(0.6) and r["f1"] == pytest.approx(0.5)
    assert r["precision"] == pytest.approx(2 / 3) and r["recall"] == pytest.approx(0.4)
    none = ev.with_rates(spark.createDataFrame([(0, 0, 3, 4)], "tp bigint, fp bigint, fn bigint, tn bigint")).first()
    assert none["precision"] == 0.0 and none["f1"] == 0.0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_binned_auc_within_allowed_error(spark, scale):
    from tests.conftest import data_root

    folder = f"{data_root()}/{scale}"
    exact = pe.roc_auc(spark, folder).first()
    est = pe.binned_roc_auc(spark, folder).first()
    assert abs(est["roc_auc_estimate"] - exact["roc_auc"]) <= 0.01
    assert (est["positives"], est["negatives"]) == (exact["positives"], exact["negatives"])


def test_feature_target_auc_matches_pair_counting(spark, sf0001):
    got = {r["column_name"]: r for r in pe.feature_target_auc(spark, sf0001).collect()}
    con = duckdb.connect()
    path = f"{sf0001}/training_snapshot.parquet"
    for col in ["order_count", "total_spend", "spend_growth_ratio", "next_30d_spend"]:
        rows = con.sql(
            f"SELECT CAST({col} AS DOUBLE), purchased_next_30d FROM '{path}' "
            f"WHERE {col} IS NOT NULL AND CAST({col} AS VARCHAR) NOT IN ('nan', '-nan') "
            f"AND purchased_next_30d IN (0, 1)").fetchall()
        assert got[col]["rows"] == len(rows)
        assert got[col]["roc_auc"] == pytest.approx(_brute_auc(rows))
    assert got["next_30d_spend"]["roc_auc"] > 0.9
    assert "purchased_next_30d" not in got


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approx_score_deciles_rank_error(spark, scale):
    from tests.conftest import data_root

    folder = f"{data_root()}/{scale}"
    cuts = {r["k"]: r["cut"] for r in pm.approx_score_deciles(spark, folder).collect()}
    scores = sorted(r[0] for r in duckdb.sql(
        f"SELECT propensity_score FROM '{folder}/propensity_predictions.parquet'").fetchall())
    n = len(scores)
    assert sorted(cuts) == list(range(1, 10))
    assert [cuts[k] for k in range(1, 10)] == sorted(cuts.values())
    for k, c in cuts.items():
        first = scores.index(c) + 1
        last = n - scores[::-1].index(c)
        target = k * n / 10
        assert min(abs(r - target) for r in (first, last, min(max(target, first), last))) <= 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approx_distinct_within_five_percent(spark, scale):
    from tests.conftest import data_root

    folder = f"{data_root()}/{scale}"
    got = {r["store"]: r["customers_estimate"] for r in pm.approx_distinct_customers(spark, folder).collect()}
    exact = dict(duckdb.sql(
        f"SELECT coalesce(home_store, 'UNKNOWN'), count(DISTINCT customer_id) FROM '{folder}/scoring_snapshot.parquet' "
        "GROUP BY 1"
    ).fetchall())
    assert set(got) == set(exact)
    for store, n in exact.items():
        assert abs(got[store] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approx_feature_quantiles_rank_error(spark, scale):
    from tests.conftest import data_root

    folder = f"{data_root()}/{scale}"
    got = {r["segment"]: r for r in pq.approx_feature_quantiles(spark, folder).collect()}
    rows = duckdb.sql(
        f"SELECT coalesce(upper(trim(market_segment)), 'UNKNOWN'), total_spend FROM '{folder}/training_snapshot.parquet' "
        "WHERE total_spend IS NOT NULL").fetchall()
    by_seg: dict[str, list[float]] = {}
    for seg, v in rows:
        by_seg.setdefault(seg, []).append(v)
    assert set(got) == set(by_seg)
    for seg, vals in by_seg.items():
        vals.sort()
        n = len(vals)
        assert got[seg]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[seg][col]
            first, last = vals.index(v) + 1, n - vals[::-1].index(v)
            target = q * n
            assert min(abs(first - target), abs(last - target), 0 if first <= target <= last else n) <= 0.01 * n


def test_numeric_drift_is_non_negative(spark, sf001):
    rows = pq.numeric_feature_drift(spark, sf001).collect()
    assert len(rows) == 9
    assert all(r["psi"] >= -1e-12 for r in rows)


def test_bounded_auc_falls_back_when_bins_crowd(spark):
    # all scores in one 1/1000 bin but perfectly separated: the histogram alone says 0.5
    rows = [(0.5001 + i * 1e-7, 1) for i in range(20)] + [(0.5000 + i * 1e-7, 0) for i in range(20)]
    df = spark.createDataFrame(rows, "propensity_score double, actual int")
    assert ev.binned_auc(df).first()["roc_auc_estimate"] == pytest.approx(0.5)
    assert ev.bounded_auc(df).first()["roc_auc_estimate"] == pytest.approx(1.0)


def test_numeric_drift_matches_brute_force(spark, sf0001):
    import math

    import numpy as np
    import pyarrow.parquet as pqa

    from propspark.operators.drift import NUMERIC_FEATURES, ZERO_SHARE

    got = {r["column_name"]: r["psi"] for r in pq.numeric_feature_drift(spark, sf0001).collect()}

    def cleaned(name, col):
        v = np.array(pqa.read_table(f"{sf0001}/{name}.parquet", columns=[col]).column(0).to_pylist(), dtype=object)
        v = np.array([0.0 if x is None or (isinstance(x, float) and math.isnan(x)) else float(x) for x in v])
        return v

    for col in NUMERIC_FEATURES:
        t, s = cleaned("training_snapshot", col), cleaned("scoring_snapshot", col)
        srt = np.sort(t)
        cuts = sorted({srt[max(int(math.ceil(p * len(t))) - 1, 0)] for p in [k / 10 for k in range(1, 10)]})
        tb = np.searchsorted(cuts, t, side="left")
        sb = np.searchsorted(cuts, s, side="left")
        psi = 0.0
        for b in set(tb) | set(sb):
            ts = (tb == b).mean() or ZERO_SHARE
            ss = (sb == b).mean() or ZERO_SHARE
            psi += (ss - ts) * math.log(ss / ts)
        assert got[col] == pytest.approx(psi, rel=1e-9, abs=1e-12), col


def test_empty_inputs_give_null_auc_and_zero_counts(spark):
    empty = spark.createDataFrame([], "s double, y int")
    r = ev.exact_auc(empty, "s", "y").first()
    assert r["roc_auc"] is None and r["positives"] == 0 and r["negatives"] == 0
    assert ev.exact_auc(empty, "s", "y", ["y"]).count() == 0
    b = ev.bounded_auc(empty.withColumnRenamed("s", "propensity_score").withColumnRenamed("y", "actual")).first()
    assert b["roc_auc_estimate"] is None and b["positives"] == 0


def test_score_stability_between_runs(spark):
    import math

    from propspark.operators.drift import score_stability

    # made-up runs: the second run moves half of the scores to a new bin
    rows = [("m", 1, "2026-01-01T00:00:00+00:00", 0.12, 0)] * 4 + [("m", 1, "2026-01-01T00:00:00+00:00", 0.61, 1)] * 4
    rows += [("m", 2, "2026-02-01T00:00:00+00:00", 0.12, 0)] * 2 + [("m", 2, "2026-02-01T00:00:00+00:00", 0.61, 1)] * 2
    rows += [("m", 2, "2026-02-01T00:00:00+00:00", 0.99, 1)] * 4
    df = spark.createDataFrame(rows, "model_name string, model_version bigint, scored_at string, "
                                     "propensity_score double, propensity_label bigint")
    out = score_stability(df).collect()
    assert len(out) == 1 and out[0]["from_version"] == 1 and out[0]["to_version"] == 2
    want = (0.25 - 0.5) * math.log(0.25 / 0.5) * 2 + (0.5 - 0.0001) * math.log(0.5 / 0.0001)
    assert out[0]["psi"] == pytest.approx(want)


def test_score_stability_query_columns(spark, sf0001):
    from propspark.plans import monitoring as pmon

    df = pmon.score_stability(spark, sf0001)
    assert df.columns == ["model_name", "from_version", "from_scored_at", "to_version", "to_scored_at", "psi"]
    per_name = spark.read.parquet(f"{sf0001}/propensity_predictions.parquet").select(
        "model_name", "model_version", "scored_at").distinct().groupBy("model_name").count().collect()
    assert df.count() == sum(r["count"] - 1 for r in per_name)
