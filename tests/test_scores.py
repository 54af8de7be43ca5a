"""Explained, calibrated and compared scores against direct computations."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from propspark.operators import calibration, comparison, explanations
from propspark.operators.cleaning import clean_features
from propspark.operators.modeling import TreeParams, fit_model
from propspark.plans import evaluation
from propspark.sources.tables import read_table


def expected_value(node, of, row, known):
    """Value of a tree when only some features are known."""
    if node["leftChild"] < 0:
        return node["prediction"]
    left, right = of[node["leftChild"]], of[node["rightChild"]]
    feature = node["split"]["featureIndex"]
    if feature in known:
        taken = left if row[feature] <= node["split"]["leftCategoriesOrThreshold"][0] else right
        return expected_value(taken, of, row, known)
    return sum(expected_value(c, of, row, known) * c["rawCount"] for c in (left, right)) / node["rawCount"]


@pytest.fixture(scope="module")
def small_model(spark):
    draw = random.Random(4)
    rows = [(str(i), *(draw.choice([0.0, 1.0, 2.5, math.inf, -3.0]) for _ in range(4)), draw.choice("xyz")) for i in range(300)]
    schema = "customer_id string, a double, b double, c double, d double, kind string"
    table = spark.createDataFrame(rows, schema).withColumn(
        "purchased_next_30d", F.expr("int(a + b > 2 OR (c > 1 AND kind = 'x'))"))
    return fit_model(table, TreeParams(max_depth=4, learning_rate=0.3, n_estimators=5)), table


def test_shares_equal_brute_force_over_all_feature_subsets(small_model, tmp_path):
    model, table = small_model
    found = explanations.explained_scores(model, table, f"{tmp_path}/trees").limit(12).collect()
    trees = defaultdict(dict)
    for tree, node in table.sparkSession.read.parquet(f"{tmp_path}/trees/data").collect():
        trees[tree][node["id"]] = node
    inputs = {r.customer_id: r.model_features for r in model.transform(table).select("customer_id", "model_features").collect()}
    names = explanations.input_names(model)
    for r in found:
        row = inputs[r.customer_id]
        value = {
            known: 2 * sum(w * expected_value(of[0], of, row, known)
                           for w, (_, of) in zip(model.stages[-1].treeWeights, sorted(trees.items())))
            for size in range(6) for known in map(frozenset, combinations(range(5), size))}
        assert r.base_value == pytest.approx(value[frozenset()], abs=1e-9)
        for f, name in enumerate(names):
            share = sum(math.factorial(len(s)) * math.factorial(4 - len(s)) / 120 * (value[s | {f}] - value[s])
                        for s in value if f not in s)
            assert r.contributions[name] == pytest.approx(share, abs=1e-9)


def test_shares_add_up_to_the_score(spark, sf0001, tmp_path):
    features = clean_features(read_table(spark, sf0001, "training_snapshot"))
    model = fit_model(features, TreeParams(max_depth=5, learning_rate=0.2, n_estimators=8))
    rows = explanations.explained_scores(model, features, f"{tmp_path}/trees").collect()
    assert len(rows) == features.count()
    for r in rows:
        total = r.base_value + sum(r.contributions.values())
        assert total == pytest.approx(math.log(r.propensity_score / (1 - r.propensity_score)), abs=1e-6)
    assert len(rows[0].contributions) == 14


def test_a_row_is_looked_up_per_part_of_a_tree_not_per_leaf():
    nodes = []  # a whole tree of 5 levels, each level asking another feature

    def grow(level: int, rows: int) -> int:
        at = {"id": len(nodes), "prediction": float(len(nodes) ** 2), "rawCount": rows, "leftChild": -1, "rightChild": -1, "split": None}
        nodes.append((0, at))
        if level < 5:
            at["split"] = {"featureIndex": level, "leftCategoriesOrThreshold": [0.5]}
            at["leftChild"], at["rightChild"] = grow(level + 1, rows // 4), grow(level + 1, rows - rows // 4)
        return at["id"]

    grow(0, 4**6)
    base, parts = explanations.tree_parts(nodes, [1.0], 6)
    assert len(parts) == 4  # for 32 leaves
    rows = (np.arange(32)[:, None] >> np.arange(6) & 1).astype(float)
    values = explanations.shapley_values(parts, rows)
    for row, found in zip(rows, values):
        at = nodes[0][1]
        while at["leftChild"] >= 0:
            at = nodes[at["rightChild"] if row[at["split"]["featureIndex"]] > 0.5 else at["leftChild"]][1]
        assert base + found.sum() == pytest.approx(2 * at["prediction"]) and found[5] == 0


def isotonic(pairs):
    """Score -> fitted rate, by pooling (score, label) pairs one after another."""
    by_score = defaultdict(list)
    for score, label in pairs:
        by_score[score].append(label)
    blocks = []
    for score in sorted(by_score):
        blocks.append(([score], by_score[score]))
        while len(blocks) > 1 and np.mean(blocks[-2][1]) >= np.mean(blocks[-1][1]):
            (s, labels), (t, more) = blocks[-2:]
            blocks[-2:] = [(s + t, labels + more)]
    return {s: np.mean(labels) for scores, labels in blocks for s in scores}


@pytest.mark.parametrize("partitions", [1, 7])
def test_calibration_equals_direct_regression(spark, partitions):
    draw = random.Random(6)
    people = [(str(i % 150), draw.choice([0, 1, None])) for i in range(200)]
    scores = [(str(draw.randrange(170)), round(draw.random(), 2), "m", draw.choice([1, 2]), "t") for _ in range(700)]
    scores += [("0", 0.5, "unseen", 1, "t"), ("0", 0.0001, "m", 1, "t"), ("0", 0.9999, "m", 1, "t")]
    people = [p for p in people if p[0] != "0"]
    snapshot = spark.createDataFrame(people, "customer_id string, purchased_next_30d int")
    predictions = spark.createDataFrame(
        scores, "customer_id string, propensity_score double, model_name string, model_version long, scored_at string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        blocks = calibration.rising_rates(calibration.label_counts(snapshot, predictions))
        found = calibration.calibrated(predictions, blocks).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(found) == len(scores)
    for version in (1, 2):
        pairs = [(s, y) for c, s, m, v, _ in scores for i, y in people if m == "m" and v == version and c == i and y is not None]
        curve = isotonic(pairs)
        xs = sorted(curve)
        mine = [r for r in found if r.model_name == "m" and r.model_version == version]
        for r in mine:
            assert r.calibrated_score == pytest.approx(np.interp(r.propensity_score, xs, [curve[x] for x in xs]), abs=1e-12)
        assert sum(curve[s] for s, _ in pairs) == pytest.approx(sum(y for _, y in pairs))
    assert [r.calibrated_score for r in found if r.model_name == "unseen"] == [None]


def test_expected_buyers_add_up(spark, sf001):
    found = evaluation.calibrated_scores(spark, sf001)
    predictions = read_table(spark, sf001, "propensity_predictions")
    assert found.count() == predictions.count()
    labels = read_table(spark, sf001, "scoring_snapshot").where("purchased_next_30d IS NOT NULL").select("customer_id", "purchased_next_30d")
    total = found.join(labels, "customer_id").agg(F.sum("calibrated_score"), F.sum("purchased_next_30d")).first()
    assert total[0] == pytest.approx(total[1], rel=1e-9)


def test_version_comparison_equals_direct_computation(spark):
    draw = random.Random(8)
    label = {str(i): draw.choice([0, 0, 1, None]) for i in range(80)}
    people = [(i, y, "2026-01-01") for i, y in label.items()] + [("3", 1, "2025-01-01")] * 2
    history = [(i, round(draw.random(), 1), "m", v, t) for i in label for v in (1, 2) for t in ("2025", "2026") if draw.random() < 0.8]
    history += history[:20] + [("5", 0.5, "lonely", 1, "2025")]
    label["5"], people[5] = 1, ("5", 1, "2026-01-01")
    snapshot = spark.createDataFrame(people, "customer_id string, purchased_next_30d int, record_updated_at string")
    scored = spark.createDataFrame(
        history, "customer_id string, propensity_score double, model_name string, model_version long, scored_at string")
    found = {tuple(r[:4]): r for r in comparison.compared_versions(comparison.scored_by_both(snapshot, scored)).collect()}
    latest = {(i, m, v): s for i, s, m, v, _ in sorted(history, key=lambda h: h[4])}
    both = [i for i in label if label[i] is not None and ("m", 1) and (i, "m", 1) in latest and (i, "m", 2) in latest]
    buyers, others = [i for i in both if label[i]], [i for i in both if not label[i]]
    wins = lambda v, i, j: (latest[i, "m", v] > latest[j, "m", v]) + (latest[i, "m", v] == latest[j, "m", v]) / 2
    table = np.array([[[wins(v, i, j) for j in others] for i in buyers] for v in (1, 2)])
    auc = table.mean((1, 2))
    apart = table[1] - table[0]
    error = math.sqrt(apart.mean(1).var(ddof=1) / len(buyers) + apart.mean(0).var(ddof=1) / len(others))
    r = found["m", 1, "m", 2]
    assert (r.customers, r.buyers) == (len(both), len(buyers))
    assert list(r[6:]) == pytest.approx([*auc, auc[1] - auc[0], error, auc[1] - auc[0] - 1.96 * error, auc[1] - auc[0] + 1.96 * error])
    lonely = [r for k, r in found.items() if "lonely" in k]
    assert all(r.customers == 1 and r.auc_a is None and r.standard_error is None for r in lonely)


def test_version_comparison_agrees_with_single_aucs(spark, sf001):
    rows = evaluation.compare_model_versions(spark, sf001).collect()
    assert len(rows) == 3 and all((r.model_name_a, r.model_version_a) < (r.model_name_b, r.model_version_b) for r in rows)
    assert all(0 < r.standard_error < 0.1 and r.ci_low < r.auc_difference < r.ci_high for r in rows)
