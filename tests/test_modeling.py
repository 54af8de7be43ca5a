"""Encoder, split, training, registry and scoring."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from propspark.operators import boosting
from propspark.operators import encoding as enc
from propspark.operators import evaluation as ev
from propspark.operators import modeling as mdl
from propspark.operators.cleaning import clean_features
from propspark.plans import modeling as pmod
from propspark.sources.registry import ModelNotReady
from propspark.sources.storage import Workspace
from propspark.sources.tables import read_table

SMALL = mdl.TreeParams(max_depth=3, learning_rate=0.3, n_estimators=5)


def test_string_index_rule(spark):
    train = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "v string")
    model = enc.encoder_pipeline(["v"], []).fit(train)
    test = spark.createDataFrame([("c",), ("a",), ("b",), ("z",), (None,)], "v string")
    got = [r["v_indexed"] for r in model.transform(test).select("v_indexed").collect()]
    assert got == [0.0, 1.0, 2.0, 3.0, 3.0]


def test_wide_category_trains(spark):
    rows = [(f"k{i % 40}", float(i % 7), i % 2) for i in range(400)]
    df = spark.createDataFrame(rows, "cat string, x double, purchased_next_30d int")
    model = mdl.fit_model(df, SMALL)
    assert mdl.score(model, df).count() == 400


def test_the_learner_has_a_task_per_core_however_many_parts_its_rows_come_in(spark):
    df = spark.range(500).selectExpr("double(id) AS x", "int(id % 2) AS purchased_next_30d").repartition(50)
    _, encoded = mdl.encode_for_training(df)
    sizes = encoded.groupBy(F.spark_partition_id()).count().collect()
    encoded.unpersist()
    assert len(sizes) == spark.sparkContext.defaultParallelism and sum(r["count"] for r in sizes) == 500


def test_many_rows_give_the_model_that_few_rows_give(spark, monkeypatch):
    df = spark.range(3000).selectExpr(
        "double(id % 7) AS x", "double(pmod(hash(id), 1000)) AS y", "double(pmod(hash(id, 1), 50)) AS z",
        "int(pmod(hash(id), 1000) * (id % 7) + pmod(hash(id, 2), 900) > 1500) AS purchased_next_30d")
    settings = [(1, mdl.TreeParams(max_depth=2, learning_rate=0.3, n_estimators=11)),
                (2, mdl.TreeParams(max_depth=3, learning_rate=0.1, n_estimators=2))]
    few = mdl.fit_many(df, settings)
    monkeypatch.setattr(mdl, "PACKED_FROM_ROWS_PER_CORE", 0)
    many = mdl.fit_many(df.orderBy("z", "y"), settings)
    for k in few:
        of_few, of_many = few[k].stages[-1], many[k].stages[-1]
        assert of_many.treeWeights == of_few.treeWeights
        assert of_many.featureImportances.toArray() == pytest.approx(of_few.featureImportances.toArray())
        a, b = ([r[0] for r in mdl.score(m[k], df).select("propensity_score").collect()] for m in (few, many))
        assert b == pytest.approx(a, abs=1e-9)


def test_rows_reach_the_leaf_that_their_bins_lead_to_in_deep_trees_too():
    draw = np.random.default_rng(3)
    bins = draw.integers(0, 32, (5, 400)).astype(np.uint16)
    bins = np.vstack([bins, np.zeros((1, 400), np.uint16)])  # inputs are stored in pairs
    tree = boosting.Tree()
    for _ in range(8):
        splits = np.zeros((len(tree.growing), 7))
        splits[:, 0] = draw.random(len(splits)) < 0.9  # the others stay leaves
        splits[:, 1], splits[:, 2] = draw.integers(0, 5, len(splits)), draw.integers(0, 31, len(splits))
        tree.grow(splits)
        found = tree.look_up(np.arange(len(tree.left)), bins[::2] * 32 + bins[1::2])
        for row, reached in zip(bins.T, found):
            node = 0
            while tree.left[node] != node:
                node = tree.left[node] + int(row[tree.feature[node]] > tree.cut[node])
            assert reached == node


def test_models_fitted_at_a_time_share_passes_from_fewer_rows_each(spark, monkeypatch):
    df = spark.range(600).selectExpr("double(id % 50) AS x", "int(pmod(hash(id), 50) < id % 50) AS purchased_next_30d")
    monkeypatch.setattr(mdl, "PACKED_FROM_ROWS_PER_CORE", 600 / spark.sparkContext.defaultParallelism)
    real, fits = mdl.fit_boosted_trees, []
    monkeypatch.setattr(mdl, "fit_boosted_trees", lambda *a: fits.append(len(a[3])) or real(*a))
    mdl.fit_many(df, [(1, SMALL)])
    assert fits == []
    assert sorted(mdl.fit_many(df, [(1, SMALL), (2, SMALL)])) == [1, 2] and fits == [2]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_category_index_and_encoding_match_sql(spark, folder, same_rows):
    from tests.conftest import data_root, duck_for

    d = f"{data_root()}/{folder}"
    duck = duck_for(d)
    same_rows(pmod.category_index_table(spark, d), duck.sql(enc.CATEGORY_INDEX_SQL))
    same_rows(pmod.encode_scoring_rows(spark, d), duck.sql(enc.ENCODE_SCORING_ROWS_SQL))
    same_rows(pmod.input_example(spark, d), duck.sql(enc.INPUT_EXAMPLE_SQL))


def test_split_is_stable_and_by_customer(spark, sf001):
    data_root = sf001.rsplit("/", 1)[0]
    big = pmod.train_validation_split(spark, f"{data_root}/sf0.1")
    share = big.agg(F.avg((F.col("split") == "train").cast("double"))).first()[0]
    assert abs(share - 0.8) <= 0.01
    per_customer = big.groupBy("customer_id").agg(F.count_distinct("split").alias("n"))
    assert per_customer.where("n > 1").count() == 0
    again = pmod.train_validation_split(spark, f"{data_root}/sf0.1").repartition(7)
    assert big.exceptAll(again).count() == 0


def test_candidates_are_seeded_and_in_range(spark):
    a = mdl.candidate_params(spark, 8, 42).collect()
    b = mdl.candidate_params(spark, 8, 42).collect()
    assert a == b and [r["trial_id"] for r in a] == list(range(1, 9))
    for r in a:
        assert r["max_depth"] in (4, 5, 6, 8) and r["n_estimators"] in (50, 100, 150, 200)
        assert 0.0001 <= r["learning_rate"] <= 0.1
    assert a != mdl.candidate_params(spark, 8, 7).collect()


def test_holdout_scores_invariants(spark, sf001):
    feats = clean_features(read_table(spark, sf001, "training_snapshot"))
    train, valid = enc.train_validation(feats)
    model = mdl.fit_model(train, mdl.TreeParams(max_depth=3, learning_rate=0.3, n_estimators=10))
    scored = mdl.score(model, valid, "customer_id", F.col("purchased_next_30d").alias("actual")).cache()
    assert scored.count() == valid.count()
    assert scored.where((F.col("propensity_score") < 0) | (F.col("propensity_score") > 1)).count() == 0
    assert scored.where(F.col("propensity_label") != (F.col("propensity_score") > 0.5).cast("int")).count() == 0
    assert ev.exact_auc(scored, "propensity_score", "actual").first()["roc_auc"] > 0.65
    again = mdl.score(model, valid.repartition(5), "customer_id")
    assert scored.select("customer_id", "propensity_score").exceptAll(
        again.select("customer_id", "propensity_score")).count() == 0


def test_fit_refuses_null_target(spark):
    df = spark.createDataFrame([("a", 1.0, 1), ("b", 2.0, None)], "customer_id string, x double, purchased_next_30d int")
    with pytest.raises(ValueError):
        mdl.fit_model(df, SMALL)


def test_publish_resolve_and_refuse(spark, sf0001, tmp_path):
    ws = Workspace(str(tmp_path / "ws"))
    registry = pmod.workspace_registry(spark, sf0001, ws)
    name = "analytics.models.buy_propensity_gbt"
    top = registry.read(spark).where(F.col("name") == name).agg(F.max("version")).first()[0]
    feats = clean_features(read_table(spark, sf0001, "training_snapshot"))
    model = mdl.fit_model(feats, SMALL)
    first = registry.publish(spark, name, "run-a", model).first()
    second = registry.publish(spark, name, "run-b", model).first()
    assert (first["version"], second["version"]) == (top + 1, top + 2)
    assert first["status"] == "READY" and first["model_uri"] == f"models:/{name}/{top + 1}"
    s1 = mdl.score(registry.load(spark, name, top + 1), feats, "customer_id").collect()
    assert sorted(s1) == sorted(mdl.score(model, feats, "customer_id").collect())
    with pytest.raises(ModelNotReady, match="PENDING_REGISTRATION"):
        registry.resolve(spark, name, 6)
    with pytest.raises(ModelNotReady, match="MISSING"):
        registry.resolve(spark, name, 99)


def test_not_ready_version_writes_no_predictions(spark, sf0001, tmp_path):
    registry = pmod.workspace_registry(spark, sf0001, Workspace(str(tmp_path / "ws")))
    spark.sql("CREATE SCHEMA refused")
    with pytest.raises(ModelNotReady):
        pmod.score_snapshot(spark, sf0001, registry, "analytics.models.buy_propensity_gbt", 6, "t", "refused")
    assert not spark.catalog.tableExists("refused.propensity_predictions")


def test_train_model_row(spark, sf0001):
    row = pmod.train_model(spark, sf0001, SMALL).first()
    n = read_table(spark, sf0001, "training_snapshot").count()
    assert row["n_train"] + row["n_validation"] == n
    assert row["model_version"] == 7
    for k in ("val_roc_auc", "val_accuracy", "val_f1", "val_precision", "val_recall"):
        assert 0.0 <= row[k] <= 1.0


def test_tune_model_flags_one_best(spark, sf0001, tmp_path):
    out = pmod.tune_model(spark, sf0001, n_trials=2, workspace=Workspace(str(tmp_path / "t"))).collect()
    assert sorted(r["trial_id"] for r in out) == [1, 2]
    assert sum(r["is_best"] for r in out) == 1
    best = [r for r in out if r["is_best"]][0]
    assert best["roc_auc"] == max(r["roc_auc"] for r in out)


def test_halving_fits_less_than_half_of_the_trees(spark, sf0001, tmp_path, monkeypatch):
    trees = []
    small = lambda spark, n, seed: spark.createDataFrame(
        [(i, 2, 0.3, 16 * (1 + i % 2)) for i in range(1, n + 1)], "trial_id int, max_depth int, learning_rate double, n_estimators int")
    monkeypatch.setattr(mdl, "candidate_params", small)
    real = mdl.fit_many
    monkeypatch.setattr(mdl, "fit_many", lambda t, s: trees.extend(p.n_estimators for _, p in s) or real(t, s))
    ws = Workspace(f"{tmp_path}/ws")
    out = pmod.tune_model(spark, sf0001, workspace=ws, halving=True).collect()
    assert len(out) == 8 and sum(r.is_best for r in out) == 1 and all(r.roc_auc is not None for r in out)
    assert sum(trees) <= sum(r.n_estimators for r in out) / 2
    best = next(r for r in out if r.is_best)
    assert trees[-1] == best.n_estimators
    assert {r.status for r in spark.read.parquet(ws.table("tuning_trials")).collect()} == {"FINISHED", "STOPPED"}


def test_assembler_skips_null_and_nan_but_keeps_infinity(spark):
    df = spark.createDataFrame(
        [("a", 1.0, 0), ("b", None, 1), ("c", float("nan"), 0), ("d", float("inf"), 1)],
        "customer_id string, x double, purchased_next_30d int",
    )
    encoder = enc.fit_encoder(df)
    rows = {r["customer_id"]: r["features"] for r in enc.encoded_rows(encoder, df, "customer_id").collect()}
    assert set(rows) == {"a", "d"} and rows["d"] == [float("inf")]


def test_label_threshold_is_strict(spark):
    from propspark.functions.exprs import proxy_label, score_label

    df = spark.createDataFrame([(0.5, 50.0), (0.5000001, 50.01), (None, None)], "s double, p double")
    got = df.select(score_label("s").alias("l"), proxy_label("p").alias("y")).collect()
    assert [(r["l"], r["y"]) for r in got] == [(0, 0), (1, 1), (0, 0)]


def test_split_sides_are_disjoint_and_complete(spark, sf0001):
    feats = clean_features(read_table(spark, sf0001, "training_snapshot"))
    train, valid = enc.train_validation(feats)
    assert train.count() + valid.count() == feats.count()
    assert train.select("customer_id").intersect(valid.select("customer_id")).count() == 0


def test_publish_writes_run_logs_and_example_before_ready(spark, sf0001, tmp_path):
    ws = Workspace(str(tmp_path / "ws"))
    registry = pmod.workspace_registry(spark, sf0001, ws)
    seen = {}

    def check(version):
        seen["ready_rows"] = registry.read(spark).where(F.col("version") == version).where(
            F.col("name") == "m").count()

    feats = clean_features(read_table(spark, sf0001, "training_snapshot"))
    model = mdl.fit_model(feats, SMALL)
    registry.publish(spark, "m", "run-x", model, before_ready=check)
    assert seen["ready_rows"] == 0
    assert registry.resolve(spark, "m", 1).first()["status"] == "READY"
    row = pmod.train_and_publish(spark, sf0001, ws, registry, "m", SMALL).first()
    assert row["model_version"] == 2
    metrics = spark.read.parquet(ws.table("run_metrics"))
    assert sorted(r["metric"] for r in metrics.collect()) == sorted(
        ["val_roc_auc", "val_accuracy", "val_f1", "val_precision", "val_recall"])
    assert spark.read.parquet(ws.table("run_params")).count() == 4
    assert spark.read.parquet(f"{registry.model_path('m', 2)}/input_example").count() == 3


def test_batch_inference_scores_every_feature_row(spark, sf0001):
    out = pmod.batch_inference(spark, sf0001, params=SMALL).cache()
    scoring = read_table(spark, sf0001, "scoring_snapshot")
    assert out.count() == scoring.count()
    assert out.select("scored_at").distinct().count() == 1
    assert out.select("model_version").distinct().first()[0] == 7
    assert out.where((F.col("propensity_score") < 0) | (F.col("propensity_score") > 1)).count() == 0
    assert sorted(r[0] for r in out.select("customer_id").collect()) == sorted(
        r[0] for r in scoring.select("customer_id").collect())
    assert dict(out.dtypes) == {"customer_id": "string", "propensity_score": "double", "propensity_label": "int",
                                "model_name": "string", "model_version": "int", "scored_at": "string"}


def test_champion_challenger_labels_agree_with_scores(spark, sf0001):
    out = pmod.champion_challenger_scores(spark, sf0001, challenger=SMALL).cache()
    assert out.count() == read_table(spark, sf0001, "scoring_snapshot").count()
    mismatch = out.where(
        F.col("label_changed") != ((F.col("champion_score") > 0.5) != (F.col("challenger_score") > 0.5)))
    assert mismatch.count() == 0


def test_resolve_scoring_model_defaults_and_refusals(spark, sf0001):
    row = pmod.resolve_scoring_model(spark, sf0001).first()
    assert row["status"] == "READY"
    newest = read_table(spark, sf0001, "model_registry").where(
        (F.col("name") == row["name"]) & (F.col("status") == "READY")).agg(F.max("version")).first()[0]
    assert row["version"] == newest
    pending = read_table(spark, sf0001, "model_registry").where(F.col("status") != "READY").first()
    with pytest.raises(ModelNotReady, match=pending["status"]):
        pmod.resolve_scoring_model(spark, sf0001, pending["name"], pending["version"])


def test_input_importances_cover_every_slot(spark, sf0001):
    feats = clean_features(read_table(spark, sf0001, "training_snapshot"))
    model = mdl.fit_model(feats, SMALL)
    rows = mdl.input_importances(model).collect()
    assert len(rows) == 14 and sorted(r["rank"] for r in rows) == list(range(1, 15))
    assert abs(sum(r["importance"] for r in rows) - 1.0) < 1e-9
    assert {"market_segment", "home_store", "days_since_last_purchase"} <= {r["feature_name"] for r in rows}


def test_evaluate_trials_refits_finished_trials(spark, sf0001):
    trials = read_table(spark, sf0001, "tuning_trials")
    run = pmod.default_tuning_run(trials)
    out = pmod.evaluate_trials(spark, sf0001, run).collect()
    logged = trials.where((F.col("parent_run_id") == run) & (F.col("status") == "FINISHED")).dropDuplicates(
        ["trial_id"]).collect()
    assert sorted(r["trial_id"] for r in out) == sorted(r["trial_id"] for r in logged)
    params = {r["trial_id"]: (r["max_depth"], r["learning_rate"], r["n_estimators"]) for r in logged}
    for r in out:
        assert (r["max_depth"], r["learning_rate"], r["n_estimators"]) == params[r["trial_id"]]
        assert 0.0 <= r["roc_auc"] <= 1.0
