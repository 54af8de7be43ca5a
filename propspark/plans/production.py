"""Keeping a model in production: scoring what changed, and replacing the model by a better one.

The workspace keeps which version of each model is in production. Jobs that
score use that version, else the last one published there.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propspark.operators import encoding as enc
from propspark.operators import modeling as mdl
from propspark.operators.cleaning import clean_features
from propspark.operators.customers import OUTCOME_DAYS, customer_snapshot
from propspark.operators.evaluation import exact_auc
from propspark.operators.explanations import explained_scores
from propspark.operators.monitoring import scored_at_time
from propspark.operators.profiling import require_binary_target
from propspark.plans import modeling as pmod
from propspark.sources.registry import ModelRegistry
from propspark.sources.schemas import PREDICTIONS_SCHEMA
from propspark.sources.storage import Workspace
from propspark.sources.tables import read_table, replace_table, schema_of


def stored_model(spark: SparkSession, data_dir: str, name: str | None, version: int | None,
                 workspace: Workspace | None) -> tuple[ModelRegistry, str, int]:
    """The registry and the model version that a scoring job uses.

    A given ``version`` must be READY. Without one, it is the version in
    production, else the last one published in the workspace. In a workspace
    without any model, one is trained and published first.
    """
    ws = workspace or Workspace.fresh(spark, "models")
    registry = pmod.workspace_registry(spark, data_dir, ws)
    name = name or pmod.default_model_name(registry.read(spark))
    version = version or registry.production_version(spark, name) or registry.last_stored(spark, name)
    if version is None:
        version = pmod.train_and_publish(spark, data_dir, ws, registry, name).first()["model_version"]
    registry.resolve(spark, name, version)
    return registry, name, version


def due_rows(snapshot: DataFrame, predictions: DataFrame) -> DataFrame:
    """The latest snapshot row of every customer without a prediction or changed since the last one.

    Only ids and times are compared over all customers; whole rows are read for
    those that are due. Rows without an id are left out.
    """
    scored = predictions.groupBy("customer_id").agg(F.max(scored_at_time()).alias("scored"))
    newest = snapshot.groupBy("customer_id").agg(F.max("record_updated_at").alias("record_updated_at"))
    due = newest.join(scored, "customer_id", "left").where(
        F.col("scored").isNull() | (F.col("record_updated_at") > F.col("scored"))).drop("scored")
    # Rows equal in both columns are copies.
    return snapshot.join(due, ["customer_id", "record_updated_at"]).dropDuplicates(["customer_id"])


def incremental_scoring(spark: SparkSession, data_dir: str, name: str | None = None, version: int | None = None,
                        scored_at: str | None = None, workspace: Workspace | None = None,
                        predictions: DataFrame | None = None, schema: str | None = None) -> DataFrame:
    """Score only customers that are new or changed since their last prediction, and keep all others' predictions.

    ``predictions`` are those made so far, by default the data source's table
    (pass ``spark.table("propensity_predictions")`` to go on from an earlier run
    over a folder). The result replaces the table ``propensity_predictions``.
    """
    registry, name, version = stored_model(spark, data_dir, name, version, workspace)
    model = registry.load(spark, name, version)
    stored = predictions if predictions is not None else read_table(spark, data_dir, "propensity_predictions")
    due = due_rows(read_table(spark, data_dir, "scoring_snapshot"), stored)
    scores = pmod.stamped_scores(model, clean_features(due), name, version, scored_at or pmod.run_time())
    path = Workspace.fresh(spark, "new-scores").table("scores")  # read twice below, scored once
    scores.select(*(F.col(f.name).cast(f.dataType) for f in PREDICTIONS_SCHEMA)).write.parquet(path)
    new = spark.read.parquet(path)
    unchanged = stored.join(new.select("customer_id"), "customer_id", "left_anti").select(*PREDICTIONS_SCHEMA.names)
    return replace_table(unchanged.unionByName(new), "propensity_predictions", schema or schema_of(data_dir))


def retrain_and_promote(spark: SparkSession, data_dir: str, name: str | None = None,
                        params: mdl.TreeParams = mdl.TreeParams(), workspace: Workspace | None = None) -> DataFrame:
    """Train a new version, compare it with the one in production on the same customers, and keep the better one.

    The new version replaces the one in production only if its validation AUC is
    higher. The choice is stored last, so a run that fails leaves production as it was.
    """
    ws = workspace or Workspace.fresh(spark, "production")
    registry = pmod.workspace_registry(spark, data_dir, ws)
    name = name or pmod.default_model_name(registry.read(spark))
    champion = registry.production_version(spark, name)
    current = None if champion is None else registry.load(spark, name, champion)
    features = clean_features(read_table(spark, data_dir, "training_snapshot"))
    require_binary_target(features)
    new = pmod.train_and_publish(spark, data_dir, ws, registry, name, params, features).first()
    rows = [("challenger", new["model_version"], new)]
    if current is not None:
        rows.insert(0, ("champion", champion, pmod.validation_metrics(current, enc.train_validation(features)[1])))
    auc = [row["val_roc_auc"] for _, _, row in rows]
    better = len(rows) == 1 or (None not in auc and auc[1] > auc[0])
    winner = new["model_version"] if better else champion
    metrics = ("n_validation", "val_roc_auc", "val_accuracy", "val_f1", "val_precision", "val_recall")
    result = spark.createDataFrame(
        [(name, int(v), role, *(row[m] for m in metrics), v == winner) for role, v, row in rows],
        "model_name string, model_version int, role string, n_validation bigint, val_roc_auc double, "
        "val_accuracy double, val_f1 double, val_precision double, val_recall double, in_production boolean")
    if winner != champion:
        registry.promote(spark, name, winner)
    return result


def score_explanations(spark: SparkSession, data_dir: str, name: str | None = None, version: int | None = None,
                       workspace: Workspace | None = None) -> DataFrame:
    """How much each attribute raised or lowered every customer's score, as exact Shapley values of the log-odds."""
    registry, name, version = stored_model(spark, data_dir, name, version, workspace)
    features = clean_features(read_table(spark, data_dir, "scoring_snapshot"))
    folder = f"{Workspace.fresh(spark, 'explanations').root}/classifier"
    return explained_scores(registry.load(spark, name, version), features, folder)


def expected_spend_scores(spark: SparkSession, data_dir: str, name: str | None = None, version: int | None = None,
                          workspace: Workspace | None = None, schema: str | None = None) -> DataFrame:
    """What every customer is expected to spend in the next 30 days: purchase probability times spend if they buy.

    The spend model learns from buyers of the training side, with the encoder of
    the stored version. Its mean absolute error on buyers of the validation side is
    logged with the run metrics. The result replaces the table ``expected_spend``.
    """
    ws = workspace or Workspace.fresh(spark, "spend")
    registry, name, version = stored_model(spark, data_dir, name, version, ws)
    model = registry.load(spark, name, version)
    raw = read_table(spark, data_dir, "training_snapshot")
    buyers = raw.where((F.col("purchased_next_30d") == 1) & (F.abs("next_30d_spend") < float("inf")))
    # Under another name, so that cleaning does not drop what is to be learned.
    train, valid = enc.train_validation(clean_features(buyers.withColumn(mdl.SPEND, F.col("next_30d_spend"))))
    spend = mdl.fit_spend(model, train)
    error = mdl.expected_spend(model, spend, valid, mdl.SPEND).agg(
        F.avg(F.abs(F.col("spend_if_purchase") - F.col(mdl.SPEND)))).first()[0]
    pmod.log_metrics(spark, ws, uuid.uuid4().hex, {"val_spend_error": error})
    features = clean_features(read_table(spark, data_dir, "scoring_snapshot"))
    scores = mdl.expected_spend(model, spend, features, "customer_id").select(
        "customer_id", "propensity_score", "spend_if_purchase",
        (F.col("propensity_score") * F.col("spend_if_purchase")).alias("expected_spend"))
    return replace_table(scores, "expected_spend", schema or schema_of(data_dir))


TEST_DAYS = tuple(date(2001, 7, 1) - timedelta(days=n) for n in (0, 30, 60, 90))


def backtest_over_time(spark: SparkSession, data_dir: str, test_days: Sequence[date] = TEST_DAYS,
                       params: mdl.TreeParams = mdl.TreeParams()) -> DataFrame:
    """How well the model would have foreseen the purchases after past days, with and without retraining.

    Each day's model learns from the customers as of 30 days earlier, whose
    purchases were all known by that day. ``first_model_roc_auc`` is the AUC of the
    earliest day's model. An AUC is null where only one outcome occurs.
    """
    people, orders = read_table(spark, data_dir, "customer"), read_table(spark, data_dir, "orders")
    days = sorted(set(test_days))

    def as_of(day: date) -> DataFrame:
        return clean_features(customer_snapshot(people, orders, day))

    def fitted(day: date):
        train = as_of(day - timedelta(days=OUTCOME_DAYS))
        return mdl.fit_model(train, params) if train.select("purchased_next_30d").distinct().count() == 2 else None

    with ThreadPoolExecutor(max_workers=4) as pool:  # a fit is many small jobs
        models = dict(zip(days, pool.map(fitted, days)))

    def tested(day: date) -> tuple:
        test = as_of(day)
        size = test.agg(F.count("*"), F.count_if(F.col("purchased_next_30d") == 1)).first()

        def auc(model) -> float | None:
            if model is None:
                return None
            scored = mdl.score(model, test, F.col("purchased_next_30d").alias("actual"))
            return exact_auc(scored, "propensity_score", "actual").first()["roc_auc"]

        own = auc(models[day])
        return day, *size, own, own if day == days[0] else auc(models[days[0]])

    return spark.createDataFrame(
        [tested(day) for day in days],
        "test_day date, n_customers bigint, n_buyers bigint, roc_auc double, first_model_roc_auc double")
