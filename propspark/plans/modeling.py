"""End-to-end jobs of the propensity model: features, tuning, training, scoring.

Each job reads the given tables from a folder or catalog schema and returns a
DataFrame. Feature tables and predictions are named tables of the catalog, which
each build replaces as a whole. The registry, models, trials and run metrics lie
in a workspace folder, by default a fresh one in the cluster's shared folder. Only small things reach the driver: category
dictionaries and tree ensembles inside MLlib, the handful of trial parameter
rows, and registry rows.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from propspark.functions.roles import DEFAULT_ROLES
from propspark.operators import encoding as enc
from propspark.operators import evaluation as ev
from propspark.operators import modeling as mdl
from propspark.operators.cleaning import clean_features
from propspark.operators.profiling import require_binary_target
from propspark.sources.registry import ModelRegistry
from propspark.sources.schemas import RUN_METRICS_SCHEMA, TRIALS_SCHEMA
from propspark.sources.storage import Workspace, path_exists
from propspark.sources.tables import read_table, replace_table, schema_of

CATEGORICAL = ("market_segment", "region", "home_store", "loyalty_tier", "preferred_channel")


def run_time() -> str:
    """The current UTC time as one ISO-8601 string for a whole scoring run."""
    return datetime.now(timezone.utc).isoformat()


# ---------------------------------------------------------------- features

def build_feature_table(spark: SparkSession, data_dir: str, source: str, name: str,
                        schema: str | None = None) -> DataFrame:
    """Clean a raw snapshot and make it the content of table ``name``, clustered by customer id.

    The table lies in ``schema``, by default the schema that ``data_dir`` names
    or the current one. The rows of a very frequent id may span adjacent files.
    """
    features = clean_features(read_table(spark, data_dir, source))
    return replace_table(features, name, schema or schema_of(data_dir), cluster_key="customer_id")


def training_features(spark: SparkSession, data_dir: str, schema: str | None = None) -> DataFrame:
    """Leakage-free, imputed, renamed training feature table, written (replacing the last one) and read back."""
    return build_feature_table(spark, data_dir, "training_snapshot", "training_features", schema)


def scoring_features(spark: SparkSession, data_dir: str, schema: str | None = None) -> DataFrame:
    """Scoring feature table built with exactly the training cleaning rules, replacing the last one."""
    return build_feature_table(spark, data_dir, "scoring_snapshot", "scoring_features", schema)


def cluster_feature_table(spark: SparkSession, data_dir: str, schema: str | None = None) -> DataFrame:
    """Training feature table rewritten so that each file is sorted and ranges share at most an id at their ends."""
    return training_features(spark, data_dir, schema)


def _train_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_features(read_table(spark, data_dir, "training_snapshot"))


def _score_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_features(read_table(spark, data_dir, "scoring_snapshot"))


# ---------------------------------------------------------------- encoding

def category_index_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category dictionaries of the five categorical features of the training feature table."""
    return enc.category_index_table(_train_features(spark, data_dir), CATEGORICAL)


def encode_scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring feature rows as 14-slot vectors, with an encoder fitted on training and reloaded."""
    encoder = enc.fit_encoder(_train_features(spark, data_dir))
    path = f"{Workspace.fresh(spark, 'encoders').root}/encoder"
    encoder.write().save(path)
    reloaded = PipelineModel.load(path)
    return enc.encoded_rows(reloaded, _score_features(spark, data_dir), "customer_id")


def input_example(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three encoded training rows kept with a published model."""
    feats = _train_features(spark, data_dir)
    encoder = enc.fit_encoder(feats)
    return example_rows(encoder, feats)


def example_rows(encoder: PipelineModel, feats: DataFrame, n: int = 3) -> DataFrame:
    rows = enc.encoded_rows(encoder, feats, "customer_id", "record_updated_at")
    return rows.orderBy("customer_id", "record_updated_at", "features").limit(n)


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of the training feature table by customer id."""
    feats = _train_features(spark, data_dir)
    return enc.assign_split(feats).select("customer_id", "record_updated_at", "split")


# ---------------------------------------------------------------- fitting

def holdout_scores(spark: SparkSession, data_dir: str, params: mdl.TreeParams = mdl.TreeParams()) -> DataFrame:
    """Validation customers scored by a model fitted on the training side."""
    train, valid = enc.train_validation(_train_features(spark, data_dir))
    model = mdl.fit_model(train, params)
    scored = mdl.score(model, valid, "customer_id", F.col("purchased_next_30d").alias("actual"))
    return scored.select("customer_id", "propensity_score", "propensity_label", "actual")


def feature_importance(spark: SparkSession, data_dir: str, params: mdl.TreeParams = mdl.TreeParams()) -> DataFrame:
    """Gain importance of each model input for a classifier fitted like the holdout model.

    One row per input slot (categorical indexes, then numeric features):
    feature_name, importance (the boosted trees' normalised split gain,
    summing to 1) and rank (1 = most important). It tells a team which
    customer attributes drive the score and whether a leakage-like column
    dominates.
    """
    train, _ = enc.train_validation(_train_features(spark, data_dir))
    model = mdl.fit_model(train, params)
    return mdl.input_importances(model)


def _validation_auc(models: dict[int, PipelineModel], valid: DataFrame) -> DataFrame:
    """Exact validation AUC of several models in one grouped, distributed pass."""
    scored = None
    for trial_id, model in models.items():
        part = mdl.score(model, valid, F.lit(trial_id).alias("trial_id"),
                         F.col("purchased_next_30d").alias("actual"))
        scored = part if scored is None else scored.unionByName(part)
    return ev.exact_auc(scored, "propensity_score", "actual", ["trial_id"]).select("trial_id", "roc_auc")


def default_tuning_run(trials: DataFrame) -> str:
    """The tuning run whose first trial started most recently."""
    return trials.groupBy("parent_run_id").agg(F.min("started_at").alias("s")).orderBy(
        F.desc("s"), F.desc("parent_run_id")).first()["parent_run_id"]


def evaluate_trials(spark: SparkSession, data_dir: str, parent_run_id: str | None = None) -> DataFrame:
    """Re-fit a logged tuning run's finished parameter sets and score each by validation AUC."""
    trials = read_table(spark, data_dir, "tuning_trials")
    run = parent_run_id or default_tuning_run(trials)
    cands = (
        trials.where((F.col("parent_run_id") == run) & (F.col("status") == "FINISHED"))
        .dropDuplicates(["parent_run_id", "trial_id"])
        .select("trial_id", "max_depth", "learning_rate", "n_estimators")
    )
    settings = [  # one row per logged trial of one tuning run
        (r["trial_id"], mdl.TreeParams(r["max_depth"], r["learning_rate"], r["n_estimators"]))
        for r in cands.collect()
    ]
    auc = _fit_and_score(spark, _train_features(spark, data_dir), settings)
    return cands.join(auc, "trial_id", "left").select(
        F.col("trial_id").cast("long"), "max_depth", "learning_rate", "n_estimators", "roc_auc"
    )


def _fit_and_score(spark: SparkSession, features: DataFrame, settings) -> DataFrame:
    """Fit every (trial_id, params) on the 80% side; exact AUC of each on the 20% side."""
    train, valid = enc.train_validation(features)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    valid = valid.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        models = mdl.fit_many(train, settings)
        # One row per trial: materialise before the cached splits are released.
        auc = spark.createDataFrame(_validation_auc(models, valid).collect(), "trial_id int, roc_auc double")
    finally:
        train.unpersist()
        valid.unpersist()
    return auc


def _halving_search(spark: SparkSession, features: DataFrame, settings) -> tuple[DataFrame, int]:
    """Fit all trials with few trees, and go on with the better half and more trees until one is left.

    Returns each trial's AUC when last fitted, and the winner, whose model has all
    its trees. Boosting shows early which settings learn well, so most trees are
    never fitted.
    """
    left, found = dict(settings), {}
    rounds = math.ceil(math.log2(max(1, len(left))))
    for k in range(rounds + 1):
        share = 1.0 if k == rounds else 2.0 ** (k - rounds - 1)
        fewer = [(i, replace(p, n_estimators=math.ceil(p.n_estimators * share))) for i, p in left.items()]
        found |= {r["trial_id"]: r["roc_auc"] for r in _fit_and_score(spark, features, fewer).collect()}
        ranked = sorted(left, key=lambda i: (-(found.get(i) or 0.0), i))
        left = {i: left[i] for i in ranked[: math.ceil(len(ranked) / 2)]}
    return spark.createDataFrame(list(found.items()), "trial_id int, roc_auc double"), next(iter(left))


def tune_model(spark: SparkSession, data_dir: str, n_trials: int = 8, seed: int = 42,
               workspace: Workspace | None = None, features: DataFrame | None = None,
               halving: bool = False) -> DataFrame:
    """Seeded random search; every trial with its validation AUC and the winner flagged.

    ``features`` is the training feature table (built from the folder's raw
    training snapshot when not given). With ``halving``, trials that start badly
    are stopped after few trees; their AUC is that of the trees they had.
    """
    ws = workspace or Workspace.fresh(spark, "tuning")
    started = datetime.now(timezone.utc)
    cands = mdl.candidate_params(spark, n_trials, seed)
    rows = cands.collect()  # n_trials rows
    settings = [(r["trial_id"], mdl.TreeParams(r["max_depth"], r["learning_rate"], r["n_estimators"], seed))
                for r in rows]
    feats = features if features is not None else _train_features(spark, data_dir)
    require_binary_target(feats)
    auc, best = _halving_search(spark, feats, settings) if halving else (_fit_and_score(spark, feats, settings), None)
    ended = datetime.now(timezone.utc)
    result = cands.join(auc, "trial_id", "left")
    best = best or result.orderBy(F.desc_nulls_last("roc_auc"), "trial_id").first()["trial_id"]
    result = result.withColumn("is_best", F.col("trial_id") == F.lit(best)).select(
        "trial_id", "max_depth", "learning_rate", "n_estimators", "roc_auc", "is_best"
    )
    result = spark.createDataFrame(result.collect(), result.schema)  # n_trials rows, fixed once
    parent = uuid.uuid4().hex
    log = result.select(
        F.lit(parent).alias("parent_run_id"), F.col("trial_id").cast("long"), "max_depth", "learning_rate",
        "n_estimators", "roc_auc", F.when(F.col("is_best") | F.lit(not halving), "FINISHED").otherwise("STOPPED").alias("status"),
        F.lit(started).cast("timestamp").alias("started_at"), F.lit(ended).cast("timestamp").alias("ended_at"),
    )
    log.select(*[F.col(f.name).cast(f.dataType) for f in TRIALS_SCHEMA.fields]).coalesce(1).write.mode(
        "append").parquet(ws.table("tuning_trials"))
    return result


def best_params(tuned: DataFrame, seed: int = 42) -> mdl.TreeParams:
    """The winning parameters of a :func:`tune_model` result, handed to training."""
    r = tuned.where(F.col("is_best")).first()
    return mdl.TreeParams(r["max_depth"], r["learning_rate"], r["n_estimators"], seed)


# ---------------------------------------------------------------- publishing

def default_model_name(registry_rows: DataFrame) -> str:
    """Name of the most recently registered model."""
    return registry_rows.orderBy(F.desc("created_at"), F.desc("version")).first()["name"]


def workspace_registry(spark: SparkSession, data_dir: str, ws: Workspace) -> ModelRegistry:
    """The workspace's registry; a new one starts from the given registry table's rows."""
    reg = ModelRegistry(ws.registry_table, ws.model_store)
    return reg if path_exists(spark, reg.table) else reg.seed(read_table(spark, data_dir, "model_registry"))


def log_metrics(spark: SparkSession, ws: Workspace, run_id: str, metrics: dict[str, float | None]) -> None:
    """Append a run's metrics to the workspace's history."""
    logged = datetime.now(timezone.utc)
    spark.createDataFrame(
        [(run_id, k, v, 0, logged) for k, v in metrics.items() if v is not None], RUN_METRICS_SCHEMA,
    ).coalesce(1).write.mode("append").parquet(ws.table("run_metrics"))


def validation_metrics(model: PipelineModel, valid: DataFrame) -> dict:
    """Number of validation rows, exact AUC and confusion metrics of a model."""
    scored = mdl.score(model, valid, F.col("purchased_next_30d").alias("actual")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = scored.count()
        auc = ev.exact_auc(scored, "propensity_score", "actual").first()["roc_auc"] if n else None
        m = ev.classification_metrics(scored).first()
    finally:
        scored.unpersist()
    return {"n_validation": n, "val_roc_auc": auc, "val_accuracy": m["accuracy"], "val_f1": m["f1"],
            "val_precision": m["precision"], "val_recall": m["recall"]}


def train_and_publish(spark: SparkSession, data_dir: str, ws: Workspace, registry: ModelRegistry,
                      name: str, params: mdl.TreeParams = mdl.TreeParams(),
                      features: DataFrame | None = None) -> DataFrame:
    """Fit on the 80% side, evaluate on the 20% side, publish, and log metrics and parameters.

    Order of writes: model files and input example, then the run's metrics
    and parameters, and only then the READY registry row.
    """
    feats = features if features is not None else _train_features(spark, data_dir)
    require_binary_target(feats)
    train, valid = enc.train_validation(feats)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = mdl.fit_model(train, params, check_target=False)
        n_train = train.count()
        m = validation_metrics(model, valid)
        run_id = uuid.uuid4().hex
        metrics = {k: v for k, v in m.items() if k != "n_validation"}

        def log_run(version: int) -> None:
            log_metrics(spark, ws, run_id, metrics)
            spark.createDataFrame(
                [(run_id, "max_depth", str(params.max_depth)), (run_id, "learning_rate", repr(params.learning_rate)),
                 (run_id, "n_estimators", str(params.n_estimators)), (run_id, "seed", str(params.seed))],
                "run_id string, param string, value string",
            ).coalesce(1).write.mode("append").parquet(ws.table("run_params"))

        example = example_rows(PipelineModel(stages=model.stages[:-1]), train)
        version = registry.publish(spark, name, run_id, model, extras={"input_example": example},
                                   before_ready=log_run).first()["version"]
    finally:
        train.unpersist()
    return spark.createDataFrame(
        [(name, int(version), n_train, *m.values())],
        "model_name string, model_version int, n_train bigint, n_validation bigint, val_roc_auc double, "
        "val_accuracy double, val_f1 double, val_precision double, val_recall double",
    )


def train_model(spark: SparkSession, data_dir: str, params: mdl.TreeParams = mdl.TreeParams(),
                name: str | None = None, workspace: Workspace | None = None) -> DataFrame:
    """Fit the final classifier, compute five holdout metrics and publish a new READY version.

    In a ``workspace`` of earlier runs, versions and run metrics add up.
    """
    ws = workspace or Workspace.fresh(spark, "training")
    registry = workspace_registry(spark, data_dir, ws)
    name = name or default_model_name(registry.read(spark))
    return train_and_publish(spark, data_dir, ws, registry, name, params)


def publish_model_version(spark: SparkSession, data_dir: str, name: str | None = None,
                          workspace: Workspace | None = None) -> DataFrame:
    """Publish a freshly fitted encoder plus classifier as the next version of a model.

    Calls with one ``workspace`` publish to the same registry.
    """
    ws = workspace or Workspace.fresh(spark, "publish")
    registry = workspace_registry(spark, data_dir, ws)
    name = name or default_model_name(registry.read(spark))
    model = mdl.fit_model(_train_features(spark, data_dir))
    return registry.publish(spark, name, uuid.uuid4().hex, model)


def resolve_scoring_model(spark: SparkSession, data_dir: str, name: str | None = None,
                          version: int | None = None) -> DataFrame:
    """The registry row of a pinned version, refused unless it is READY.

    Without a pin, the newest READY version of the most recently registered
    model is used.
    """
    given = workspace_registry(spark, data_dir, Workspace.fresh(spark, "registry"))
    rows = given.read(spark)
    name = name or default_model_name(rows)
    if version is None:
        version = rows.where((F.col("name") == name) & (F.col("status") == "READY")).agg(
            F.max("version")).first()[0]
    return given.resolve(spark, name, version)


# ---------------------------------------------------------------- scoring

def stamped_scores(model: PipelineModel, features: DataFrame, name: str, version: int, scored_at: str) -> DataFrame:
    """Predictions of feature rows with the model version and run time on every row."""
    return mdl.score(model, features.drop(DEFAULT_ROLES.target_column), "customer_id").select(
        "customer_id", "propensity_score", "propensity_label",
        F.lit(name).alias("model_name"), F.lit(version).cast("int").alias("model_version"),
        F.lit(scored_at).alias("scored_at"),
    )


def score_snapshot(spark: SparkSession, data_dir: str, registry: ModelRegistry,
                   name: str, version: int, scored_at: str, schema: str | None = None) -> DataFrame:
    """Build the scoring feature table, check READY, score, replace the predictions table."""
    features = build_feature_table(spark, data_dir, "scoring_snapshot", "scoring_features", schema)
    model = registry.load(spark, name, version)  # raises before any prediction is written
    return replace_table(stamped_scores(model, features, name, version, scored_at), "propensity_predictions",
                         schema or schema_of(data_dir))


def batch_inference(spark: SparkSession, data_dir: str, name: str | None = None,
                    params: mdl.TreeParams = mdl.TreeParams(), scored_at: str | None = None,
                    version: int | None = None, workspace: Workspace | None = None) -> DataFrame:
    """Score every scoring customer with a pinned READY version and overwrite the predictions table.

    ``version`` names a version published in ``workspace``. Without one, the
    job trains and publishes a version first, then pins exactly that.
    """
    ws = workspace or Workspace.fresh(spark, "inference")
    registry = workspace_registry(spark, data_dir, ws)
    name = name or default_model_name(registry.read(spark))
    if version is None:
        version = train_and_publish(spark, data_dir, ws, registry, name, params).first()["model_version"]
    else:
        registry.resolve(spark, name, version)  # raises before any table is built
    return score_snapshot(spark, data_dir, registry, name, version, scored_at or run_time())


CHALLENGER = mdl.TreeParams(max_depth=4, learning_rate=0.1, n_estimators=50)


def champion_challenger_scores(spark: SparkSession, data_dir: str, name: str | None = None,
                               challenger: mdl.TreeParams = CHALLENGER,
                               versions: tuple[int, int] | None = None,
                               workspace: Workspace | None = None) -> DataFrame:
    """Scores of two READY versions side by side, each with its own encoder.

    ``versions`` names the champion and the challenger in ``workspace``;
    without them both are trained first.

    Both models are applied to the same rows one after the other, so the two
    scores of a customer never need a join to meet.
    """
    ws = workspace or Workspace.fresh(spark, "champion")
    registry = workspace_registry(spark, data_dir, ws)
    name = name or default_model_name(registry.read(spark))
    champ_v, chall_v = versions or (
        train_and_publish(spark, data_dir, ws, registry, name, params).first()["model_version"]
        for params in (mdl.TreeParams(), challenger))
    champ = registry.load(spark, name, champ_v)
    chall = registry.load(spark, name, chall_v)
    feats = _score_features(spark, data_dir)
    keep = feats.columns
    first = mdl.score(champ, feats, *keep, score_col="champion_score", label_col="champion_label")
    both = mdl.score(chall, first, "customer_id", "champion_score", "champion_label",
                     score_col="challenger_score", label_col="challenger_label")
    return both.select(
        "customer_id", "champion_score", "challenger_score",
        (F.col("champion_label") != F.col("challenger_label")).alias("label_changed"),
    )


def scheduled_propensity_run(spark: SparkSession, data_dir: str, n_trials: int = 8) -> DataFrame:
    """Build both feature tables, tune, train and publish, score, then report decile lift."""
    from propspark.operators.lift import lift_report

    ws = Workspace.fresh(spark, "scheduled")
    features = training_features(spark, data_dir)
    tuned = tune_model(spark, data_dir, n_trials=n_trials, workspace=ws, features=features)
    registry = workspace_registry(spark, data_dir, ws)
    name = default_model_name(registry.read(spark))
    published = train_and_publish(spark, data_dir, ws, registry, name, best_params(tuned), features).first()
    preds = score_snapshot(spark, data_dir, registry, name, published["model_version"], run_time())
    return lift_report(read_table(spark, data_dir, "scoring_snapshot"), preds)
