"""Boosted-tree training, scoring and seeded parameter search on MLlib.

The classifier is MLlib's ``GBTClassifier`` (distributed first-order gradient
boosting); over many rows, :mod:`propspark.operators.boosting` learns the same kind
of model faster. Parameter names map as max_depth -> ``maxDepth``,
learning_rate -> ``stepSize``, n_estimators -> ``maxIter``; the seed is always
set. The encoder stages and the fitted classifier form one ``PipelineModel``,
so a published version always scores with the encoder it was trained with.

Scoring is ``PipelineModel.transform`` followed by a projection: the customer
id travels on its own row through the whole plan and is never re-attached by
position.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from propspark.functions.exprs import LABEL_THRESHOLD
from propspark.functions.roles import DEFAULT_ROLES, ColumnRoles
from propspark.operators.boosting import fit_boosted_trees
from propspark.operators.encoding import MODEL_FEATURES, encoder_pipeline, feature_lists
from propspark.operators.profiling import require_binary_target
from propspark.sources.storage import ensure_checkpoint_dir

LABEL = "label"
SPEND = "spend_to_learn"
# With fewer training rows a core, counted once per model, starting the passes takes
# longer than summing, and MLlib's learner starts them faster.
PACKED_FROM_ROWS_PER_CORE = 200_000


@dataclass(frozen=True)
class TreeParams:
    """Boosted-tree settings; the defaults are the project's tuned values."""

    max_depth: int = 5
    learning_rate: float = 0.04626568533193174
    n_estimators: int = 100
    seed: int = 42


# Search space of the tuning job: depth and tree count are drawn from these
# sets, the learning rate log-uniformly from this range.
DEPTH_CHOICES = (4, 5, 6, 8)
TREE_CHOICES = (50, 100, 150, 200)
LEARNING_RATE_RANGE = (0.0001, 0.1)


def _labelled(df: DataFrame, target: str) -> DataFrame:
    return df.withColumn(LABEL, F.col(target).cast("double"))


def spread_for_training(df: DataFrame) -> DataFrame:
    """Deal the learner's rows evenly over one partition per core.

    A fit runs hundreds of passes, and every task of each reports to the driver,
    so their number must not grow with the files or shuffles the rows come from.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def encode_for_training(train: DataFrame, roles: ColumnRoles = DEFAULT_ROLES) -> tuple[PipelineModel, DataFrame]:
    """Fit the encoder on ``train`` and cache the (model vector, label) rows the learner reads."""
    ensure_checkpoint_dir(train.sparkSession)
    categorical, numeric = feature_lists(train, roles)
    encoder = encoder_pipeline(categorical, numeric).fit(train)
    encoded = spread_for_training(
        _labelled(encoder.transform(train), roles.target_column).select(MODEL_FEATURES, LABEL)
    ).persist(StorageLevel.MEMORY_AND_DISK)
    return encoder, encoded


def has_many_rows(encoded: DataFrame, models: int = 1) -> bool:
    """Whether to learn from packed rows, whose passes serve all ``models``."""
    return encoded.count() * models > PACKED_FROM_ROWS_PER_CORE * encoded.sparkSession.sparkContext.defaultParallelism


def fit_classifier(encoded: DataFrame, params: TreeParams):
    """Fit the boosted trees on encoded rows."""
    if has_many_rows(encoded):
        return fit_boosted_trees(encoded, MODEL_FEATURES, LABEL, {0: params})[0]
    gbt = GBTClassifier(
        featuresCol=MODEL_FEATURES,
        labelCol=LABEL,
        maxDepth=params.max_depth,
        stepSize=params.learning_rate,
        maxIter=params.n_estimators,
        seed=params.seed,
        checkpointInterval=10,
    )
    return gbt.fit(encoded)


def fit_model(
    train: DataFrame,
    params: TreeParams = TreeParams(),
    roles: ColumnRoles = DEFAULT_ROLES,
    *,
    check_target: bool = True,
) -> PipelineModel:
    """Fit encoder plus classifier on ``train`` (a feature table or split of one)."""
    if check_target:
        require_binary_target(train, roles.target_column)
    encoder, encoded = encode_for_training(train, roles)
    try:
        classifier = fit_classifier(encoded, params)
    finally:
        encoded.unpersist()
    return PipelineModel(stages=list(encoder.stages) + [classifier])


def score(model: PipelineModel, features: DataFrame, *keep: str,
          threshold: float = LABEL_THRESHOLD, score_col: str = "propensity_score",
          label_col: str = "propensity_label") -> DataFrame:
    """``keep`` columns plus the purchase probability and the 0/1 label (score > threshold)."""
    out = model.transform(features)
    prob = vector_to_array(F.col("probability"))[1]
    return out.select(
        *keep,
        prob.alias(score_col),
        F.when(prob > F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).alias(label_col),
    )


def fit_spend(model: PipelineModel, buyers: DataFrame, seed: int = 42) -> RandomForestRegressionModel:
    """Learn column ``SPEND`` of buyers from the inputs of a fitted classifier.

    A forest predicts means of what buyers spent, so it never goes below their least.
    """
    encoded = PipelineModel(stages=model.stages[:-1]).transform(buyers).select(MODEL_FEATURES, SPEND)
    forest = RandomForestRegressor(featuresCol=MODEL_FEATURES, labelCol=SPEND, predictionCol="spend_if_purchase",
                                   numTrees=50, maxDepth=6, minInstancesPerNode=10, seed=seed)
    return forest.fit(spread_for_training(encoded))


def expected_spend(model: PipelineModel, spend: RandomForestRegressionModel, features: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns, purchase probability and the spend to expect if the customer buys."""
    return spend.transform(model.transform(features)).select(
        *keep, vector_to_array("probability")[1].alias("propensity_score"),
        F.greatest("spend_if_purchase", F.lit(0.0)).alias("spend_if_purchase"))


def candidate_params(spark: SparkSession, n_trials: int = 8, seed: int = 42) -> DataFrame:
    """Seeded random-search candidates, one row per trial (trial_id 1..n).

    Each draw is a hash of (seed, trial, parameter), so the same seed always
    gives the same candidates, independent of the cluster.
    """
    def draw(name: str):
        h = F.xxhash64(F.lit(f"{seed}:{name}"), F.col("trial_id"))
        return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))

    lo, hi = (math.log(v) for v in LEARNING_RATE_RANGE)
    depths = F.array(*[F.lit(d) for d in DEPTH_CHOICES])
    trees = F.array(*[F.lit(t) for t in TREE_CHOICES])
    ids = spark.range(1, n_trials + 1).select(F.col("id").cast("int").alias("trial_id"))
    return ids.select(
        "trial_id",
        F.element_at(depths, (F.floor(draw("depth") * len(DEPTH_CHOICES)) + 1).cast("int")).alias("max_depth"),
        F.exp(F.lit(lo) + draw("learning_rate") * F.lit(hi - lo)).alias("learning_rate"),
        F.element_at(trees, (F.floor(draw("trees") * len(TREE_CHOICES)) + 1).cast("int")).alias("n_estimators"),
    )


def fit_many(
    train: DataFrame,
    settings: Sequence[tuple[int, TreeParams]],
    roles: ColumnRoles = DEFAULT_ROLES,
    parallelism: int = 8,
) -> dict[int, PipelineModel]:
    """Fit one model per (trial_id, params), several at a time.

    The encoder is fitted once and the encoded rows are cached once for all
    trials. Each fit is itself distributed; running a few concurrently keeps
    the cluster busy between the many small jobs a boosted-tree fit issues. Over
    many rows, ``parallelism`` models at a time share each pass instead.
    """
    require_binary_target(train, roles.target_column)
    encoder, encoded = encode_for_training(train, roles)

    def one(item):
        trial_id, params = item
        return trial_id, PipelineModel(stages=list(encoder.stages) + [fit_classifier(encoded, params)])

    try:
        if has_many_rows(encoded, min(parallelism, len(settings))):
            fitted = {}
            for start in range(0, len(settings), parallelism):
                fitted |= fit_boosted_trees(encoded, MODEL_FEATURES, LABEL, dict(settings[start : start + parallelism]))
            return {trial_id: PipelineModel(stages=[*encoder.stages, fitted[trial_id]]) for trial_id, _ in settings}
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(settings)))) as pool:
            return dict(pool.map(one, settings))
    finally:
        encoded.unpersist()


def input_names(model: PipelineModel) -> list[str]:
    """The feature behind each slot of the fitted model's input vector."""
    assembler = [s for s in model.stages if isinstance(s, VectorAssembler) and s.getOutputCol() == MODEL_FEATURES][0]
    return [c.removesuffix("_indexed").removesuffix("__finite") for c in assembler.getInputCols()]


def input_importances(model: PipelineModel) -> DataFrame:
    """feature_name, importance, rank for each slot of the fitted model's input vector.

    The importances are one number per input column, read from the fitted
    trees; only that short vector reaches the driver.
    """
    names = input_names(model)
    weights = model.stages[-1].featureImportances.toArray().tolist()
    order = sorted(range(len(names)), key=lambda i: (-weights[i], names[i]))
    rank = {i: r + 1 for r, i in enumerate(order)}
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame(
        [(names[i], float(weights[i]), rank[i]) for i in range(len(names))],
        "feature_name string, importance double, rank int",
    )
