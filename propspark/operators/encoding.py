"""Turning feature rows into model input: split, category dictionaries, vectors.

The encoder is a stock MLlib ``Pipeline``: one ``StringIndexer`` over all
categorical features (most frequent value gets 0, ties alphabetical, unseen
values and nulls get the number of known values), a ``SQLTransformer`` that
copies each index into a plain double column, and a ``VectorAssembler`` of the
indexes followed by the numeric features, unscaled. Copying the indexes drops
their nominal metadata, so the tree learner treats category numbers as
ordered values and a wide category such as the home store never exceeds the
learner's bin limit.

Fitting the indexer counts values on the executors; only the dictionaries
(one entry per distinct category) reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propspark.functions.exprs import col
from propspark.functions.roles import DEFAULT_ROLES, ColumnRoles
from propspark.operators.ranking import row_numbers

FEATURES = "features"
MODEL_FEATURES = "model_features"
_MAX_FINITE = 1.7976931348623157e308
TRAIN_FRACTION = 0.8
SPLIT_SEED = 42
_HASH_SPAN = 1 << 53


def split_draw(seed: int | str = SPLIT_SEED, key: str = "customer_id") -> Column:
    """A uniform number in [0, 1) that depends only on the key and the seed.

    Unlike ``randomSplit`` it does not change with partitioning, row order
    or cluster size, and all rows of one customer share it.
    """
    h = F.xxhash64(F.lit(f"split:{seed}"), F.col(key))
    return F.pmod(h, F.lit(_HASH_SPAN)).cast("double") / F.lit(float(_HASH_SPAN))


def assign_split(df: DataFrame, fraction: float = TRAIN_FRACTION, seed: int = SPLIT_SEED,
                 key: str = "customer_id") -> DataFrame:
    """Add ``split`` = 'train' or 'validation'."""
    side = F.when(split_draw(seed, key) < F.lit(fraction), F.lit("train")).otherwise(F.lit("validation"))
    return df.withColumn("split", side)


def train_validation(df: DataFrame, fraction: float = TRAIN_FRACTION, seed: int = SPLIT_SEED,
                     key: str = "customer_id") -> tuple[DataFrame, DataFrame]:
    draw = split_draw(seed, key)
    return df.where(draw < F.lit(fraction)), df.where(draw >= F.lit(fraction))


def category_index_table(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """feature_name, category, frequency, category_index for each categorical value.

    Index 0 is the most frequent value; ties go to the smaller value in byte
    order. This is the dictionary the encoder's ``StringIndexer`` fits.
    """
    entries = F.array(*[F.struct(F.lit(c).alias("feature_name"), col(c).alias("category")) for c in columns])
    counts = features.select(F.inline(entries)).groupBy("feature_name", "category").agg(
        F.count(F.lit(1)).alias("frequency")
    )
    ranked = row_numbers(counts, [F.col("frequency").desc(), F.col("category").asc()], ["feature_name"])
    return ranked.select(
        "feature_name", "category", "frequency", (F.col("row_number") - 1).cast("int").alias("category_index"))


def feature_lists(df: DataFrame, roles: ColumnRoles = DEFAULT_ROLES) -> tuple[list[str], list[str]]:
    """(categorical, numeric) feature columns of a feature table, each in schema order."""
    return roles.categorical(df.schema), roles.numeric(df.schema)


def encoder_pipeline(categorical: Sequence[str], numeric: Sequence[str]) -> Pipeline:
    """Unfitted encoder: index categories, drop their metadata, assemble the vectors.

    Two vectors come out with the same slots: ``features`` holds the values
    as they are (infinity included) and ``model_features`` the same values
    with infinities clamped to the largest finite doubles, which is what the
    tree learner accepts. Clamping keeps every value's order, so split
    thresholds mean the same on both.
    """
    stages = []
    copies = []
    indexed: list[str] = []
    if categorical:
        raw_idx = [f"{c}__idx" for c in categorical]
        stages.append(
            StringIndexer(
                inputCols=list(categorical), outputCols=raw_idx, handleInvalid="keep",
                stringOrderType="frequencyDesc",
            )
        )
        copies += [f"`{r}` + 0.0 AS `{c}_indexed`" for r, c in zip(raw_idx, categorical)]
        indexed = [f"{c}_indexed" for c in categorical]
    copies += [
        f"least(greatest(CAST(`{c}` AS DOUBLE), {-_MAX_FINITE!r}D), {_MAX_FINITE!r}D) AS `{c}__finite`"
        for c in numeric
    ]
    if copies:
        stages.append(SQLTransformer(statement=f"SELECT *, {', '.join(copies)} FROM __THIS__"))
    stages.append(VectorAssembler(inputCols=indexed + list(numeric), outputCol=FEATURES, handleInvalid="skip"))
    stages.append(
        VectorAssembler(
            inputCols=indexed + [f"{c}__finite" for c in numeric], outputCol=MODEL_FEATURES, handleInvalid="skip"
        )
    )
    return Pipeline(stages=stages)


def fit_encoder(train: DataFrame, roles: ColumnRoles = DEFAULT_ROLES) -> PipelineModel:
    categorical, numeric = feature_lists(train, roles)
    return encoder_pipeline(categorical, numeric).fit(train)


def as_array(vector_col: str = FEATURES) -> Column:
    return vector_to_array(F.col(vector_col)).alias(vector_col)


def encoded_rows(encoder: PipelineModel, features: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns plus the feature vector as ``array<double>``."""
    return encoder.transform(features).select(*keep, as_array())


def _dictionary_sql(columns: Sequence[str]) -> str:
    stacked = "\n    UNION ALL ".join(f"SELECT '{c}' AS feature_name, {c} AS category FROM train" for c in columns)
    return f"""dict AS (
  SELECT feature_name, category, count(*) AS frequency,
         CAST(row_number() OVER (PARTITION BY feature_name ORDER BY count(*) DESC, category) - 1 AS INTEGER)
           AS category_index
  FROM (
    {stacked}
  ) GROUP BY 1, 2
), sizes AS (SELECT feature_name, count(*) AS n FROM dict GROUP BY 1)"""


def _encoded_sql(source: str, keep: str, categorical: Sequence[str], numeric: Sequence[str]) -> str:
    slots = [
        f"CAST(coalesce((SELECT category_index FROM dict d WHERE d.feature_name = '{c}' AND d.category = x.{c}),"
        f" (SELECT n FROM sizes WHERE feature_name = '{c}')) AS DOUBLE)"
        for c in categorical
    ] + [f"CAST({c} AS DOUBLE)" for c in numeric]
    return f"SELECT {keep}, [{', '.join(slots)}] AS features FROM {source} x"


_CATEGORICAL = ("market_segment", "region", "home_store", "loyalty_tier", "preferred_channel")
_NUMERIC = ("account_balance_usd", "order_count", "total_spend", "avg_order_value", "spend_growth_ratio",
            "email_open_rate", "web_visits_30d", "support_tickets_90d", "days_since_last_purchase")


def _with_features(body: str) -> str:
    from propspark.operators.cleaning import SCORING_FEATURES_SQL, TRAINING_FEATURES_SQL

    return (f"WITH train AS ({TRAINING_FEATURES_SQL}), score AS ({SCORING_FEATURES_SQL}),\n"
            f"{_dictionary_sql(_CATEGORICAL)}\n{body}")


# SQL statements (DuckDB dialect) of the category dictionaries and of the
# encoded rows, over views named after the raw tables.
CATEGORY_INDEX_SQL = _with_features("SELECT feature_name, category, frequency, category_index FROM dict")
ENCODE_SCORING_ROWS_SQL = _with_features(_encoded_sql("score", "customer_id", _CATEGORICAL, _NUMERIC))
INPUT_EXAMPLE_SQL = _with_features(
    "SELECT customer_id, record_updated_at, features FROM ("
    + _encoded_sql("train", "customer_id, record_updated_at", _CATEGORICAL, _NUMERIC)
    + ") ORDER BY customer_id, record_updated_at, features LIMIT 3"
)
