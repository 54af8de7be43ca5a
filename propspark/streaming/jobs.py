"""Structured Streaming jobs: ingest, score, summarise and upsert as files land.

Every job declares its input schema, keeps its progress (and any running
state) in a checkpoint folder and writes through a sink that is exactly-once
across restarts:

* appends go to Spark's file sink, whose commit log lists only finished
  batches, so a batch replayed after a crash never shows up twice;
* running aggregates use ``foreachBatch`` to replace a named table with each
  batch's result; the upsert appends the rows that changed, and readers take
  the best row per customer. A replayed batch recomputes the same result from
  the same state, so writing it again changes nothing.

The stateful parts are Spark's own state store operators (grouped
aggregation, deduplication), hash-partitioned on their keys, so one big home
store or one busy customer spreads over the cluster like any other key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from propspark.functions.exprs import or_unknown
from propspark.functions.roles import DEFAULT_ROLES
from propspark.operators import modeling as mdl
from propspark.operators.cleaning import clean_features
from propspark.operators.monitoring import latest_per_customer
from propspark.sources.schemas import PREDICTIONS_SCHEMA, SNAPSHOT_SCHEMA
from propspark.sources.tables import replace_table


@dataclass(frozen=True)
class Trigger:
    """How a job runs: drain what is there now (default) or poll every ``seconds``."""

    available_now: bool = True
    seconds: int = 60

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=f"{self.seconds} seconds")


def snapshot_stream(spark: SparkSession, pattern: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw snapshot files matching ``pattern`` as a stream, read with the declared schema."""
    reader = spark.readStream.schema(SNAPSHOT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)


def predictions_stream(spark: SparkSession, pattern: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(PREDICTIONS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)


def start_feature_ingest(raw: DataFrame, table: str, checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Clean arriving snapshot rows and append them to the feature table at ``table``."""
    writer = clean_features(raw).writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", checkpoint)
    return trigger.apply(writer).start(table)


def start_stream_scoring(raw: DataFrame, model: PipelineModel, name: str, version: int, scored_at: str,
                         table: str, checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Score arriving snapshot rows and append predictions to ``table``.

    ``model`` must already be loaded from a READY registry version; loading
    is where the READY check happens, before the stream starts.
    """
    feats = clean_features(raw).drop(DEFAULT_ROLES.target_column)
    preds = mdl.score(model, feats, "customer_id").select(
        "customer_id", "propensity_score", "propensity_label",
        F.lit(name).alias("model_name"), F.lit(version).cast("int").alias("model_version"),
        F.lit(scored_at).alias("scored_at"),
    )
    writer = preds.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start(table)


def _replacing(spark: SparkSession, name: str):
    """foreachBatch sink that makes each batch's full result the content of a named table."""
    schema = spark.catalog.currentDatabase()

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, name, schema)

    return write


def streamed_table(spark: SparkSession, name: str) -> DataFrame:
    """A table that a stream has replaced; streams run in sessions of their own, so look up its files anew."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def start_score_summary(preds: DataFrame, table: str, checkpoint: str,
                        trigger: Trigger = Trigger()) -> StreamingQuery:
    """Running rows, positives and mean score per scoring run, in the named ``table``."""
    summary = preds.groupBy("model_name", "model_version", "scored_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("propensity_label") == 1).alias("predicted_positive"),
        F.avg("propensity_score").alias("mean_score"),
    )
    writer = summary.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(
        _replacing(preds.sparkSession, table))
    return trigger.apply(writer).start()


def start_store_counts(raw: DataFrame, table: str, checkpoint: str,
                       trigger: Trigger = Trigger()) -> list[StreamingQuery]:
    """Running rows and distinct customers per home store, as two stateful queries.

    Rows are a grouped count; customers are a deduplication on (store,
    customer_id) followed by a grouped count. They write the tables
    ``<table>_rows`` and ``<table>_customers``; :func:`read_store_counts` joins them.
    """
    stores = raw.select(or_unknown("home_store").alias("store"), "customer_id")
    rows = stores.groupBy("store").agg(F.count(F.lit(1)).alias("rows"))
    customers = stores.dropDuplicates(["store", "customer_id"]).groupBy("store").agg(
        F.count(F.lit(1)).alias("customers"))
    queries = []
    for name, frame in (("rows", rows), ("customers", customers)):
        writer = frame.writeStream.outputMode("complete").option(
            "checkpointLocation", f"{checkpoint}/{name}").foreachBatch(
                _replacing(raw.sparkSession, f"{table}_{name}"))
        queries.append(trigger.apply(writer).start())
    return queries


def read_store_counts(spark: SparkSession, table: str) -> DataFrame:
    """The two tables of :func:`start_store_counts` as one."""
    rows, customers = streamed_table(spark, f"{table}_rows"), streamed_table(spark, f"{table}_customers")
    return rows.join(customers, "store", "full").select(
        "store", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
    )


def start_prediction_upsert(preds: DataFrame, folder: str, checkpoint: str,
                            trigger: Trigger = Trigger()) -> StreamingQuery:
    """Keep one current prediction per customer as predictions arrive.

    The state store holds each customer's best row so far. Every batch appends
    the best rows that changed to the files in ``folder``, so it costs what it
    changed; :func:`read_upserted` takes the best row per customer.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(folder)

    writer = latest_per_customer(preds).writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint).foreachBatch(append)
    return trigger.apply(writer).start()


def read_upserted(spark: SparkSession, folder: str) -> DataFrame:
    """The current one-row-per-customer table of :func:`start_prediction_upsert`."""
    return latest_per_customer(spark.read.schema(PREDICTIONS_SCHEMA).parquet(folder))


def run_to_end(queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Wait for drain-now queries to finish, re-raising a failure."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
