"""A model registry kept as an append-only table next to a versioned model store.

Publishing writes the fitted encoder-plus-classifier ``PipelineModel`` under
``<store>/<name>/<version>`` (a folder that must not exist yet) and only then
appends the registry row with status ``READY``. A publish that dies half-way
therefore leaves files but no READY row, and no version folder is ever
reused. Scoring resolves a pinned (name, version) and refuses anything that is
not READY before it reads or writes data.

The registry is expected to have one writer at a time, as a scheduled
training job does; concurrent publishers of the same name would need an
external lock.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propspark.sources.schemas import REGISTRY_SCHEMA
from propspark.sources.storage import path_exists, write_text

PRODUCTION_SCHEMA = "name string, version bigint, since timestamp"

READY = "READY"


class ModelNotReady(RuntimeError):
    """The pinned model version is missing or not READY."""


def model_uri(name: str, version: int) -> str:
    return f"models:/{name}/{version}"


@dataclass(frozen=True)
class ModelRegistry:
    """Registry table folder plus model store folder."""

    table: str
    store: str

    def read(self, spark: SparkSession) -> DataFrame:
        if not path_exists(spark, self.table):
            return spark.createDataFrame([], REGISTRY_SCHEMA)
        return spark.read.schema(REGISTRY_SCHEMA).parquet(self.table)

    def seed(self, rows: DataFrame) -> "ModelRegistry":
        """Append existing registry rows (for example an exported registry table)."""
        rows.select(*[F.col(f.name).cast(f.dataType) for f in REGISTRY_SCHEMA.fields]).coalesce(1).write.mode(
            "append"
        ).parquet(self.table)
        return self

    def next_version(self, spark: SparkSession, name: str) -> int:
        top = self.read(spark).where(F.col("name") == name).agg(F.max("version")).first()[0]
        return 1 if top is None else int(top) + 1

    def model_path(self, name: str, version: int) -> str:
        return f"{self.store.rstrip('/')}/{name}/{version}"

    def publish(self, spark: SparkSession, name: str, run_id: str, model: PipelineModel,
                description: str | None = None, extras: dict[str, DataFrame] | None = None,
                before_ready: Callable[[int], None] | None = None) -> DataFrame:
        """Store ``model`` as the next version of ``name`` and register it READY.

        ``extras`` are small tables saved inside the version folder (for
        example the input example). ``before_ready(version)`` runs after the
        files are written and before the READY row is appended (for example
        to log the run's metrics). Returns the new registry row.
        """
        version = self.next_version(spark, name)
        path = self.model_path(name, version)
        if path_exists(spark, path):
            raise FileExistsError(f"model folder {path} already exists; versions are never reused")
        model.write().save(f"{path}/model")
        for key, frame in (extras or {}).items():
            frame.coalesce(1).write.parquet(f"{path}/{key}")
        write_text(spark, f"{path}/_RUN_ID", run_id)
        if before_ready is not None:
            before_ready(version)
        row = spark.createDataFrame(
            [(name, version, model_uri(name, version), run_id, READY, datetime.now(timezone.utc), description)],
            REGISTRY_SCHEMA,
        )
        row.coalesce(1).write.mode("append").parquet(self.table)  # the READY row comes last
        return row.select("name", "version", "model_uri", "run_id", "status")

    def resolve(self, spark: SparkSession, name: str, version: int) -> DataFrame:
        """The single READY registry row of (name, version); raise otherwise."""
        rows = (
            self.read(spark)
            .where((F.col("name") == name) & (F.col("version") == version))
            .select("name", "version", "model_uri", "run_id", "status")
            .limit(2)
            .collect()
        )
        if len(rows) != 1 or rows[0]["status"] != READY:
            status = "MISSING" if not rows else ("AMBIGUOUS" if len(rows) > 1 else rows[0]["status"])
            raise ModelNotReady(
                f"model {name!r} version {version} has status {status}; only {READY} versions may score"
            )
        return spark.createDataFrame(rows, "name string, version bigint, model_uri string, run_id string, status string")

    def last_stored(self, spark: SparkSession, name: str) -> int | None:
        """The newest READY version of ``name`` whose files are in this store, if any."""
        ready = self.read(spark).where((F.col("name") == name) & (F.col("status") == READY)).select("version")
        for (version,) in ready.orderBy(F.desc("version")).collect():  # one row per published version
            if path_exists(spark, self.model_path(name, version)):
                return int(version)
        return None

    @property
    def _production(self) -> str:
        return f"{self.table.rstrip('/')}_production"

    def production_version(self, spark: SparkSession, name: str) -> int | None:
        """The version of ``name`` that was last put into production, if any."""
        if not path_exists(spark, self._production):
            return None
        rows = spark.read.schema(PRODUCTION_SCHEMA).parquet(self._production).where(F.col("name") == name)
        found = rows.agg(F.max_by("version", "since")).first()[0]
        return None if found is None else int(found)

    def promote(self, spark: SparkSession, name: str, version: int) -> None:
        """Put a READY version into production; earlier choices stay on record."""
        self.resolve(spark, name, version)
        spark.createDataFrame([(name, version, datetime.now(timezone.utc))], PRODUCTION_SCHEMA).coalesce(
            1).write.mode("append").parquet(self._production)

    def load(self, spark: SparkSession, name: str, version: int) -> PipelineModel:
        """Load a version for scoring after checking it is READY."""
        self.resolve(spark, name, version)
        return PipelineModel.load(f"{self.model_path(name, version)}/model")
