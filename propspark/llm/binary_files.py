"""Binary files that tasks write to and read from the shared folder."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:") :]
    return fs.FileSystem.from_uri(uri)


def create(folder: str, suffix: str):
    """Open a new file of this task attempt for writing; returns its URI and stream.

    Attempts never share a file, so a retried or speculative task cannot
    damage what another one wrote; only files named in a task's result count.
    """
    name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}{suffix}"
    store, path = _located(folder)
    store.create_dir(path, recursive=True)
    return f"{folder}/{name}", store.open_output_stream(f"{path}/{name}", compression=None)


def open_random(uri: str):
    """Open a file for reads at any offset."""
    store, path = _located(uri)
    return store.open_input_file(path)


def one_per_task(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small table of work items dealt evenly over tasks."""
    return spark.createDataFrame(rows, schema).repartition(max(1, len(rows)))
