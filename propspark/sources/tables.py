"""Reading the project's tables and replacing named tables as a whole.

Given tables live as ``<folder>/<name>.parquet`` or in a catalog schema, named
as ``catalog:<schema>``. Tables this library writes (feature tables,
predictions) are ordinary tables of the session's catalog. A build is written
completely to a folder of its own before the table's name is pointed at it, so
``spark.table(name)`` always gives one whole build, and a job stopped half-way
leaves the earlier one.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from propspark.functions.roles import LEAKAGE_COLUMNS
from propspark.sources.schemas import DECLARED

# Prefix of a data source that is a catalog schema instead of a folder.
CATALOG = "catalog:"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


class SchemaMismatch(ValueError):
    """A table lacks a column or has one of another type than declared."""


def check_columns(name: str, schema: StructType) -> None:
    """Raise ``SchemaMismatch`` unless ``schema`` has the declared columns of table ``name``."""
    found = {f.name: f.dataType for f in schema.fields}
    faults = []
    for field in DECLARED[name].fields:
        if field.name not in found:
            if field.name not in LEAKAGE_COLUMNS:
                faults.append(f"{field.name} is missing")
        elif found[field.name] != field.dataType:
            have, want = found[field.name].simpleString(), field.dataType.simpleString()
            faults.append(f"{field.name} is {have}, not {want}")
    if faults:
        raise SchemaMismatch(f"table {name}: {'; '.join(faults)}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a given table and check its columns against the declared ones.

    A missing column or a changed type raises ``SchemaMismatch``; columns that
    leak the target may be absent, and further columns are kept. ``data_dir``
    is a folder or ``catalog:<schema>``.
    """
    if data_dir.startswith(CATALOG):
        table = spark.table(f"{data_dir.removeprefix(CATALOG)}.{name}")
    else:
        table = spark.read.parquet(table_path(data_dir, name))
    if name in DECLARED:
        check_columns(name, table.schema)
    return table


def cluster_by_key(df: DataFrame, key: str, num_files: int | None = None) -> DataFrame:
    """Range-partition on ``key`` and sort each partition by it.

    Written out, every file then covers its own ``key`` range, so lookups and
    joins on the key touch few files; this is one-column Z-ordering. Row
    contents are untouched. The rows of a very frequent key spread over
    several adjacent files, whose ranges then touch at that key.
    """
    by = [F.col(key), F.xxhash64(*df.columns)]
    parts = df.repartitionByRange(num_files, *by) if num_files else df.repartitionByRange(*by)
    return parts.sortWithinPartitions(key)


def schema_of(data_dir: str) -> str | None:
    """The catalog schema that a data source names, None for a folder."""
    return data_dir.removeprefix(CATALOG) if data_dir.startswith(CATALOG) else None


def _takes(spark: SparkSession, table: str, build: DataFrame) -> bool:
    """Whether an existing table can hold ``build`` by a mere change of its location."""
    details = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED {table}").collect()}
    plain = not any(c.isPartition or c.isBucket for c in spark.catalog.listColumns(table))
    return (plain and details.get("Provider", "").lower() == "parquet"
            and spark.table(table).schema.simpleString() == build.schema.simpleString())


def replace_table(
    df: DataFrame,
    name: str,
    schema: str | None = None,
    *,
    cluster_key: str | None = None,
    num_files: int | None = None,
) -> DataFrame:
    """Make ``df`` the whole content of table ``name`` and return this build.

    ``schema`` is the catalog schema, by default the current one. A table with
    the same columns keeps its definition and gets a new location in one step.
    A table with other columns or of another format, and a view, is first renamed
    to ``<name>_until_<time>``. Earlier builds stay in their folders, so queries
    that still read one finish on it.
    """
    spark = df.sparkSession
    schema = schema or spark.catalog.currentDatabase()
    stamp = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}_{uuid.uuid4().hex[:8]}"
    path = f"{spark.catalog.getDatabase(schema).locationUri.rstrip('/')}/{name}_builds/{stamp}"
    out = cluster_by_key(df, cluster_key, num_files) if cluster_key else df
    out.write.parquet(path)
    build = spark.read.parquet(path)
    table = f"`{schema}`.`{name}`"
    if spark.catalog.tableExists(table):
        kind = "VIEW" if spark.catalog.getTable(table).tableType == "VIEW" else "TABLE"
        if kind == "TABLE" and _takes(spark, table, build):
            escaped = path.replace("'", "\\'")
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{escaped}'")
            spark.catalog.refreshTable(table)
            return build
        spark.sql(f"ALTER {kind} {table} RENAME TO `{schema}`.`{name}_until_{stamp}`")
    spark.catalog.createTable(table, path, "parquet")
    return build
