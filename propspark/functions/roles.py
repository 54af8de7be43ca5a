"""Column roles of a customer snapshot.

Roles come from the schema at run time: the identifier and the target by
name, leakage columns by name, and features by type. int, bigint, float and
double columns are numeric features; string columns are categorical
features; every other type (decimal, smallint, boolean, date, timestamp, ...)
passes through untouched and is not a feature.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

ID_COLUMN = "customer_id"
TARGET_COLUMN = "purchased_next_30d"
# Columns that identify a person or reveal the outcome, dropped before modelling.
LEAKAGE_COLUMNS = (
    "customer_name",
    "last_purchase_date",
    "synthetic_true_propensity",
    "next_30d_spend",
)
NUMERIC_TYPES = (T.IntegerType, T.LongType, T.FloatType, T.DoubleType)
CATEGORICAL_TYPES = (T.StringType,)


@dataclass(frozen=True)
class ColumnRoles:
    """Names that decide how each snapshot column is treated."""

    id_column: str = ID_COLUMN
    target_column: str = TARGET_COLUMN
    leakage: tuple[str, ...] = field(default=LEAKAGE_COLUMNS)

    def role(self, f: T.StructField) -> str:
        if f.name == self.id_column:
            return "id"
        if f.name == self.target_column:
            return "target"
        if f.name in self.leakage:
            return "leakage"
        if isinstance(f.dataType, NUMERIC_TYPES):
            return "numeric"
        if isinstance(f.dataType, CATEGORICAL_TYPES):
            return "categorical"
        return "ignored"

    def numeric(self, schema: T.StructType) -> list[str]:
        return [f.name for f in schema.fields if self.role(f) == "numeric"]

    def categorical(self, schema: T.StructType) -> list[str]:
        return [f.name for f in schema.fields if self.role(f) == "categorical"]

    def features(self, schema: T.StructType) -> list[str]:
        """Categorical features first, then numeric, each in schema order."""
        return self.categorical(schema) + self.numeric(schema)


DEFAULT_ROLES = ColumnRoles()
