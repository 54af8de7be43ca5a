"""Column-name standardisation.

Raw tables arrive with human-readable names such as ``Account Balance (USD)``.
Feature tables use safe lower-case names: every maximal run of the characters
space , ; { } ( ) newline tab = becomes one underscore, outer underscores are
stripped and letters are lower-cased. Other characters (dots, hyphens, %,
digits, non-ASCII letters) stay. The rule is idempotent.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

# Characters that Spark table formats reject in column names.
_UNSAFE_RUN = re.compile(r"[ ,;{}()\n\t=]+")


def standard_name(name: str) -> str:
    return _UNSAFE_RUN.sub("_", name).strip("_").lower()


def standard_names(names: list[str]) -> list[str]:
    """Standardise a list of names; raise when two collide or one is empty."""
    out = [standard_name(n) for n in names]
    empty = [n for n, s in zip(names, out) if not s]
    if empty:
        raise ValueError(f"column names standardise to an empty name: {empty!r}")
    seen: dict[str, str] = {}
    for raw, std in zip(names, out):
        if std in seen:
            raise ValueError(
                f"columns {seen[std]!r} and {raw!r} both standardise to {std!r}"
            )
        seen[std] = raw
    return out


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename every column of ``df`` to its standard name (order kept)."""
    return df.toDF(*standard_names(df.columns))
