"""Every named query of the library, for the command line and for discovery."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from propspark.plans import customers, evaluation, modeling, monitoring, production, quality, reports, streams, tracking

Query = Callable[[SparkSession, str], DataFrame]


def _is_query(fn) -> bool:
    """A public function whose only required arguments are (spark, data_dir)."""
    try:
        params = list(inspect.signature(fn).parameters.values())
    except (TypeError, ValueError):
        return False
    required = [p.name for p in params if p.default is inspect.Parameter.empty]
    return required == ["spark", "data_dir"]


def all_queries() -> dict[str, Query]:
    """Name -> function of (spark, folder of tables)."""
    found: dict[str, Query] = {}
    for module in (reports, evaluation, monitoring, quality, tracking, modeling, streams, customers, production):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            if _is_query(fn):
                found[name] = fn
    return found
