"""Shared fixtures: one local Spark session, the test table folders, DuckDB."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone
from decimal import Decimal

import duckdb
import pytest

from propspark.session import local_session

PROJECT_TABLES = (
    "training_snapshot",
    "scoring_snapshot",
    "propensity_predictions",
    "model_registry",
    "tuning_trials",
    "run_metrics",
)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = tmp_path_factory.mktemp("checkpoints")
    tables = tmp_path_factory.mktemp("warehouse")
    session = local_session(4, shuffle_partitions=8, checkpoint_dir=str(ckpt), warehouse_dir=str(tables),
                            driver_memory="4g")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(sf001):
    return duck_for(sf001)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck_for(odd_dir)


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, Decimal):
        return float(v)
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if isinstance(v, (int, float)) and not isinstance(v, bool) else str(v))
                 for v in row)


def _close(x, y, rel, abs_):
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel, abs_) for a, b in zip(x, y))
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None or isinstance(x, str) or isinstance(y, str):
            return x == y
        return math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_)
    return x == y


def assert_same_rows(actual, expected, *, rel: float = 1e-9, abs_: float = 1e-9):
    """Multiset equality of a Spark DataFrame and a DuckDB relation, floats within tolerance.

    Column names must match; nulls and NaNs are told apart.
    """
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = sorted((tuple(_norm(v) for v in r) for r in actual.collect()), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected.fetchall()), key=_sort_key)
    assert len(a) == len(e), (len(a), len(e))
    for ra, re_ in zip(a, e):
        for x, y in zip(ra, re_):
            assert _close(x, y, rel, abs_), (ra, re_)


@pytest.fixture
def same_rows():
    return assert_same_rows
