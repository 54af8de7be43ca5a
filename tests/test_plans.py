"""Physical-plan checks: no row-at-a-time Python, no single-task pass over customer rows."""

from __future__ import annotations

import pytest

from propspark.plans import evaluation as pe
from propspark.plans import modeling as pmod
from propspark.plans import monitoring as pm
from propspark.plans import quality as pq
from propspark.plans import reports


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def _single_partition_children(df) -> list[str]:
    """For every single-partition exchange, the operator line just below it."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    return [lines[i + 1] for i, line in enumerate(lines[:-1]) if "Exchange SinglePartition" in line]


def _small(child: str) -> bool:
    """Partial aggregates, offsets or bucket-level rows may meet in one task."""
    if "HashAggregate" in child and "partial_" in child:
        return True
    return any(tag in child for tag in ("__rk_pid", "bucket", "bin#"))


@pytest.mark.parametrize("query", [reports.lift_report, reports.lift_by_segment, pm.score_deciles, pe.roc_auc,
                                   pe.metrics_by_segment, pe.feature_target_auc, pm.top_customers_per_store,
                                   pq.duplicate_customers, pm.latest_prediction_per_customer])
def test_no_single_task_pass_over_rows(spark, sf0001, query):
    df = query(spark, sf0001)
    plan = _formatted(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    for child in _single_partition_children(df):
        assert _small(child), child


@pytest.fixture
def stored(spark, monkeypatch):
    """The DataFrames that a query checkpoints, as they were before."""
    seen = []
    frame = type(spark.range(1))
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, *args, **kw: seen.append(df) or checkpoint(df, *args, **kw))
    return seen


@pytest.mark.parametrize("query", [reports.lift_report, reports.lift_by_segment, pm.score_deciles, pe.roc_auc,
                                   pmod.category_index_table])
def test_ranked_rows_are_dealt_out_by_range(spark, sf0001, stored, query):
    query(spark, sf0001)
    assert any("rangepartitioning" in _formatted(df) for df in stored)
    for df in stored:
        assert "EvalPython" not in _formatted(df)
        for child in _single_partition_children(df):
            assert _small(child), child


def test_drift_has_no_window_over_the_values_of_a_column(spark, sf0001):
    assert "Window" not in _formatted(pq.categorical_drift(spark, sf0001))
