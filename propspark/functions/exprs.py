"""Small column expressions shared by reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "UNKNOWN"
PROXY_THRESHOLD = 50.0
LABEL_THRESHOLD = 0.5


def col(name: str) -> Column:
    """A column reference that tolerates dots and other odd characters."""
    return F.col("`" + name.replace("`", "``") + "`")


def proxy_label(propensity: Column | str = "synthetic_true_propensity",
                threshold: float = PROXY_THRESHOLD) -> Column:
    """1 when the simulated propensity is strictly above ``threshold``, else 0 (null gives 0)."""
    p = F.col(propensity) if isinstance(propensity, str) else propensity
    return F.when(p > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def segment_key(raw: Column | str = "market_segment") -> Column:
    """Segment for grouping: blanks trimmed, upper-cased, null as UNKNOWN."""
    c = F.col(raw) if isinstance(raw, str) else raw
    return F.coalesce(F.upper(F.trim(c)), F.lit(UNKNOWN))


def or_unknown(raw: Column | str) -> Column:
    c = F.col(raw) if isinstance(raw, str) else raw
    return F.coalesce(c, F.lit(UNKNOWN))


def ratio(num: Column, den: Column) -> Column:
    """num / den as double; null when the divisor is zero or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den as double; 0 when the divisor is zero."""
    return F.coalesce(ratio(num, den), F.lit(0.0))


def score_label(score: Column | str = "propensity_score",
                threshold: float = LABEL_THRESHOLD) -> Column:
    """Predicted label: 1 exactly when the score is above ``threshold``."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def not_nan(c: Column) -> Column:
    return ~F.isnan(c)
