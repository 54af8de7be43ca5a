"""Exact global ranking and running totals without a single-partition exchange.

``Window.orderBy(...)`` with no ``partitionBy`` moves every row into one task.
Here the rows are instead range-partitioned on the full ordering key, sorted
within each partition and checkpointed to the shared folder (so every later
pass sees the same partition boundaries). Each partition's position is then
known from a small table of per-partition counts, which is at most one row per
(partition, group) and is broadcast only after its size has been checked.

Ties in the ordering key are broken by the rows' content, so ranks do not
depend on how the rows were partitioned, and exact copies by a row id that is
stored before the exchange, so a retried task sees the same ids. The range
partitioner can therefore split one hot key (or one big group of copied rows)
over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propspark.functions.exprs import col
from propspark.sources.storage import ensure_checkpoint_dir

# Largest offsets table (rows) that is broadcast to every task; beyond it the
# offsets are joined with a shuffle.
BROADCAST_OFFSET_ROWS = 500_000
# Share of a group's rows on either side of a bucket's edge that are ranked to place it.
NEAR_EDGE = 0.001

_TIEBREAK = "__rk_tiebreak"
_POS = "__rk_pos"
_PID = "__rk_pid"
_LOCAL = "__rk_local"
_LOCAL_BITS = 33


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], small_right: bool) -> DataFrame:
    renamed = right.select(
        *[F.col(c).alias(f"__rk_r_{c}") if c in keys else F.col(c) for c in right.columns]
    )
    if small_right:
        renamed = F.broadcast(renamed)
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__rk_r_{k}"))
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, "inner")
    return joined.drop(*[f"__rk_r_{k}" for k in keys])


def _ranged(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column],
            unique: bool = False) -> DataFrame:
    """Range-partition on (groups, order, tiebreak), sort, and checkpoint.

    With ``unique`` the groups and order tell all rows apart, so no tiebreak is needed.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = [F.col(c).asc_nulls_first() for c in partition_by] + list(order_by)
    if not unique:
        keys += [F.xxhash64(*map(col, df.columns)), F.col(_TIEBREAK)]
        df = df.withColumn(_TIEBREAK, F.monotonically_increasing_id()).checkpoint()
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys).checkpoint()
    # After the checkpoint the partition order is fixed, so the id of each
    # row encodes (partition index, position inside the partition).
    pos = F.monotonically_increasing_id()
    return (
        ranged.withColumn(_POS, pos)
        .withColumn(_PID, F.shiftright(F.col(_POS), _LOCAL_BITS))
        .withColumn(_LOCAL, F.col(_POS).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
        .drop(_POS)
    )


def _attach(main: DataFrame, offsets: DataFrame, keys: Sequence[str], grouped: bool) -> DataFrame:
    """Join the per-(partition, group) offsets back to the ranked rows.

    Without groups the offsets table has exactly one row per partition, a
    bound known from the plan. With groups it has at most one row per
    (partition, group) pair that occurs, so it is counted first. Either way
    it is broadcast only when the bound is small; otherwise it is shuffled.
    """
    if grouped:
        offsets = offsets.checkpoint()
        rows = offsets.count()
    else:
        rows = main.rdd.getNumPartitions()
    return _null_safe_join(main, offsets, keys, rows <= BROADCAST_OFFSET_ROWS)


def row_numbers(
    df: DataFrame,
    order_by: Sequence[Column],
    partition_by: Sequence[str] = (),
    *,
    row_number_col: str = "row_number",
    group_rows_col: str = "group_rows",
) -> DataFrame:
    """Add a 1-based row number in ``order_by`` order within each group.

    Also adds the group's row count. Equivalent to
    ``row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))``
    for rows that differ in the ordering key; rows equal in it are numbered
    in an order that depends only on their content.
    """
    partition_by = list(partition_by)
    ranged = _ranged(df, partition_by, order_by)
    per_part = ranged.groupBy(_PID, *partition_by).agg(
        F.count(F.lit(1)).alias("__rk_n"), F.min(_LOCAL).alias("__rk_first")
    )
    w_group = Window.partitionBy(*partition_by)
    offsets = per_part.select(
        _PID,
        *partition_by,
        "__rk_first",
        F.coalesce(
            F.sum("__rk_n").over(w_group.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__rk_before"),
        F.sum("__rk_n").over(w_group).alias(group_rows_col),
    )
    out = _attach(ranged, offsets, [_PID, *partition_by], bool(partition_by))
    rn = F.col("__rk_before") + F.col(_LOCAL) - F.col("__rk_first") + F.lit(1)
    return out.withColumn(row_number_col, rn).drop(
        _TIEBREAK, _PID, _LOCAL, "__rk_first", "__rk_before"
    )


def ntile_expr(row_number: Column, group_rows: Column, n: int) -> Column:
    """Bucket 1..n of a 1-based row number, like SQL ``NTILE(n)``.

    Buckets differ in size by at most one and the larger ones come first.
    With q = rows div n, m = rows mod n and b = m * (q + 1), row r goes to
    (r - 1) div (q + 1) + 1 when r <= b, else to m + (r - 1 - b) div q + 1.
    """
    q = F.floor(group_rows / F.lit(n))
    m = group_rows - q * F.lit(n)
    b = m * (q + F.lit(1))
    head = F.floor((row_number - F.lit(1)) / (q + F.lit(1))) + F.lit(1)
    tail = m + F.floor((row_number - F.lit(1) - b) / q) + F.lit(1)
    return F.when(row_number <= b, head).otherwise(tail).cast("int")


def _total(terms: Sequence[Column]) -> Column:
    """Sum of columns as a balanced tree, because long chains exceed the planner's stack."""
    half = len(terms) // 2
    return _total(terms[:half]) + _total(terms[half:]) if half else terms[0]


def ntile(
    df: DataFrame,
    n: int,
    score: str,
    ties: Sequence[Column] = (),
    partition_by: Sequence[str] = (),
    *,
    bucket_col: str = "bucket",
) -> DataFrame:
    """Distributed ``NTILE(n) OVER (PARTITION BY .. ORDER BY score DESC NULLS LAST, ties)``.

    Approximate quantiles cut the scores into narrow bins around the places where
    buckets should meet and wide ones between them. Exact counts then tell which bins
    lie in one bucket as a whole: their rows stay where they are. Only rows of
    the other bins are ranked, so the quantiles' error costs time at most.

    ``df`` is read four times, so store it first if it is costly to compute.
    """
    ensure_checkpoint_dir(df.sparkSession)
    groups = list(partition_by)
    around = [min(max(i / n + side, 0.0), 1.0) for i in range(1, n) for side in (-NEAR_EDGE, NEAR_EDGE)] or [0.5]
    cuts = df.groupBy(*groups).agg(F.percentile_approx(score, around, round(5 / NEAR_EDGE)).alias("__nt_cuts")).checkpoint()
    if groups:
        binned = _null_safe_join(df, cuts, groups, cuts.count() * len(around) <= BROADCAST_OFFSET_ROWS)
    else:
        binned = df.withColumn("__nt_cuts", cuts.scalar())
    # A score equal to a cut has a bin of its own, and so have missing scores.
    own = F.col(score)
    passed = [F.get("__nt_cuts", F.lit(i)) for i in range(len(around))]
    above = _total([c.cast("int") for cut in passed for c in (cut > own, cut >= own)])
    binned = binned.withColumn(
        "__nt_bin", F.when(own.isNull(), F.lit(2 * len(around) + 1)).otherwise(above)).drop("__nt_cuts")

    group = Window.partitionBy(*groups)  # one row per bin
    rows = F.col("__nt_rows")
    bins = binned.groupBy(*groups, "__nt_bin").agg(F.count(F.lit(1)).alias("__nt_rows")).select(
        *groups, "__nt_bin", "__nt_rows", F.sum(rows).over(group).alias("__nt_n"),
        (F.sum(rows).over(group.orderBy("__nt_bin").rowsBetween(Window.unboundedPreceding, 0)) - rows).alias("__nt_before"))
    before, total = F.col("__nt_before"), F.col("__nt_n")
    bins = bins.select(
        *groups, "__nt_bin", "__nt_n", "__nt_before", ntile_expr(before + 1, total, n).alias(bucket_col),
        (ntile_expr(before + rows, total, n) > ntile_expr(before + 1, total, n)).alias("__nt_split")).checkpoint()
    placed = _null_safe_join(binned, bins, [*groups, "__nt_bin"], bins.count() <= BROADCAST_OFFSET_ROWS)
    ranked = row_numbers(
        placed.where("__nt_split"), [own.desc_nulls_last(), *ties], [*groups, "__nt_bin"],
        row_number_col="__nt_rn", group_rows_col="__nt_size",
    ).withColumn(bucket_col, ntile_expr(before + F.col("__nt_rn"), total, n))
    columns = [*map(col, df.columns), F.col(bucket_col)]
    return placed.where("NOT __nt_split").select(columns).unionByName(ranked.select(columns))


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    sum_cols: Sequence[str],
    partition_by: Sequence[str] = (),
    *,
    prefix: str = "before_",
) -> DataFrame:
    """For each row, the sums of ``sum_cols`` over the rows strictly before it.

    "Before" is ``order_by`` order within the row's group. Intended for
    tables whose ordering key is unique within a group (for example counts
    already aggregated per score), where the result is exact. Within one
    partition the running sums are a vectorised pandas ``cumsum``; across
    partitions they are offset by the small per-partition totals.
    """
    partition_by = list(partition_by)
    sum_cols = list(sum_cols)
    ranged = _ranged(df, partition_by, order_by, unique=True)

    local_names = [f"__rt_local_{c}" for c in sum_cols]
    schema = T.StructType(
        ranged.schema.fields + [T.StructField(n, T.DoubleType(), False) for n in local_names]
    )

    def edge_key(pdf: pd.DataFrame, i: int) -> tuple:
        return tuple(None if pd.isna(v) else v for v in pdf[partition_by].iloc[i].tolist())

    def local_prefix(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows arrive sorted by group, so a group continues across batch
        # boundaries only from the last group of one batch into the first of
        # the next; ``carry`` holds that group's sums so far. All per-row work
        # is vectorised; only the first and last row of a batch are inspected.
        carry_key: tuple | None = None
        carry = [0.0] * len(sum_cols)
        for pdf in batches:
            if pdf.empty:
                yield pdf.assign(**{n: pd.Series(dtype="float64") for n in local_names})
                continue
            if partition_by:
                codes = pdf.groupby(partition_by, sort=False, dropna=False).ngroup()
                first_key, last_key = edge_key(pdf, 0), edge_key(pdf, -1)
            else:
                codes = pd.Series(0, index=pdf.index)
                first_key = last_key = ()
            continues = carry_key is not None and first_key == carry_key
            one_group = bool(codes.iloc[0] == codes.iloc[-1])
            in_first = codes == codes.iloc[0]
            in_last = codes == codes.iloc[-1]
            out = {}
            for i, (c, name) in enumerate(zip(sum_cols, local_names)):
                vals = pdf[c].astype("float64").fillna(0.0)
                before = vals.groupby(codes, sort=False).cumsum() - vals
                if continues:
                    before = before.where(~in_first, before + carry[i])
                out[name] = before
                carry[i] = (carry[i] if continues and one_group else 0.0) + float(vals[in_last].sum())
            carry_key = last_key
            yield pdf.assign(**out)

    local = ranged.mapInPandas(local_prefix, schema)
    per_part = ranged.groupBy(_PID, *partition_by).agg(
        *[F.sum(F.col(c).cast("double")).alias(f"__rt_tot_{c}") for c in sum_cols]
    )
    w_before = Window.partitionBy(*partition_by).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        _PID,
        *partition_by,
        *[
            F.coalesce(F.sum(f"__rt_tot_{c}").over(w_before), F.lit(0.0)).alias(f"__rt_off_{c}")
            for c in sum_cols
        ],
    )
    out = _attach(local, offsets, [_PID, *partition_by], bool(partition_by))
    for c, name in zip(sum_cols, local_names):
        out = out.withColumn(prefix + c, F.col(f"__rt_off_{c}") + F.col(name))
    return out.drop(
        _TIEBREAK, _PID, _LOCAL, *local_names, *[f"__rt_off_{c}" for c in sum_cols]
    )
