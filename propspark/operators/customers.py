"""One row per customer: from raw orders, and from snapshots with repeated and late rows."""

from __future__ import annotations

import re
import zlib
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propspark.operators.encoding import split_draw
from propspark.operators.ranking import row_numbers
from propspark.sources.schemas import SNAPSHOT_SCHEMA

OUTCOME_DAYS = 30


def customer_snapshot(customers: DataFrame, orders: DataFrame, cutoff: date) -> DataFrame:
    """What was known of every customer before ``cutoff``, and what they bought in the 30 days from it.

    One pass over the orders keeps past and outcome orders apart: an order's day
    decides which aggregates it enters, so no later order changes a past column.
    Orders are summed per customer before they meet the customers. Orders
    without a day or customer don't count, and null and NaN prices don't enter
    sums and means.
    """
    day = F.col("o_orderdate").cast("date")
    past = day < F.lit(cutoff)
    outcome = (day >= F.lit(cutoff)) & (day < F.date_add(F.lit(cutoff), OUTCOME_DAYS))
    price = F.when(~F.isnan("o_totalprice"), F.col("o_totalprice"))
    totals = orders.where(past | outcome).groupBy(F.col("o_custkey").alias("c_custkey")).agg(
        F.count_if(past).alias("order_count"),
        F.sum(F.when(past, price)).alias("total_spend"),
        F.avg(F.when(past, price)).alias("avg_order_value"),
        F.max(F.when(past, day)).alias("last_purchase_date"),
        F.sum(F.when(outcome, price)).alias("next_30d_spend"),
        F.count_if(outcome).alias("outcomes"),
    )
    return customers.select("c_custkey", "c_mktsegment", "c_acctbal").join(totals, "c_custkey", "left").select(
        F.col("c_custkey").cast("string").alias("customer_id"),
        F.col("c_mktsegment").alias("market_segment"),
        F.col("c_acctbal").alias("account_balance_usd"),
        F.coalesce("order_count", F.lit(0)).cast("int").alias("order_count"),
        "total_spend",
        "avg_order_value",
        "last_purchase_date",
        F.date_diff(F.lit(cutoff), "last_purchase_date").alias("days_since_last_purchase"),
        F.coalesce("next_30d_spend", F.lit(0.0)).alias("next_30d_spend"),
        F.when(F.col("outcomes") > 0, 1).otherwise(0).alias("purchased_next_30d"),
    )


def reports_later_purchase(cutoff: date) -> Column:
    """Whether a snapshot row reports a purchase from after its cutoff (never null)."""
    return F.coalesce(F.col("days_since_last_purchase") < 0, F.lit(False)) | F.coalesce(
        F.col("last_purchase_date") > F.lit(cutoff), F.lit(False))


def current_rows(rows: DataFrame) -> DataFrame:
    """The latest row of every customer, whose id loses its leading and trailing spaces.

    Among rows of equal time the smallest stored id wins. The choice is an
    aggregate that combines rows before the shuffle, so a customer with very
    many rows costs no more than others.
    """
    age = F.coalesce(-F.unix_micros("record_updated_at"), F.lit((1 << 63) - 1))
    best = rows.groupBy(F.trim("customer_id").alias("id")).agg(
        F.min_by(F.struct("*"), F.struct(age, F.col("customer_id"))).alias("row"))
    return best.select(*(F.col("id" if c == "customer_id" else f"row.`{c}`").alias(c) for c in rows.columns))


# The same results as SQL (DuckDB dialect), over views named after the tables.
CUSTOMER_SNAPSHOT_SQL = """
WITH o AS (
  SELECT o_custkey, CAST(o_orderdate AS DATE) AS day,
         CASE WHEN CAST(o_totalprice AS VARCHAR) NOT IN ('nan', '-nan') THEN o_totalprice END AS price
  FROM orders
)
SELECT CAST(c_custkey AS VARCHAR) AS customer_id, c_mktsegment AS market_segment, c_acctbal AS account_balance_usd,
       CAST(count(day) FILTER (day < DATE '2001-07-01') AS INTEGER) AS order_count,
       sum(price) FILTER (day < DATE '2001-07-01') AS total_spend,
       avg(price) FILTER (day < DATE '2001-07-01') AS avg_order_value,
       max(day) FILTER (day < DATE '2001-07-01') AS last_purchase_date,
       CAST(DATE '2001-07-01' - max(day) FILTER (day < DATE '2001-07-01') AS INTEGER) AS days_since_last_purchase,
       coalesce(sum(price) FILTER (day BETWEEN DATE '2001-07-01' AND DATE '2001-07-30'), 0) AS next_30d_spend,
       CAST(count(day) FILTER (day BETWEEN DATE '2001-07-01' AND DATE '2001-07-30') > 0 AS INTEGER) AS purchased_next_30d
FROM customer LEFT JOIN o ON o_custkey = c_custkey
GROUP BY c_custkey, c_mktsegment, c_acctbal
"""

_CURRENT_ROWS_SQL = """
SELECT '{name}' AS snapshot, trim(customer_id, ' ') AS customer_id, * EXCLUDE (customer_id)
FROM {name}_snapshot
WHERE NOT coalesce(days_since_last_purchase < 0, false) AND NOT coalesce(last_purchase_date > DATE '{cutoff}', false)
QUALIFY row_number() OVER (PARTITION BY trim(customer_id, ' ') ORDER BY record_updated_at DESC, customer_id) = 1
"""
CURRENT_ROWS_SQL = "\nUNION ALL\n".join(
    _CURRENT_ROWS_SQL.format(name=name, cutoff=cutoff)
    for name, cutoff in (("training", "2025-07-01"), ("scoring", "2026-01-01")))

# Attributes whose past values are kept.
HISTORY_COLUMNS = SNAPSHOT_SCHEMA.names[
    SNAPSHOT_SCHEMA.names.index("market_segment") : SNAPSHOT_SCHEMA.names.index("days_since_last_purchase") + 1]


def observations(deliveries: list[DataFrame]) -> DataFrame:
    """What was delivered about each customer at each time; of equal times the later delivery counts."""
    rows = None
    for number, delivery in enumerate(deliveries):
        part = delivery.select("customer_id", "record_updated_at", F.struct(*HISTORY_COLUMNS).alias("seen"),
                               F.lit(number).alias("delivery"))
        rows = part if rows is None else rows.unionByName(part)
    return rows.groupBy("customer_id", "record_updated_at").agg(F.max_by("seen", "delivery").alias("seen")).select(
        "customer_id", "seen.*", "record_updated_at")


def states(observed: DataFrame) -> DataFrame:
    """Runs of equal attributes of each customer, with the time from which and until which they held.

    Nulls equal nulls and NaN equals NaN. A return to earlier values is a state of its own.
    """
    in_time = Window.partitionBy("customer_id").orderBy("record_updated_at")
    seen = F.struct(*HISTORY_COLUMNS)
    changed = F.lag("record_updated_at").over(in_time).isNull() | ~seen.eqNullSafe(F.lag(seen).over(in_time))
    starts = observed.withColumn("changed", changed).where("changed").drop("changed")
    return starts.select("customer_id", *HISTORY_COLUMNS, F.col("record_updated_at").alias("valid_from"),
                         F.lead("record_updated_at").over(in_time).alias("valid_to"))


def audience(current: DataFrame, campaign: str, size: int | None, control_share: float) -> DataFrame:
    """The ``size`` customers with the highest scores, ties by id, each in the group 'contact' or 'control'.

    The group is a draw from a hash of campaign and customer, so no later score,
    size or partitioning moves a customer to the other group.
    """
    ranked = row_numbers(current.select("customer_id", "propensity_score"),
                         [F.col("propensity_score").desc(), F.col("customer_id").asc()])
    wanted = F.ceil(F.col("group_rows") / 10) if size is None else F.lit(size)
    draw = split_draw(f"campaign:{campaign}")
    return ranked.where(F.col("row_number") <= wanted).select(
        "customer_id", "propensity_score",
        F.when(draw < control_share, "control").otherwise("contact").alias("campaign_group"))


def campaign_table(campaign: str) -> str:
    """Table name of a campaign; names that need changing get a mark of their own."""
    plain = re.sub(r"[^a-z0-9_]", "_", campaign.lower())
    mark = "" if plain == campaign else f"_{zlib.crc32(campaign.encode()):08x}"
    return f"campaign_audience_{plain}{mark}"
