"""Jobs that prepare customer snapshots: from raw orders, and from deliveries with repeated and late rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propspark.operators import customers
from propspark.operators.monitoring import latest_per_customer
from propspark.sources.schemas import SNAPSHOT_SCHEMA
from propspark.sources.tables import read_table, replace_table, schema_of

CUTOFFS = {"training": date(2025, 7, 1), "scoring": date(2026, 1, 1)}


def build_customer_snapshot(spark: SparkSession, data_dir: str, cutoff: date = date(2001, 7, 1)) -> DataFrame:
    """Orders summed to one labelled row per customer, as known before a cutoff day."""
    return customers.customer_snapshot(
        read_table(spark, data_dir, "customer"), read_table(spark, data_dir, "orders"), cutoff)


def clean_customer_snapshots(spark: SparkSession, data_dir: str, schema: str | None = None) -> DataFrame:
    """One current row per customer of both snapshots; rows that report later purchases are set aside.

    The result replaces the table ``current_customers``. Rejected rows, unchanged
    but for a first column that names their snapshot, replace ``rejected_customer_rows``.
    """
    kept, rejected = [], []
    for name, cutoff in CUTOFFS.items():
        rows = read_table(spark, data_dir, f"{name}_snapshot")
        late = customers.reports_later_purchase(cutoff)
        named = lambda df: df.select(F.lit(name).alias("snapshot"), "*")
        rejected.append(named(rows.where(late)))
        kept.append(named(customers.current_rows(rows.where(~late).select(*SNAPSHOT_SCHEMA.names))))
    schema = schema or schema_of(data_dir)
    replace_table(rejected[0].unionByName(rejected[1], allowMissingColumns=True), "rejected_customer_rows", schema)
    return replace_table(kept[0].unionByName(kept[1]), "current_customers", schema)


def customer_history(spark: SparkSession, data_dir: str, observed: DataFrame | None = None,
                     schema: str | None = None) -> DataFrame:
    """Every past state of each customer's attributes, with the time it held.

    Both snapshots are merged into what was observed before: pass
    ``spark.table("customer_observations")`` to go on from an earlier run. All
    observations are kept, because a late row can split a state. The result replaces
    the table ``customer_history``.
    """
    deliveries = [read_table(spark, data_dir, f"{name}_snapshot") for name in CUTOFFS]
    merged = customers.observations(([] if observed is None else [observed]) + deliveries)
    schema = schema or schema_of(data_dir)
    return replace_table(customers.states(replace_table(merged, "customer_observations", schema)),
                         "customer_history", schema)


def campaign_audience(spark: SparkSession, data_dir: str, campaign: str = "default", size: int | None = None,
                      control_share: float = 0.1, schema: str | None = None) -> DataFrame:
    """The customers a campaign contacts, highest scores first, and the random control group it leaves out.

    ``size`` is a tenth of all customers by default. The table
    ``campaign_audience_<campaign>`` keeps the result.
    """
    current = latest_per_customer(read_table(spark, data_dir, "propensity_predictions"))
    audience = customers.audience(current, campaign, size, control_share)
    return replace_table(audience, customers.campaign_table(campaign), schema or schema_of(data_dir))
