"""A SparkSession configured the way the library's jobs expect.

On a cluster the session normally comes from the platform; this helper is for
local runs and tests. It enables adaptive execution (runtime re-planning,
partition coalescing, skew-join splitting), pins the session time zone to
UTC and keeps the web UI off.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

TUNED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (per-customer best rows, store/customer pairs) lives in
    # RocksDB on local disk instead of executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(
    cores: int = 8,
    *,
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    warehouse_dir: str | None = None,
    driver_memory: str = "8g",
    app_name: str = "propspark",
) -> SparkSession:
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", driver_memory)
    )
    for key, value in TUNED_CONF.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if warehouse_dir:
        builder = builder.config("spark.sql.warehouse.dir", warehouse_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
