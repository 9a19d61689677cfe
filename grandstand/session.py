"""Spark session configuration and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Days, weeks and hashed timestamps are all defined in UTC.
    "spark.sql.session.timeZone": "UTC",
    # A sum that overflows its column type must fail the job instead of wrapping around.
    "spark.sql.ansi.enabled": "true",
}

# Applied only to settings the caller has not configured.
DEFAULT_TUNING = {
    # The default timestamp encoding has no usable statistics, so time filters could not skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Joins on user, session and item rely on AQE splitting skewed partitions at runtime.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skew is detected by compressed size, and rows sharing a key compress far better than others.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Spark renders the plan as text for its listeners on every AQE plan update.
    "spark.sql.ui.explainMode": "simple",
    # Recording a Python call site for every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every batch reuses the same plans, which exceed the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("grandstand")
    if master:
        builder = builder.master(master)
    return configure(
        builder.config(map=STARTUP_SETTINGS | (settings or {})).getOrCreate()
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings required for correctness, and tuning defaults for any unset options."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    # By default, partition discovery launches one task per daily partition of a table.
    num_cores = spark.sparkContext.defaultParallelism
    discovery_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores
    }
    for name, value in (DEFAULT_TUNING | discovery_settings).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_bulk_codec(spark: SparkSession) -> str:
    """Return the Parquet codec for large datasets: the configured one, or Zstandard if unset."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Call `action` on each item in a thread pool, so small jobs do not queue behind large ones."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
