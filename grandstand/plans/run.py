"""The nightly pipeline: load six CSV files, then build and validate the marts."""

import logging
import time
from collections.abc import Callable, Iterable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grandstand.errors import DataError
from grandstand.models.marts import LAYERS, MARTS
from grandstand.operators.frames import union_all
from grandstand.plans.warehouse import CHECK_REPORT_TABLE, Warehouse
from grandstand.quality.gate import require_checks_passed
from grandstand.scratch import scratch_scope
from grandstand.sources.csv_files import read_csv_tables, reporting_malformed_records

logger = logging.getLogger(__name__)

RETRY_DELAY_SECONDS = 120


def run_warehouse(
    spark: SparkSession,
    csv_folder: str,
    root: str,
    *,
    catalog_prefix: str | None = None,
    raise_on_failed_check: bool = True,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Load the CSV files, rebuild and check all models, and return the `summarize_run` report.

    Each step publishes only on completion, so an interrupted run can safely be restarted.
    Checks run after publishing, so failed checks do not roll back the marts. To check before
    publishing, see `deliveries.publish_deliveries`.
    """
    warehouse = Warehouse(spark, root, catalog_prefix=catalog_prefix)

    def load() -> None:
        with reporting_malformed_records():
            warehouse.load(read_csv_tables(spark, csv_folder))

    _with_retry(warehouse, warehouse.ensure_raw_tables, retry_delay_seconds)
    for step in (load, warehouse.build, warehouse.check):
        publish_step(warehouse, step, retry_delay_seconds)
    _with_retry(warehouse, warehouse.create_session_views, retry_delay_seconds)
    if raise_on_failed_check:
        require_checks_passed(warehouse.snapshot.read(CHECK_REPORT_TABLE))
    return summarize_run(warehouse)


def publish_step(
    warehouse: Warehouse, step: Callable, retry_delay_seconds: float
) -> None:
    """Run one step and publish its output. Steps overwrite whole tables, so they are idempotent."""

    @wraps(step)
    def run_and_publish() -> None:
        with scratch_scope(warehouse.spark):
            step()
        warehouse.publish()

    _with_retry(warehouse, run_and_publish, retry_delay_seconds)


def _with_retry(warehouse: Warehouse, action: Callable, delay_seconds: float) -> None:
    """Run `action`, retrying once from the published state on any error except `DataError`."""
    try:
        action()
    except DataError:
        raise
    except Exception:
        logger.exception("Step %s failed and is tried once more", action.__name__)
        time.sleep(delay_seconds)
        warehouse.discard()
        action()


def build_models(warehouse: Warehouse, models: Iterable[str] | None = None) -> None:
    """Rebuild and publish the selected models (all by default), leaving the rest unchanged."""
    warehouse.build(models)
    warehouse.publish()
    warehouse.create_session_views()


def summarize_run(warehouse: Warehouse) -> DataFrame:
    """Return row, check and failed check counts per table and view, with the overall run status."""
    table_counts = union_all(
        warehouse.row_counts(layer).withColumn("layer", F.lit(layer))
        for layer in LAYERS
    )
    report = warehouse.snapshot.read(CHECK_REPORT_TABLE)
    check_counts = report.groupBy("table_name").agg(
        F.count("*").cast("int").alias("check_count"),
        F.count_if(~F.col("passed")).cast("int").alias("failed_checks"),
    )
    return (
        table_counts.join(check_counts, "table_name", "left")
        .fillna(0)
        .select("layer", "table_name", "row_count", "check_count", "failed_checks")
        .withColumn("run_passed", report.agg(F.every("passed")).scalar())
    )


def summarize_models(warehouse: Warehouse) -> DataFrame:
    """Read back every staging view and mart and return its row, column and null counts."""

    def profile_model(name: str, df: DataFrame) -> DataFrame:
        layer, materialization = (
            ("marts", "table") if name in MARTS else ("staging", "view")
        )
        nulls_per_row = sum(F.isnull(column).cast("int") for column in df.columns)
        return df.agg(
            F.lit(name).alias("model_name"),
            F.lit(layer).alias("layer"),
            F.lit(materialization).alias("materialized_as"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            F.coalesce(F.sum(nulls_per_row), F.lit(0)).alias("null_cells"),
        )

    return union_all(profile_model(name, df) for name, df in warehouse.models().items())
