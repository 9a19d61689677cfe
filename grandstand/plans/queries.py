"""End-to-end jobs that read input tables from a folder and write to a scratch folder."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grandstand.models.fact import build_interaction_fact
from grandstand.models.feed import get_accepted_events, get_accepted_messages
from grandstand.models.star import Star
from grandstand.operators.frames import collect_distinct_values
from grandstand.plans import catalog, deliveries, incremental, retention, run
from grandstand.plans.warehouse import Warehouse
from grandstand.quality.audits import find_fact_drift
from grandstand.scratch import materialize, scratch_folder
from grandstand.sources import event_store
from grandstand.sources.parquet import read_raw_tables, read_table
from grandstand.sources.schemas import (
    CONTENT_UPDATES,
    EVENT_FEED,
    EVENTS,
    LANDING_RECORDS,
)


def _create_warehouse_and_read_records(
    spark: SparkSession, folder: str
) -> tuple[Warehouse, DataFrame]:
    records = read_table(spark, folder, LANDING_RECORDS)
    return Warehouse(spark, scratch_folder(spark, "warehouse")), records


def _read_history_and_batches(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    history = Star.from_folder(spark, folder).events
    return history, materialize(
        get_accepted_events(read_table(spark, folder, EVENT_FEED), history)
    )


def marts_build(spark: SparkSession, folder: str) -> DataFrame:
    """Publish six staging views and ten mart tables from the raw tables, and summarize each."""
    raw_tables = read_raw_tables(spark, folder)
    warehouse = Warehouse(
        spark, scratch_folder(spark, "warehouse"), external_raw=raw_tables
    )
    run.build_models(warehouse)
    return run.summarize_models(warehouse)


def raw_snapshot_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load each landed delivery atomically and report the outcome per table."""
    return deliveries.load_deliveries(
        *_create_warehouse_and_read_records(spark, folder)
    )


def fact_refresh_after_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Report the interactions that a raw table reload removed, added, changed or left unchanged."""
    return deliveries.diff_fact_after_reload(
        *_create_warehouse_and_read_records(spark, folder)
    )


def gated_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Run write-audit-publish on each delivery, publishing only those that pass every check."""
    return deliveries.publish_deliveries(
        *_create_warehouse_and_read_records(spark, folder)
    )


def fact_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed by high-water mark and return the fact table.

    This drops late events and truncates interactions that span batches.
    """
    history, batches = _read_history_and_batches(spark, folder)
    return incremental.HighWaterFact(scratch_folder(spark, "fact"), history).catch_up(
        batches
    )


def fact_late_event_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed batch by batch without data loss and return the fact table."""
    history, batches = _read_history_and_batches(spark, folder)
    return incremental.LateEventFact(scratch_folder(spark, "fact"), history).catch_up(
        batches
    )


def incremental_drift_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the interactions that a high-water mark merge drops or truncates."""
    history, batches = _read_history_and_batches(spark, folder)
    incremental_fact = incremental.HighWaterFact(
        scratch_folder(spark, "fact"), history
    ).catch_up(batches)
    return find_fact_drift(
        build_interaction_fact(history.union(batches.select(*history.columns))),
        incremental_fact,
    )


def daily_content_mart_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily metrics per item, updated incrementally for the dates that the feed affects."""
    history, batches = _read_history_and_batches(spark, folder)
    return incremental.DailyContentMart(
        scratch_folder(spark, "mart"), history
    ).catch_up(batches)


def content_dim_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert every batch of new and updated items and return the content dimension."""
    star = Star.from_folder(spark, folder)
    job = incremental.ContentDimension(scratch_folder(spark, "content"), star.content)
    return job.catch_up(star.staged(CONTENT_UPDATES))


def event_store_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Partition the events by date, append each feed batch, and compact fragmented partitions."""
    events = read_table(spark, folder, EVENTS)
    root = scratch_folder(spark, "events")
    accepted = materialize(
        get_accepted_messages(read_table(spark, folder, EVENT_FEED), events)
    )
    event_store.append_events(events, root)
    for batch_no in collect_distinct_values(accepted, "batch_no"):
        event_store.append_events(accepted.filter(F.col("batch_no") == batch_no), root)
    return event_store.compact_events(spark, root)


def warehouse_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Publish catalog tables with descriptions and statistics, and return the data dictionary."""
    prefix = f"site_{uuid4().hex[:12]}_"
    warehouse = Warehouse(
        spark, scratch_folder(spark, "warehouse"), catalog_prefix=prefix
    )
    warehouse.load(read_raw_tables(spark, folder), checked=True)
    warehouse.build()
    warehouse.publish()
    return catalog.build_data_dictionary(spark, prefix)


def warehouse_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Republish the warehouse after every feed batch and report which runs are retained."""
    raw_tables = read_raw_tables(spark, folder)
    feed = read_table(spark, folder, EVENT_FEED)
    accepted = materialize(get_accepted_messages(feed, raw_tables[EVENTS]))
    batches = [
        accepted.filter(F.col("batch_no") == batch_no).select(*EVENTS.columns)
        for batch_no in collect_distinct_values(feed, "batch_no")
    ]
    return retention.publish_runs(
        spark, scratch_folder(spark, "warehouse"), [raw_tables], batches
    )
