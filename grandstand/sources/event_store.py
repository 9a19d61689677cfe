"""Raw event storage, partitioned by UTC event date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grandstand.functions.dates import date_id
from grandstand.operators.frames import create_literal_df
from grandstand.sources.compaction import (
    TARGET_FILE_BYTES,
    compact,
    get_partition_file_stats,
)
from grandstand.sources.schemas import EVENTS
from grandstand.sources.snapshot import Snapshot

EVENT_STORE_TABLE = f"raw/{EVENTS.name}"
EVENT_PARTITION_COLUMN = "event_date_id"


def with_date_partition(events_df: DataFrame) -> DataFrame:
    """Conform events to the raw schema and add the date partition column."""
    # A load with a null timestamp is rejected, but only after it has been written.
    event_date_id = F.coalesce(date_id("event_ts"), F.lit(0))
    return events_df.to(EVENTS.schema).withColumn(EVENT_PARTITION_COLUMN, event_date_id)


def append_events(events_df: DataFrame, root: str) -> None:
    """Append events to their date partitions as new files, without rewriting existing rows."""
    snapshot = Snapshot(events_df.sparkSession, root)
    partitioned_df = with_date_partition(events_df)
    if EVENT_STORE_TABLE not in snapshot:
        snapshot.create(
            EVENT_STORE_TABLE, partitioned_df.schema, EVENT_PARTITION_COLUMN
        )
    snapshot.append(EVENT_STORE_TABLE, partitioned_df)
    snapshot.commit()


def compact_events(
    spark: SparkSession, root: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact fragmented partitions and report daily event totals and before/after file counts."""
    stats_before = get_partition_file_stats(Snapshot(spark, root), EVENT_STORE_TABLE)
    compact(spark, root, EVENT_STORE_TABLE, target_bytes)
    snapshot = Snapshot(spark, root)
    stats_after = get_partition_file_stats(snapshot, EVENT_STORE_TABLE)
    file_counts_df = create_literal_df(
        spark,
        [
            (day, stats.writes, stats.files, stats_after[day].files)
            for day, stats in stats_before.items()
        ],
        f"{EVENT_PARTITION_COLUMN} int, write_count int, files_before bigint, files_after bigint",
    )
    aggregations = {
        "event_count": F.count("*"),
        "total_seconds": F.sum("time_spent_seconds"),
        "last_event_ts": F.max("event_ts"),
    }
    return (
        snapshot.read(EVENT_STORE_TABLE)
        .groupBy(EVENT_PARTITION_COLUMN, F.to_date("event_ts").alias("event_date"))
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .join(file_counts_df, EVENT_PARTITION_COLUMN)
        .select(
            "event_date", "write_count", *aggregations, "files_before", "files_after"
        )
    )
