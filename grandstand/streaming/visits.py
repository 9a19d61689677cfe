"""Sessionize user events into visits by inactivity gap, independently of session ids."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grandstand.functions.aggregates import sum_columns
from grandstand.functions.dates import date_id, time_bucket_index
from grandstand.models.staging import stage
from grandstand.plans.batches import BatchJob
from grandstand.scratch import materialize
from grandstand.sources.schemas import EVENTS
from grandstand.sources.snapshot import Snapshot
from grandstand.sources.upserts import KeyedTable

# A gap between events longer than this starts a new visit.
INACTIVITY_GAP = timedelta(minutes=30)


class Visits(BatchJob):
    """Maintains one row per visit. A late-arriving event may extend a visit or merge two."""

    TABLE = KeyedTable("visits", ["user_id", "visit_start"], "end_date_id")
    SCHEMA = (
        "user_id bigint, visit_start timestamp, visit_end timestamp, event_count bigint,"
        " total_seconds bigint, blank_session_events bigint, end_date_id int"
    )

    def create_tables(self, snapshot: Snapshot) -> None:
        self.TABLE.create(snapshot, StructType.fromDDL(self.SCHEMA))

    def merge(self, snapshot: Snapshot, batch_df: DataFrame) -> None:
        fragments = materialize(build_visit_fragments(stage(batch_df, EVENTS)))
        user_bounds = fragments.groupBy("user_id").agg(
            (F.min("visit_start") - INACTIVITY_GAP).alias("reach_start"),
            (F.max("visit_end") + INACTIVITY_GAP).alias("reach_end"),
        )
        min_date_id = fragments.agg(
            date_id(F.min("visit_start") - INACTIVITY_GAP)
        ).first()[0]
        existing_visits = self.TABLE.read(snapshot).filter(
            F.col("end_date_id") >= min_date_id
        )
        affected_visits = materialize(
            existing_visits.join(user_bounds, "user_id")
            .filter("visit_end >= reach_start AND visit_start <= reach_end")
            .select(*existing_visits.columns)
        )
        visits = merge_fragments(
            affected_visits.drop("end_date_id").unionByName(fragments)
        )
        updates = visits.withColumn("end_date_id", date_id("visit_end"))
        self.TABLE.upsert(snapshot, updates, remove=affected_visits)

    def result(self) -> DataFrame:
        return self.TABLE.read(self.open()).drop("end_date_id")


def build_visit_fragments(events: DataFrame) -> DataFrame:
    """Pre-aggregate each user's events into time buckets of length INACTIVITY_GAP.

    Events in the same bucket always belong to the same visit, so a plain aggregation is enough.
    It reduces even the most active user to at most two rows per hour.
    """
    event_fragments = events.select(
        "user_id",
        time_bucket_index("event_ts", INACTIVITY_GAP).alias("part"),
        F.col("event_ts").alias("visit_start"),
        F.col("event_ts").alias("visit_end"),
        F.lit(1).alias("event_count"),
        F.col("time_spent_seconds").alias("total_seconds"),
        F.isnull("session_id").cast("int").alias("blank_session_events"),
    )
    return _combine_parts(event_fragments)


def merge_fragments(fragments: DataFrame) -> DataFrame:
    """Merge each user's fragments or visits that overlap or are at most INACTIVITY_GAP apart."""
    window = Window.partitionBy("user_id").orderBy("visit_start")
    prev_end = F.max("visit_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = fragments.withColumn(
        "after_pause", F.col("visit_start") > prev_end + INACTIVITY_GAP
    )
    return _combine_parts(
        flagged.withColumn("part", F.count_if("after_pause").over(window))
    )


def _combine_parts(fragments: DataFrame) -> DataFrame:
    combined = fragments.groupBy("user_id", "part").agg(
        F.min("visit_start").alias("visit_start"),
        F.max("visit_end").alias("visit_end"),
        *sum_columns("event_count", "total_seconds", "blank_session_events"),
    )
    return combined.drop("part")
