"""Streaming jobs that consume unvalidated event feed messages."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grandstand.functions.dates import seconds_between
from grandstand.models.feed import (
    get_batch_high_water_marks,
    deduplicate_valid_messages,
    is_valid_message,
)
from grandstand.models.staging import stage
from grandstand.operators.copies import already_held
from grandstand.operators.frames import create_literal_df
from grandstand.operators.ranking import first_per_key
from grandstand.plans.batches import BatchJob
from grandstand.plans.incremental import LateEventFact
from grandstand.scratch import materialize
from grandstand.session import run_concurrently
from grandstand.sources.schemas import EVENT_FEED, EVENTS
from grandstand.sources.snapshot import Snapshot


def _deduplicate_messages(
    messages: DataFrame, snapshot: Snapshot, seen_table: str
) -> DataFrame:
    """Drop duplicate messages, including those already seen in an earlier micro-batch."""
    redelivered = snapshot.look_up(seen_table, messages)
    return materialize(messages.distinct().join(redelivered, "message_id", "left_anti"))


class EventIngest(BatchJob):
    """Appends new events, quarantines invalid messages, and logs every message's outcome.

    A message is `invalid` if a value is missing, a `replay` if its event is in `raw_events`, a
    `retry` if an earlier valid message contained the same event, and otherwise `accepted`.
    """

    EVENTS, QUARANTINE, OUTCOMES = "accepted_events", "quarantine", "outcomes"
    OUTCOME_SCHEMA = "message_id bigint, batch_no int, event_id bigint, outcome string"

    def __init__(self, root: str, raw_events: DataFrame) -> None:
        super().__init__(raw_events.sparkSession, root)
        self.raw_events = raw_events

    def create_tables(self, snapshot: Snapshot) -> None:
        snapshot.create(self.EVENTS, EVENTS.schema, bucket_by=["event_id"])
        snapshot.create(self.QUARANTINE, EVENT_FEED.schema)
        outcome_schema = StructType.fromDDL(self.OUTCOME_SCHEMA)
        snapshot.create(self.OUTCOMES, outcome_schema, bucket_by=["message_id"])

    def merge(self, snapshot: Snapshot, batch_df: DataFrame) -> None:
        messages = _deduplicate_messages(batch_df, snapshot, self.OUTCOMES)
        replayed_ids = already_held(
            self.raw_events.select("event_id"), messages, "event_id"
        )
        stored_ids = replayed_ids.withColumn("repeat", F.lit("replay")).union(
            snapshot.look_up(self.EVENTS, messages).select("event_id", F.lit("retry"))
        )
        first_messages = deduplicate_valid_messages(messages).select(
            "message_id", F.lit(True).alias("is_first")
        )
        outcome = F.coalesce(
            F.when(~is_valid_message(), "invalid"),
            F.col("repeat"),
            F.when(F.col("is_first"), "accepted").otherwise("retry"),
        )
        joined_df = messages.join(stored_ids, "event_id", "left")
        # Accepted events match twice once a reload copies them to the raw table; prefer "replay".
        deduped_df = first_per_key(
            joined_df, ["message_id"], [F.col("repeat") != "replay"]
        )
        classified_df = materialize(
            deduped_df.join(first_messages, "message_id", "left").withColumn(
                "outcome", outcome
            )
        )
        outputs = {
            self.EVENTS: classified_df.filter(F.col("outcome") == "accepted"),
            self.QUARANTINE: classified_df.filter(F.col("outcome") == "invalid"),
            self.OUTCOMES: classified_df,
        }
        run_concurrently(
            self.spark, lambda name: snapshot.append(name, outputs[name]), outputs
        )

    def result(self) -> DataFrame:
        return self.open().read(self.OUTCOMES)


class FeedFact(LateEventFact):
    """Builds the interaction fact table from scratch, using each event's first valid message."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(
            root, stage(create_literal_df(spark, [], EVENTS.schema), EVENTS)
        )

    def merge(self, snapshot: Snapshot, batch_df: DataFrame) -> None:
        super().merge(snapshot, stage(deduplicate_valid_messages(batch_df), EVENT_FEED))


class LatenessMonitor(BatchJob):
    """Reports event lateness per batch, and how many events a high-water mark would drop.

    A batch's high-water mark is the maximum event time of all lower-numbered batches. It is read
    from the stored reports, so it survives a restart. A batch split across micro-batches gets one
    stored row per micro-batch.
    """

    SEEN, REPORTS = "seen_messages", "reports"
    COUNTS = ("message_count", "behind_mark", "over_1h", "over_24h", "from_future")
    REPORT_SCHEMA = (
        "batch_no int, message_count bigint, mark_ts timestamp, behind_mark bigint, over_1h bigint,"
        " over_24h bigint, from_future bigint, oldest_event_ts timestamp, newest_event_ts timestamp"
    )

    def create_tables(self, snapshot: Snapshot) -> None:
        id_schema = StructType.fromDDL("message_id bigint")
        snapshot.create(self.SEEN, id_schema, bucket_by=["message_id"])
        snapshot.create(self.REPORTS, StructType.fromDDL(self.REPORT_SCHEMA))

    def merge(self, snapshot: Snapshot, batch_df: DataFrame) -> None:
        timestamped_df = batch_df.select(
            "message_id", "batch_no", "received_ts", "event_ts"
        ).dropna()
        messages = _deduplicate_messages(timestamped_df, snapshot, self.SEEN)
        snapshot.append(self.SEEN, messages)
        snapshot.append(
            self.REPORTS, _compute_lateness(messages, snapshot.read(self.REPORTS))
        )

    def result(self) -> DataFrame:
        partial_reports = self.open().read(self.REPORTS).drop("newest_event_ts")
        agg_exprs = [
            (F.sum if name in self.COUNTS else F.min)(name).alias(name)
            for name in partial_reports.columns[1:]
        ]
        return partial_reports.groupBy("batch_no").agg(*agg_exprs)


def _compute_lateness(messages: DataFrame, previous_reports: DataFrame) -> DataFrame:
    event_times = messages.select("batch_no", "event_ts")
    high_water_marks = get_batch_high_water_marks(
        event_times.union(previous_reports.select("batch_no", "newest_event_ts"))
    )
    delay = seconds_between("event_ts", "received_ts")
    return (
        messages.join(high_water_marks, "batch_no")
        .groupBy("batch_no", "mark_ts")
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(F.col("event_ts") <= F.col("mark_ts")).alias("behind_mark"),
            F.count_if(delay > timedelta(hours=1).total_seconds()).alias("over_1h"),
            F.count_if(delay > timedelta(hours=24).total_seconds()).alias("over_24h"),
            F.count_if(delay < 0).alias("from_future"),
            F.min("event_ts").alias("oldest_event_ts"),
            F.max("event_ts").alias("newest_event_ts"),
        )
    )
