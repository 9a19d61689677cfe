"""Match completion events to the open events that shortly precede them."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grandstand.functions.dates import date_id, seconds_between, time_bucket_index
from grandstand.models.fact import GRAIN
from grandstand.models.staging import stage
from grandstand.operators.frames import collect_distinct_values
from grandstand.plans.batches import BatchJob
from grandstand.scratch import materialize
from grandstand.sources.schemas import EVENTS
from grandstand.sources.snapshot import Snapshot

MAX_TIME_TO_COMPLETE = timedelta(minutes=30)


class OpenToComplete(BatchJob):
    """Appends each open/completion pair exactly once, as soon as both events have arrived.

    The events are partitioned by day, and a micro-batch reads only partitions that could match.
    """

    MILESTONES, PAIRS = "milestones", "open_to_complete"
    MILESTONE_SCHEMA = (
        "event_id bigint, user_id bigint, session_id string, content_id bigint,"
        " event_ts timestamp, event_type string, date_id int"
    )

    def create_tables(self, snapshot: Snapshot) -> None:
        snapshot.create(
            self.MILESTONES, StructType.fromDDL(self.MILESTONE_SCHEMA), "date_id"
        )
        empty_df = snapshot.read(self.MILESTONES)
        snapshot.create(
            self.PAIRS, match_opens_to_completions(empty_df, empty_df).schema
        )

    def merge(self, snapshot: Snapshot, batch_df: DataFrame) -> None:
        new_events = materialize(
            stage(batch_df, EVENTS)
            .filter(
                F.col("event_type").isin("open", "complete") & F.isnotnull("session_id")
            )
            .select("event_id", *GRAIN, "event_ts", "event_type")
            .withColumn("date_id", date_id("event_ts"))
        )
        time_bounds = (
            F.col("event_ts") + sign * MAX_TIME_TO_COMPLETE for sign in (-1, 1)
        )
        candidate_days = new_events.select(
            F.explode(F.array(*map(date_id, time_bounds))).alias("day")
        )
        candidate_events = snapshot.read(
            self.MILESTONES, collect_distinct_values(candidate_days, "day")
        )
        stored_events = candidate_events.join(
            new_events.select(*GRAIN).distinct(), GRAIN, "semi"
        )
        new_open_pairs = match_opens_to_completions(
            new_events, stored_events.unionByName(new_events)
        )
        snapshot.append(
            self.PAIRS,
            new_open_pairs.union(match_opens_to_completions(stored_events, new_events)),
        )
        snapshot.append(self.MILESTONES, new_events)

    def result(self) -> DataFrame:
        return self.open().read(self.PAIRS)


def match_opens_to_completions(
    open_events: DataFrame, completion_events: DataFrame
) -> DataFrame:
    """Pair each open event with completions of the same interaction up to 30 minutes later.

    The join key includes a 30-minute time bucket, which spreads a skewed interaction across
    buckets and avoids comparing events that are far apart in time.
    """
    time_bucket = time_bucket_index("event_ts", MAX_TIME_TO_COMPLETE)
    opens = open_events.filter(F.col("event_type") == "open").select(
        *GRAIN,
        time_bucket.alias("slot"),
        F.col("event_id").alias("open_event_id"),
        F.col("event_ts").alias("open_ts"),
    )
    completions = completion_events.filter(F.col("event_type") == "complete").select(
        *GRAIN,
        F.explode(F.array(time_bucket - 1, time_bucket)).alias("slot"),
        F.col("event_id").alias("complete_event_id"),
        F.col("event_ts").alias("complete_ts"),
    )
    return (
        opens.join(completions, [*GRAIN, "slot"])
        .withColumn("elapsed_seconds", seconds_between("open_ts", "complete_ts"))
        .filter(
            F.col("elapsed_seconds").between(0, MAX_TIME_TO_COMPLETE.total_seconds())
        )
        .select(
            "open_event_id",
            "complete_event_id",
            "user_id",
            "content_id",
            "elapsed_seconds",
        )
    )
