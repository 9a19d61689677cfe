"""Streaming event-time aggregations. Sums are order-independent, so late events are safe."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grandstand.functions.aggregates import sum_columns
from grandstand.functions.dates import date_id, time_bucket_start
from grandstand.models.staging import stage
from grandstand.operators.frames import collect_distinct_values
from grandstand.operators.ranking import top_k
from grandstand.plans.batches import BatchJob
from grandstand.scratch import materialize
from grandstand.sources.schemas import EVENTS
from grandstand.sources.snapshot import Snapshot
from grandstand.sources.upserts import KeyedTable


class PlatformHourly(BatchJob):
    """Maintains totals of events, seconds, scrolls and live events per clock hour and platform.

    Events are pre-aggregated per session before joining to the staged `sessions`. This limits
    skew, since even a hot session contributes only one row per hour to the join.
    """

    TABLE = KeyedTable("platform_hourly", ["hour_start", "platform_type"])
    SCHEMA = (
        "hour_start timestamp, platform_type string, event_count bigint, total_seconds bigint,"
        " total_scrolls bigint, live_events bigint"
    )

    def __init__(self, root: str, sessions: DataFrame) -> None:
        super().__init__(sessions.sparkSession, root)
        self.sessions = sessions

    def create_tables(self, snapshot: Snapshot) -> None:
        self.TABLE.create(snapshot, StructType.fromDDL(self.SCHEMA))

    def merge(self, snapshot: Snapshot, batch_df: DataFrame) -> None:
        measures = {
            "event_count": F.count("*"),
            "total_seconds": F.sum("time_spent_seconds"),
            "total_scrolls": F.sum("scroll_count"),
            "live_events": F.count_if(F.col("live_game_flag") > 0),
        }
        session_totals = materialize(
            stage(batch_df, EVENTS)
            .groupBy(
                time_bucket_start("event_ts", timedelta(hours=1)).alias("hour_start"),
                "session_id",
            )
            .agg(*(expr.alias(name) for name, expr in measures.items()))
        )
        sessions = self.sessions.select("session_id", "platform_type")
        batch_totals = materialize(
            session_totals.join(sessions, "session_id", "left")
            .groupBy(*self.TABLE.keys)
            .agg(*sum_columns(*measures))
        )
        partial_totals = self.TABLE.look_up(snapshot, batch_totals).unionByName(
            batch_totals
        )
        self.TABLE.upsert(
            snapshot,
            partial_totals.groupBy(*self.TABLE.keys).agg(*sum_columns(*measures)),
        )

    def result(self) -> DataFrame:
        return self.TABLE.read(self.open())


class TrendingContent(BatchJob):
    """Ranks the top content items by time spent in a sliding window.

    A late event can move any item into the top ranks, so totals are stored for all items, per
    slide interval rather than per window. Only windows affected by a micro-batch are re-ranked.
    """

    WINDOW, SLIDE, LEADERS = timedelta(hours=1), timedelta(minutes=15), 5
    SLOTS = "slot_totals"
    RANKING = KeyedTable("trending_content", ["window_start"])

    def create_tables(self, snapshot: Snapshot) -> None:
        totals_ddl = "content_id bigint, total_seconds bigint, event_count bigint"
        time_bucket_ddl = f"slot_start timestamp, {totals_ddl}, date_id int"
        ranking_ddl = f"window_start timestamp, window_rank int, {totals_ddl}"
        snapshot.create(self.SLOTS, StructType.fromDDL(time_bucket_ddl), "date_id")
        self.RANKING.create(snapshot, StructType.fromDDL(ranking_ddl))

    def merge(self, snapshot: Snapshot, batch_df: DataFrame) -> None:
        batch_totals = materialize(
            batch_df.groupBy(
                time_bucket_start("event_ts", self.SLIDE).alias("slot_start"),
                "content_id",
            )
            .agg(
                F.sum("time_spent_seconds").alias("total_seconds"),
                F.count("*").alias("event_count"),
            )
            .withColumn("date_id", date_id("slot_start"))
        )
        snapshot.append(self.SLOTS, batch_totals)
        affected_windows = materialize(
            self._by_window(batch_totals).select("window_start").distinct()
        )
        self.RANKING.upsert(snapshot, self._leaders(snapshot, affected_windows))

    def _leaders(self, snapshot: Snapshot, windows: DataFrame) -> DataFrame:
        """Return the top items in the given windows, reading only the partitions they span."""
        last_bucket_start = F.col("window_start") + (self.WINDOW - self.SLIDE)
        days = F.explode(F.array(date_id("window_start"), date_id(last_bucket_start)))
        bucket_totals = snapshot.read(
            self.SLOTS,
            collect_distinct_values(windows.select(days.alias("day")), "day"),
        )
        window_totals = (
            self._by_window(bucket_totals)
            .join(windows, "window_start")
            .groupBy("window_start", "content_id")
            .agg(*sum_columns("total_seconds", "event_count"))
        )
        order_by = [F.desc("total_seconds"), "content_id"]
        return top_k(
            window_totals, ["window_start"], order_by, self.LEADERS, "window_rank"
        )

    def _by_window(self, bucket_totals: DataFrame) -> DataFrame:
        """Explode each row into one row per sliding window that contains its time bucket."""
        earliest_start = F.col("slot_start") - (self.WINDOW - self.SLIDE)
        window_starts = F.sequence(
            earliest_start, F.col("slot_start"), F.lit(self.SLIDE)
        )
        return bucket_totals.withColumn("window_start", F.explode(window_starts))

    def result(self) -> DataFrame:
        return self.RANKING.read(self.open())
