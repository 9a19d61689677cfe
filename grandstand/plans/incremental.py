"""Incremental updates for the fact table, the daily content mart and the content dimension."""

from collections.abc import Sequence
from functools import partial
from operator import call

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grandstand.analytics.measures import measures
from grandstand.functions.aggregates import sum_columns
from grandstand.functions.dates import date_id, month_id
from grandstand.models import fact
from grandstand.models.dimensions import build_content_dim
from grandstand.models.fact import FACT_TABLE, GRAIN
from grandstand.operators.copies import key_filter, split_by_filter
from grandstand.operators.frames import collect_distinct_values, join_null_safe
from grandstand.operators.ranking import first_per_key
from grandstand.plans.batches import BatchJob
from grandstand.scratch import materialize, scratch_scope
from grandstand.session import run_concurrently
from grandstand.sources.schemas import CONTENT, EVENTS
from grandstand.sources.snapshot import Snapshot
from grandstand.sources.upserts import KeyedTable

DAILY_SUMS = ("interactions", "total_seconds", "completions")
DAILY_MEASURES = ("interactions", "user_count", "total_seconds", "completions")

# The latest event time is committed with the fact table, so merges do not need to scan for it.
HIGH_WATER_MARK_KEY = "high_water_micros"


def advance_high_water(snapshot: Snapshot, events: DataFrame) -> DataFrame:
    """Build fact rows from staged events after the high-water mark, and advance the mark.

    Upserting only these rows loses data: events at or before the mark are ignored, and an
    interaction that spans batches is overwritten by its latest part. `LateEventFact` handles
    both cases.
    """
    high_water_mark = snapshot.marks[HIGH_WATER_MARK_KEY]
    new_events = fact.filter_after_high_water_mark(events, high_water_mark)
    snapshot.marks[HIGH_WATER_MARK_KEY] = max(
        high_water_mark, fact.get_high_water_micros(new_events, "event_ts")
    )
    return fact.build_interaction_fact(new_events)


def add_to_fact(snapshot: Snapshot, name: str, events: DataFrame) -> None:
    """Merge new staged events into a date-partitioned fact table, matching a full refresh.

    Only partitions that an interaction enters or leaves are rewritten. Late events affect many
    partitions but few rows in each, so a key filter lets unaffected rows skip the shuffle.
    """
    new_interactions = materialize(fact.interactions(events))
    if new_interactions.isEmpty():
        return
    new_key_filter = key_filter(new_interactions, GRAIN)
    candidates, _ = split_by_filter(snapshot.read(name), new_key_filter, GRAIN)
    matched = join_null_safe(candidates, new_interactions, GRAIN, "left_semi")
    date_ids = collect_distinct_values(
        matched.select("date_id").union(new_interactions.select("date_id")), "date_id"
    )
    candidates, unaffected = split_by_filter(
        snapshot.read(name, date_ids), new_key_filter, GRAIN
    )
    merged = fact.to_fact_schema(
        fact.merge_partial_interactions(candidates, new_interactions).hint(
            "rebalance", "date_id"
        )
    )
    snapshot.drop_folders(name, snapshot.folders(name, date_ids))
    snapshot.append(name, unaffected.unionByName(merged), rebalance=False)
    snapshot.marks[HIGH_WATER_MARK_KEY] = fact.get_high_water_micros(
        snapshot.read(name)
    )


class EventJob(BatchJob):
    """Base job that builds its tables from `history`, then merges batches of staged events."""

    TABLE: KeyedTable

    def __init__(self, root: str, history: DataFrame) -> None:
        super().__init__(history.sparkSession, root)
        self.history = history

    def result(self) -> DataFrame:
        return self.TABLE.read(self.open())


class HighWaterFact(EventJob):
    """Maintains the fact table with `advance_high_water`, which needs no lookup but loses data.

    Rows are matched on `content_session_id`, so rows without a session are always inserted.
    Matching on the key's three component columns is equivalent, and avoids skew from those rows.
    """

    TABLE = KeyedTable(FACT_TABLE, GRAIN, "date_id", nulls_match=False)

    def create_tables(self, snapshot: Snapshot) -> None:
        self.TABLE.replace(snapshot, fact.build_interaction_fact(self.history))
        snapshot.marks[HIGH_WATER_MARK_KEY] = fact.get_high_water_micros(
            self.history, "event_ts"
        )

    def merge(self, snapshot: Snapshot, batch_df: DataFrame) -> None:
        self.TABLE.upsert(snapshot, advance_high_water(snapshot, batch_df))


class ExactEventJob(EventJob):
    """Keeps interactions equal to a full refresh despite late, split or out-of-order batches.

    A batch must be deduplicated internally and against `history`, which
    `models.feed.get_accepted_events` ensures. If an event appears in several batches, the lowest
    batch number takes precedence.
    """

    TAKES_ANY_ORDER = True
    INTERACTIONS: KeyedTable
    COUNTED = KeyedTable("counted_events", ["event_id"], "date_id")

    def create_tables(self, snapshot: Snapshot) -> None:
        self.COUNTED.create(snapshot, _to_counted_events(self.history, F.lit(0)).schema)

    def restate(
        self, snapshot: Snapshot, batch_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Record a batch's events and return the affected interactions before and after it.

        New events are merged into the matching stored interactions. Interactions are recomputed
        from old events only when an event supersedes an already counted duplicate, because min
        and max aggregates cannot be retracted.
        """
        events = _to_counted_events(batch_df, F.col("batch_no"))
        counted_events = self.COUNTED.look_up(snapshot, events)
        existing_events = counted_events.select(
            "event_id", F.struct("*").alias("rival")
        )
        joined = events.join(existing_events, "event_id", "left")
        accepted = materialize(
            joined.filter("rival IS NULL OR batch_no < rival.batch_no")
        )
        new_events = accepted.drop("rival")
        superseded = accepted.filter("rival IS NOT NULL").select("rival.*")
        affected_keys = new_events.unionByName(superseded).select(*GRAIN).distinct()
        steps = [
            lambda: materialize(self.INTERACTIONS.look_up(snapshot, affected_keys)),
            superseded.isEmpty,
            partial(self.COUNTED.upsert, snapshot, new_events),
        ]
        before, is_insert_only, _ = run_concurrently(self.spark, call, steps)
        if is_insert_only:
            return before, fact.merge_partial_interactions(
                before, fact.interactions(new_events)
            )
        all_events = self.COUNTED.read(snapshot).unionByName(
            self.history, allowMissingColumns=True
        )
        affected_events = join_null_safe(all_events, affected_keys, GRAIN, "left_semi")
        return before, materialize(fact.interactions(affected_events))


def _to_counted_events(events: DataFrame, batch_no: Column) -> DataFrame:
    date_id_col = date_id("event_ts").alias("date_id")
    return events.select(*EVENTS.columns, batch_no.alias("batch_no"), date_id_col)


class LateEventFact(ExactEventJob):
    """Maintains the fact table by upserting only the interactions that each batch affects."""

    TABLE = INTERACTIONS = KeyedTable(FACT_TABLE, GRAIN, "date_id")

    def create_tables(self, snapshot: Snapshot) -> None:
        super().create_tables(snapshot)
        self.TABLE.replace(snapshot, fact.build_interaction_fact(self.history))

    def merge(self, snapshot: Snapshot, batch_df: DataFrame) -> None:
        before, after = self.restate(snapshot, batch_df)
        self.TABLE.upsert(snapshot, fact.to_fact_schema(after), remove=before)


class DailyContentMart(ExactEventJob):
    """Maintains daily metrics per content item, updating only the affected dates and items.

    Each mart row is adjusted by the delta of its affected interactions, which corrects both dates
    when a late event moves an interaction to another day. Interaction counts are also stored per
    date, item and user, so the distinct user count changes only when one goes to or from zero.
    """

    TABLE = KeyedTable("daily_content_mart", ["date_id", "content_id"], "date_id")
    VIEWERS = KeyedTable("daily_viewers", [*TABLE.keys, "user_id"], "date_id")
    INTERACTIONS = KeyedTable("interactions", GRAIN, "date_id")

    def create_tables(self, snapshot: Snapshot) -> None:
        super().create_tables(snapshot)
        with scratch_scope(self.spark):
            interactions = materialize(fact.interactions(self.history))
            initial_data = [
                (self.INTERACTIONS, interactions),
                (
                    self.VIEWERS,
                    interactions.groupBy(*self.VIEWERS.keys).agg(
                        *measures("interactions")
                    ),
                ),
                (
                    self.TABLE,
                    interactions.groupBy(*self.TABLE.keys).agg(
                        *measures(*DAILY_MEASURES)
                    ),
                ),
            ]
            writes = [
                partial(table.replace, snapshot, df) for table, df in initial_data
            ]
            run_concurrently(self.spark, call, writes)

    def merge(self, snapshot: Snapshot, batch_df: DataFrame) -> None:
        before, after = self.restate(snapshot, batch_df)
        deltas = materialize(_compute_deltas(before, after, self.VIEWERS.keys))
        is_affected_date = F.col("date_id").isin(
            collect_distinct_values(deltas, "date_id")
        )

        existing_viewers = self.VIEWERS.look_up(snapshot, deltas).filter(
            is_affected_date
        )
        old_count = F.coalesce("had", F.lit(0))
        new_count = old_count + F.col("interactions")
        viewers = materialize(
            deltas.join(
                existing_viewers.withColumnRenamed("interactions", "had"),
                self.VIEWERS.keys,
                "left",
            )
            .withColumn("has", new_count)
            .withColumn(
                "user_count",
                (new_count > 0).cast("long") - (old_count > 0).cast("long"),
            )
        )
        daily_totals = (
            self.TABLE.look_up(snapshot, deltas)
            .filter(is_affected_date)
            .unionByName(viewers.select(*self.TABLE.keys, *DAILY_MEASURES))
            .groupBy(*self.TABLE.keys)
            .agg(*sum_columns(*DAILY_MEASURES))
        )
        viewer_interactions = viewers.select(
            *self.VIEWERS.keys, F.col("has").alias("interactions")
        )
        updates = [
            (self.INTERACTIONS, after),
            (self.VIEWERS, viewer_interactions.filter("interactions > 0")),
            (self.TABLE, daily_totals.filter("interactions > 0")),
        ]
        upserts = [
            partial(table.upsert, snapshot, df, remove=before) for table, df in updates
        ]
        run_concurrently(self.spark, call, upserts)


def _compute_deltas(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the change in each additive measure per key, as `after` minus `before`."""
    signed = after.withColumn("sign", F.lit(1)).unionByName(
        before.withColumn("sign", F.lit(-1))
    )
    return (
        signed.groupBy(*keys, "sign")
        .agg(*measures(*DAILY_SUMS))
        .groupBy(*keys)
        .agg(*(F.sum(F.col("sign") * F.col(name)).alias(name) for name in DAILY_SUMS))
    )


class ContentDimension(BatchJob):
    """Upserts staged updates into the content dimension, keeping each item's latest version.

    Each item stores the timestamp and id of its latest update, so a late-arriving older update is
    ignored. Updates cluster on recent items, so the table is partitioned by publish month.
    """

    TAKES_ANY_ORDER = True
    TABLE = KeyedTable("content_dim", ["content_id"], "publish_month")
    VERSION = ("updated_ts", "update_id")

    def __init__(self, root: str, content: DataFrame) -> None:
        super().__init__(content.sparkSession, root)
        self.content = content

    def _stored_form(self, items: DataFrame) -> DataFrame:
        publish_month = F.coalesce(month_id("publish_ts"), F.lit(0)).alias(
            "publish_month"
        )
        return build_content_dim(
            items.select(*CONTENT.columns, *self.VERSION, publish_month)
        )

    def create_tables(self, snapshot: Snapshot) -> None:
        initial_content = self.content.withColumns(
            {
                "updated_ts": F.lit(None).cast("timestamp"),
                "update_id": F.lit(None).cast("bigint"),
            }
        )
        self.TABLE.replace(snapshot, self._stored_form(initial_content))

    def merge(self, snapshot: Snapshot, batch_df: DataFrame) -> None:
        updates = self._stored_form(
            batch_df.dropna(subset=["content_id", "updated_ts"])
        )
        latest_updates = materialize(self._latest(updates))
        existing_items = self.TABLE.look_up(snapshot, latest_updates)
        self.TABLE.upsert(
            snapshot, self._latest(existing_items.unionByName(latest_updates))
        )

    def _latest(self, versions: DataFrame) -> DataFrame:
        return first_per_key(
            versions, ["content_id"], [*map(F.desc_nulls_last, self.VERSION)]
        )

    def result(self) -> DataFrame:
        return self.TABLE.read(self.open()).drop("update_id", "publish_month")
