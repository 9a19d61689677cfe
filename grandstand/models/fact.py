"""The interaction fact table, with one row per user, session and content item."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grandstand.functions.dates import date_id
from grandstand.functions.keys import interaction_key
from grandstand.operators.frames import join_null_safe, union_all

FACT_TABLE = "user_content_interaction_fact"
GRAIN = ["user_id", "session_id", "content_id"]

# The high-water mark of an empty fact table.
INITIAL_HIGH_WATER_MARK = "1900-01-01 00:00:00"

# Maps each measure to its aggregate function and source event column. All use min, max or sum,
# so the same function can also merge partial aggregates.
MEASURES = {
    "first_event_ts": (F.min, "event_ts"),
    "last_event_ts": (F.max, "event_ts"),
    "time_spent_seconds": (F.sum, "time_spent_seconds"),
    "scroll_count": (F.sum, "scroll_count"),
    "completion_pct_max": (F.max, "completion_pct"),
    "completed_flag": (F.max, "completed_flag"),
    "live_game_flag": (F.max, "live_game_flag"),
    "major_tournament_flag": (F.max, "major_tournament_flag"),
}


def interactions(events: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate staged events by the fact grain and `extra_keys`, using 64-bit sums.

    No events are filtered out. An interaction's `date_id` is the date of its first event.
    """
    measures = [
        agg_func(source).alias(name) for name, (agg_func, source) in MEASURES.items()
    ]
    return _with_date_id(events.groupBy(*GRAIN, *extra_keys).agg(*measures))


def merge_partial_interactions(*partials: DataFrame) -> DataFrame:
    """Merge partial interactions as if their events had been aggregated together."""
    combined = union_all(partial.select(*GRAIN, *MEASURES) for partial in partials)
    measures = [agg_func(name).alias(name) for name, (agg_func, _) in MEASURES.items()]
    return _with_date_id(combined.groupBy(*GRAIN).agg(*measures))


def _with_date_id(aggregated: DataFrame) -> DataFrame:
    return aggregated.withColumn("date_id", date_id("first_event_ts"))


def to_fact_schema(aggregated: DataFrame) -> DataFrame:
    """Add the interaction key and cast to the fact schema. Fails if a sum overflows 32 bits."""
    return aggregated.select(
        interaction_key().alias("content_session_id"),
        *GRAIN,
        "first_event_ts",
        "last_event_ts",
        F.col("last_event_ts").alias("max_event_ts"),
        "date_id",
        F.col("time_spent_seconds").cast("int"),
        F.col("scroll_count").cast("int"),
        "completion_pct_max",
        "completed_flag",
        "live_game_flag",
        "major_tournament_flag",
    )


def build_interaction_fact(events: DataFrame) -> DataFrame:
    """Build the fact table from staged events with a single shuffle."""
    return to_fact_schema(interactions(events))


def get_high_water_mark(
    df: DataFrame, timestamp_col: str = "max_event_ts"
) -> DataFrame:
    """Return one row with `mark_ts`, the latest event time in a fact table or its source events."""
    initial_mark = F.lit(INITIAL_HIGH_WATER_MARK).cast("timestamp")
    return df.agg(F.coalesce(F.max(timestamp_col), initial_mark).alias("mark_ts"))


def get_high_water_micros(df: DataFrame, timestamp_col: str = "max_event_ts") -> int:
    """Return the high-water mark in epoch microseconds, the format stored in commits."""
    return (
        get_high_water_mark(df, timestamp_col)
        .select(F.unix_micros("mark_ts"))
        .first()[0]
    )


def filter_after_high_water_mark(
    events: DataFrame, high_water_micros: int
) -> DataFrame:
    """Keep events strictly after the high-water mark, using a literal for predicate pushdown."""
    return events.filter(
        F.col("event_ts") > F.timestamp_micros(F.lit(high_water_micros))
    )


def compare_facts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two fact snapshots by interaction, returning the rows as `before` and `after` structs.

    `change_kind` is `removed`, `added`, `changed` or `same`.
    """
    joined = join_null_safe(
        before.select(*GRAIN, F.struct(*before.columns).alias("before")),
        after.select(*GRAIN, F.struct(*before.columns).alias("after")),
        GRAIN,
        "full",
    )
    change_kind = (
        F.when(F.isnull("after"), "removed")
        .when(F.isnull("before"), "added")
        .when(F.col("before") == F.col("after"), "same")
        .otherwise("changed")
    )
    return joined.withColumn("change_kind", change_kind)


def is_completed() -> Column:
    """Return whether an event or interaction was completed. The flag is not always 0 or 1."""
    return F.col("completed_flag") > 0
