"""Engagement by platform, geography, content type, time period and session."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grandstand.analytics.measures import (
    ROLLUP_MASK_COLUMN,
    STANDARD_MEASURES,
    measures,
    aggregate_grouping_sets,
)
from grandstand.functions.dates import GRAINS, period_start
from grandstand.models.dimensions import GEO_COLUMNS
from grandstand.models.fact import GRAIN
from grandstand.models.staging import CONSUMPTION_EVENT_TYPES
from grandstand.models.star import Star
from grandstand.operators.frames import join_null_safe
from grandstand.scratch import materialize

CUBE_DIMENSIONS = ("platform_type", "country", "content_type", "marketing_channel")
GEO_LEVELS = {0b000: "city", 0b001: "state", 0b011: "country", 0b111: "total"}
CALENDAR_GRAINS = {0b011: "day", 0b101: "week", 0b110: "month"}


def aggregate_by_platform(star: Star) -> DataFrame:
    """Aggregate the standard measures by platform, grouping unknown platforms under null."""
    platform = F.col("platform_type").alias("platform_id")
    return (
        star.interactions_with("platform_type")
        .groupBy(platform)
        .agg(*measures(*STANDARD_MEASURES))
    )


def aggregate_by_content_type(star: Star) -> DataFrame:
    """Aggregate the standard measures and mean completion percentage by content type."""
    return (
        star.interactions_with("content_type")
        .groupBy(F.col("content_type").alias("content_type_id"))
        .agg(*measures(*STANDARD_MEASURES, "mean_completion_pct"))
    )


def aggregate_by_geo(star: Star) -> DataFrame:
    """Roll up the standard measures by city, state and country, with a grand total.

    As in `geo_dim`, a session without a country has no location: all geo columns are null.
    """
    with_geo = star.interactions_with(*GEO_COLUMNS).withColumns(
        {col: F.when(F.isnotnull("country"), F.col(col)) for col in GEO_COLUMNS}
    )
    totals = aggregate_grouping_sets(
        with_geo, GEO_COLUMNS, GEO_LEVELS, of_session=GEO_COLUMNS
    )
    return totals.select(
        _rollup_mask_label(GEO_LEVELS).alias("geo_level"),
        *GEO_COLUMNS,
        *STANDARD_MEASURES,
    )


def aggregate_by_period(interactions: DataFrame) -> DataFrame:
    """Aggregate the standard measures by the day, week and month of `first_event_ts`."""
    period_starts = {grain: period_start("first_event_ts", grain) for grain in GRAINS}
    return aggregate_grouping_sets(
        interactions.withColumns(period_starts), GRAINS, CALENDAR_GRAINS
    ).select(
        _rollup_mask_label(CALENDAR_GRAINS).alias("grain"),
        F.coalesce(*GRAINS).alias("period_start"),
        *STANDARD_MEASURES,
    )


def _rollup_mask_label(labels: dict[int, str]) -> Column:
    return F.map_from_arrays(F.lit(list(labels)), F.lit(list(labels.values())))[
        F.col(ROLLUP_MASK_COLUMN)
    ]


def build_engagement_cube(star: Star) -> DataFrame:
    """Build a cube of the standard measures over platform, country, content type and channel."""
    return aggregate_grouping_sets(
        star.interactions_with(*CUBE_DIMENSIONS),
        CUBE_DIMENSIONS,
        masks=range(2 ** len(CUBE_DIMENSIONS)),
        of_session=("platform_type", "country"),
        of_user=("marketing_channel",),
    )


def daily_interactions(interactions: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Count interactions for each day in the date dimension, filling missing days with zero."""
    counts = interactions.groupBy("date_id").agg(*measures("interactions"))
    return date_dim.select("date_id", "date").join(counts, "date_id", "left").fillna(0)


def summarise_sessions(interactions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return items, time spent, completions and time span per session, keeping empty sessions."""
    measure_names = ("item_count", "total_seconds", "completions")
    activity = interactions.groupBy("session_id").agg(
        *measures(*measure_names),
        F.min("first_event_ts").alias("first_event_ts"),
        F.max("last_event_ts").alias("last_event_ts"),
    )
    session_users = sessions.select("session_id", "user_id")
    return session_users.join(activity, "session_id", "left").fillna(
        0, subset=measure_names
    )


def build_completion_funnel(star: Star) -> DataFrame:
    """Count opened, consumed and completed interactions by content type and platform.

    An interaction completes the funnel if it has a consumption event between its first open and
    its last completion. The first and last consumption events are almost always enough to decide
    this. Only interactions where they fall on opposite sides of that interval are joined back to
    the events.
    """
    is_consumption = F.col("event_type").isin(*CONSUMPTION_EVENT_TYPES)
    spans = materialize(
        star.events.groupBy(*GRAIN).agg(
            F.min(F.when(F.col("event_type") == "open", F.col("event_ts"))).alias(
                "open"
            ),
            F.min(F.when(is_consumption, F.col("event_ts"))).alias("first_use"),
            F.max(F.when(is_consumption, F.col("event_ts"))).alias("last_use"),
            F.max(F.when(F.col("event_type") == "complete", F.col("event_ts"))).alias(
                "complete"
            ),
        )
    )

    def is_within_span(ts_col: str) -> Column:
        return F.col(ts_col).between(F.col("open"), F.col("complete"))

    funnel_steps = {
        "interactions": F.lit(True),
        "opened": F.isnotnull("open"),
        "consumed": F.col("last_use") >= F.col("open"),
        "completed": is_within_span("first_use") | is_within_span("last_use"),
    }
    ambiguous_spans = materialize(
        spans.filter("first_use < open AND complete < last_use")
    )
    consumption_events = star.events.filter(is_consumption)
    confirmed_completions = (
        join_null_safe(consumption_events, ambiguous_spans, GRAIN, "inner")
        .filter(is_within_span("event_ts"))
        .select(*GRAIN, F.lit(True).alias("completed"))
        .distinct()
    )
    step_flags = spans.withColumns(funnel_steps).unionByName(
        confirmed_completions, allowMissingColumns=True
    )
    return (
        star.look_up(step_flags, "content_type", "platform_type")
        .groupBy("content_type", "platform_type")
        .agg(*(F.count_if(step).alias(step) for step in funnel_steps))
    )
