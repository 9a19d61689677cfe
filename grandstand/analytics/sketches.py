"""Approximate aggregations using fixed-size sketches, for metrics too costly to compute exactly."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grandstand.functions.dates import explode_periods, week_start
from grandstand.models.star import Star
from grandstand.scratch import materialize

# Sketches with 2**13 registers or entries have a standard error of about 1.1%.
SKETCH_BITS = 13

# Quantile rank error is at most 1/2000 of a group's row count.
QUANTILE_ACCURACY = 2000
PERCENTILES = (50, 90, 99)

# Tracking this many items keeps a count's error below 0.03% of all events.
MAX_TRACKED_ITEMS = 10_000
HEAVY_HITTER_MIN_SHARE = 0.0045


def build_daily_reach_sketches(events: DataFrame, membership: DataFrame) -> DataFrame:
    """Compute an exact event count and a HyperLogLog user sketch per category and day."""
    return (
        events.groupBy("content_id", "event_date", "user_id")
        .count()
        .join(membership, "content_id")
        .groupBy("category_id", "event_date")
        .agg(
            F.sum("count").alias("event_count"),
            F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
        )
    )


def estimate_reach_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct users per category by day, week and month."""
    return (
        daily_sketches.select(
            "category_id", explode_periods("event_date"), "event_count", "users"
        )
        .groupBy("category_id", "grain", "period_start")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


def estimate_time_spent_quantiles(star: Star) -> DataFrame:
    """Estimate p50, p90 and p99 seconds per interaction, by content type and platform."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    quantiles = F.percentile_approx(
        "time_spent_seconds", probabilities, QUANTILE_ACCURACY
    )
    return (
        star.interactions_with("content_type", "platform_type")
        .groupBy("content_type", "platform_type")
        .agg(
            F.count("*").alias("interactions"),
            *(
                quantiles[index].cast("bigint").alias(f"p{percentile}_seconds")
                for index, percentile in enumerate(PERCENTILES)
            ),
        )
    )


def find_heavy_hitters(
    events: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Return the items estimated to account for at least `min_share` of a week's events.

    Each task shuffles one frequent-items sketch per week, regardless of item cardinality.
    """
    top_k = F.expr(
        f"approx_top_k(content_id, {math.ceil(2 / min_share)}, {MAX_TRACKED_ITEMS})"
    )
    return (
        events.groupBy(week_start("event_date").alias("week_start"))
        .agg(F.count("*").alias("week_events"), top_k.alias("leaders"))
        .select("*", F.inline("leaders").alias("content_id", "approx_events"))
        .filter(F.col("approx_events") >= min_share * F.col("week_events"))
        .select("week_start", "content_id", "week_events", "approx_events")
    )


def estimate_audience_overlap(events: DataFrame, membership: DataFrame) -> DataFrame:
    """Estimate audience union and intersection sizes for each pair of categories with users.

    Events are aggregated to one theta sketch per category before pairing. Each pair is one
    output row, so the number of pairs depends on the category tree rather than event volume.
    """
    sketches = materialize(
        events.select("content_id", "user_id")
        .distinct()
        .join(membership, "content_id")
        .groupBy("category_id")
        .agg(F.theta_sketch_agg("user_id", SKETCH_BITS).alias("users"))
    )
    pairs = (
        sketches.select(
            F.col("category_id").alias("a_id"),
            sketches.agg(F.collect_list("category_id")).scalar().alias("all_ids"),
        )
        .select(
            "a_id",
            F.explode(F.filter("all_ids", lambda b: b > F.col("a_id"))).alias("b_id"),
        )
        .repartition(events.sparkSession.sparkContext.defaultParallelism)
        .join(sketches.toDF("a_id", "a_users"), "a_id")
        .join(sketches.toDF("b_id", "b_users"), "b_id")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("a_users", "b_users", SKETCH_BITS)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("a_users", "b_users")
    )
    return pairs.select(
        "a_id",
        "b_id",
        union_size.alias("approx_union_users"),
        F.least(intersection_size, union_size).alias("approx_shared_users"),
    )
