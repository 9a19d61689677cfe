"""Report queries over an input table directory, or the stored marts if given `Warehouse.star()`."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from grandstand.analytics import (
    audience,
    categories,
    content,
    engagement,
    navigation,
    semantic,
    sketches,
    tiles,
)
from grandstand.models.dimensions import build_date_dim
from grandstand.models.star import Star
from grandstand.models.users import build_user_dim_with_history
from grandstand.scratch import materialize
from grandstand.sources.schemas import METRIC_REQUESTS, USER_CHANGES
from grandstand.sources.snapshot import store_in_scratch


def engagement_by_category(spark: SparkSession, source: str | Star) -> DataFrame:
    """Rank sports, leagues and teams by time spent, including descendant categories."""
    return categories.rank_categories_by_engagement(Star.of(spark, source))


def attributed_engagement(spark: SparkSession, source: str | Star) -> DataFrame:
    """Attribute time spent to categories by tag weight, without double counting."""
    return categories.attribute_seconds_to_categories(Star.of(spark, source))


def live_tournament_engagement(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return engagement by sport, live game flag and major tournament flag."""
    return categories.aggregate_by_live_and_tournament(Star.of(spark, source))


def favourite_sport_affinity(spark: SparkSession, source: str | Star) -> DataFrame:
    """Compare the sports that users consume with their stated favourite sport."""
    return categories.compute_favourite_sport_affinity(Star.of(spark, source))


def trending_teams(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return each week's top ten teams by week-over-week gain in time spent."""
    return categories.get_trending_teams(Star.of(spark, source))


def engagement_by_platform(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return engagement by platform."""
    return engagement.aggregate_by_platform(Star.of(spark, source))


def engagement_by_geo(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return engagement by city, with state and country subtotals and a grand total."""
    return engagement.aggregate_by_geo(Star.of(spark, source))


def content_type_performance(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return engagement and mean completion percentage by content type."""
    return engagement.aggregate_by_content_type(Star.of(spark, source))


def daily_interactions(spark: SparkSession, source: str | Star) -> DataFrame:
    """Count interactions per calendar day, including days with no activity."""
    star = Star.of(spark, source)
    return engagement.daily_interactions(
        star.interactions, build_date_dim(star.events, star.sessions)
    )


def calendar_rollup(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return engagement by day, week and month, with distinct users and sessions per period."""
    return engagement.aggregate_by_period(Star.of(spark, source).interactions)


def session_summary(spark: SparkSession, source: str | Star) -> DataFrame:
    """Summarise activity per session, including sessions with no interactions."""
    star = Star.of(spark, source)
    return engagement.summarise_sessions(star.interactions, star.sessions)


def engagement_cube(spark: SparkSession, source: str | Star) -> DataFrame:
    """Build and store a cube over platform, country, content type and acquisition channel."""
    return store_in_scratch(
        engagement.build_engagement_cube(Star.of(spark, source)), "engagement_cube"
    )


def completion_funnel(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return funnel counts (opened, consumed, completed) by content type and platform."""
    return engagement.build_completion_funnel(Star.of(spark, source))


def semantic_metric_requests(
    spark: SparkSession,
    source: str | Star,
    requests: Mapping[str, semantic.MetricRequest] = semantic.DASHBOARD_REQUESTS,
) -> DataFrame:
    """Run dashboard requests defined by named measures, dimensions, filters and time grains."""
    star = Star.of(spark, source)
    star.interactions = materialize(star.interactions)
    return semantic.run_metric_requests(star, requests)


def stored_metric_requests(spark: SparkSession, source: str | Star) -> DataFrame:
    """Run each stored dashboard request, returning its result or the reason it was rejected."""
    star = Star.of(spark, source)
    return tiles.run_stored_requests(star, star.staged(METRIC_REQUESTS))


def daily_user_activity(spark: SparkSession, source: str | Star) -> DataFrame:
    """Build and store a mart of sessions, items, time spent and completions per user and day."""
    mart = audience.aggregate_daily_user_activity(Star.of(spark, source).interactions)
    return store_in_scratch(mart, "daily_user_activity", "date_id")


def signup_cohorts(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return active users and time spent by signup month and marketing channel."""
    star = Star.of(spark, source)
    return audience.aggregate_signup_cohorts(star.users, star.events)


def cohort_retention(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return weekly retention rates, with cohorts defined by each user's first active week."""
    return audience.compute_cohort_retention(Star.of(spark, source).interactions)


def rolling_active_users(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return rolling 1-, 7- and 28-day active user counts for each day."""
    return audience.count_rolling_active_users(Star.of(spark, source).events)


def weekly_growth_accounting(spark: SparkSession, source: str | Star) -> DataFrame:
    """Count new, retained, returning and lapsed users per week."""
    return audience.compute_growth_accounting(Star.of(spark, source).events)


def user_engagement_profile(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return each user's recency, frequency, longest daily streak and main platform."""
    return audience.build_engagement_profiles(Star.of(spark, source))


def engagement_as_was_and_as_is(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return engagement by users' point-in-time and current favourite sport."""
    star = Star.of(spark, source)
    history = build_user_dim_with_history(star.users, star.staged(USER_CHANGES))
    return audience.compare_as_was_and_as_is(star.interactions, history)


def top_content(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return the top ten items by time spent for each content type."""
    star = Star.of(spark, source)
    return content.get_top_content(star.interactions, star.content)


def content_age_curve(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return engagement by content type and days since publication."""
    star = Star.of(spark, source)
    return content.compute_age_curve(star.interactions, star.content)


def author_performance(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return each author's item counts, reach, median time spent per item and top item."""
    star = Star.of(spark, source)
    return content.compute_author_performance(star.events, star.content)


def peak_concurrent_viewers(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return each item's peak concurrency and when it was first reached."""
    return content.compute_peak_concurrency(Star.of(spark, source).interactions)


def content_transitions(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return item-to-item transition counts and probabilities."""
    return navigation.compute_transition_probabilities(
        Star.of(spark, source).interactions
    )


def content_navigation_rank(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return each item's PageRank in the transition graph."""
    return navigation.compute_navigation_pagerank(Star.of(spark, source).interactions)


def content_co_engagement(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return each item's top ten related items by shared sessions."""
    return navigation.compute_co_engagement(Star.of(spark, source).events)


def content_clusters(spark: SparkSession, source: str | Star) -> DataFrame:
    """Cluster items into stories based on session co-occurrence."""
    return navigation.cluster_stories(Star.of(spark, source).events)


def approx_category_reach(spark: SparkSession, source: str | Star) -> DataFrame:
    """Estimate distinct users per category by day, week and month from stored daily sketches."""
    star = Star.of(spark, source)
    daily_sketches = sketches.build_daily_reach_sketches(star.events, star.membership())
    return sketches.estimate_reach_by_period(
        store_in_scratch(daily_sketches, "daily_category_reach")
    )


def approx_time_spent_quantiles(spark: SparkSession, source: str | Star) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of seconds spent per interaction."""
    return sketches.estimate_time_spent_quantiles(Star.of(spark, source))


def approx_heavy_content(spark: SparkSession, source: str | Star) -> DataFrame:
    """Find heavy hitters: items that account for roughly 0.5% or more of a week's events."""
    return sketches.find_heavy_hitters(Star.of(spark, source).events)


def approx_league_audience_overlap(
    spark: SparkSession, source: str | Star
) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of leagues."""
    star = Star.of(spark, source)
    overlap = sketches.estimate_audience_overlap(star.events, star.membership("league"))
    return overlap.withColumnsRenamed({"a_id": "league_a_id", "b_id": "league_b_id"})
