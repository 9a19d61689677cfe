"""Build individual models from a folder of input tables.

Staging models are registered as temp views. Marts are written to a scratch folder and read back;
use `grandstand.plans` to store them permanently.
"""

from pyspark.sql import DataFrame, SparkSession

from grandstand.models import dimensions, fact, hierarchy, staging, tags, users
from grandstand.models.feed import get_accepted_events
from grandstand.models.marts import MARTS
from grandstand.models.star import Star, build_interaction_star
from grandstand.sources import schemas
from grandstand.sources.parquet import read_table
from grandstand.sources.snapshot import store_in_scratch


def _create_staging_view(
    spark: SparkSession, folder: str, table: schemas.Table
) -> DataFrame:
    name = staging.view_name(table)
    Star.from_folder(spark, folder).staged(table).createOrReplaceTempView(name)
    return spark.table(name)


def _materialize_mart(spark: SparkSession, folder: str, name: str) -> DataFrame:
    mart = MARTS[name]
    return store_in_scratch(
        mart.build(Star.from_folder(spark, folder)), name, mart.partition_by
    )


def stg_users(spark: SparkSession, folder: str) -> DataFrame:
    """Stage users, converting empty profile fields to null."""
    return _create_staging_view(spark, folder, schemas.USERS)


def stg_content(spark: SparkSession, folder: str) -> DataFrame:
    """Stage content items, converting an empty title, type or path to null."""
    return _create_staging_view(spark, folder, schemas.CONTENT)


def stg_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Stage sessions, adding `session_date` and converting empty strings to null."""
    return _create_staging_view(spark, folder, schemas.SESSIONS)


def stg_user_content_events(spark: SparkSession, folder: str) -> DataFrame:
    """Stage events, adding `event_date` and converting an empty session id or type to null."""
    return _create_staging_view(spark, folder, schemas.EVENTS)


def stg_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Stage sports, leagues and teams, converting empty strings to null."""
    return _create_staging_view(spark, folder, schemas.CATEGORIES)


def stg_content_category(spark: SparkSession, folder: str) -> DataFrame:
    """Stage tags, converting an empty relationship type or source to null."""
    return _create_staging_view(spark, folder, schemas.TAGS)


def user_content_interaction_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Fully refresh the fact table: one row per user, session and item, partitioned by date."""
    return _materialize_mart(spark, folder, fact.FACT_TABLE)


def user_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's current version, with a surrogate key that is stable across rebuilds."""
    return users.cast_end_ts_to_string(_materialize_mart(spark, folder, "user_dim"))


def content_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current state of every content item."""
    return _materialize_mart(spark, folder, "content_dim")


def content_type_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct content types with their display labels."""
    return _materialize_mart(spark, folder, "content_type_dim")


def platform_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct session platforms."""
    return _materialize_mart(spark, folder, "platform_dim")


def geo_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct session locations with a hashed surrogate key."""
    return _materialize_mart(spark, folder, "geo_dim")


def date_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Return a continuous calendar covering all event and session dates."""
    return _materialize_mart(spark, folder, "date_dim")


def category_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Return sports, leagues and teams in one table, each referencing its parent."""
    return _materialize_mart(spark, folder, "category_dim")


def content_category_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tags linking content to categories, without deduplication."""
    return _materialize_mart(spark, folder, "content_category_bridge")


def category_closure_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Return every ancestor-descendant pair, so reports can avoid recursive queries."""
    return _materialize_mart(spark, folder, "category_closure_bridge")


def interaction_star_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Return interactions with platform, location, content type and channel, partitioned by date."""
    df = build_interaction_star(Star.from_folder(spark, folder))
    return store_in_scratch(df, "interaction_star_mart", "date_id")


def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest and latest event or session date."""
    star = Star.from_folder(spark, folder)
    return dimensions.get_date_bounds(star.events, star.sessions)


def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact table's latest event time, from which an incremental merge would resume."""
    return fact.get_high_water_mark(Star.from_folder(spark, folder).events, "event_ts")


def events_after_high_water(spark: SparkSession, folder: str) -> DataFrame:
    """Return new feed events after the fact table's high-water mark, pending the next merge."""
    events = Star.from_folder(spark, folder).events
    accepted = get_accepted_events(
        read_table(spark, folder, schemas.EVENT_FEED), events
    )
    pending = fact.filter_after_high_water_mark(
        accepted, fact.get_high_water_micros(events, "event_ts")
    )
    return pending.select("batch_no", *events.columns)


def derive_event_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Correct each event's measures to match its type, and flag the events that changed."""
    derived = staging.derive_event_measures(Star.from_folder(spark, folder).events)
    return derived.select(
        "event_id",
        "event_type",
        *staging.EVENT_TYPES_BY_MEASURE,
        "completed_flag",
        "changed"
    )


def dedupe_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate tags, keeping the top-ranked tag per item and category."""
    return tags.select_best_tags(Star.from_folder(spark, folder).tags)


def team_league_sport_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the hierarchy to one row per team, with its nearest league and sport."""
    star = Star.from_folder(spark, folder)
    return hierarchy.flatten_team_hierarchy(star.categories, star.closure)


def content_category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll tags up the hierarchy to one row per item and team, league or sport."""
    star = Star.from_folder(spark, folder)
    return tags.build_category_rollup(star.tags, star.closure, star.categories)


def user_dim_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 user dimension, with one row per profile version."""
    star = Star.from_folder(spark, folder)
    history = users.build_user_dim_with_history(
        star.users, star.staged(schemas.USER_CHANGES)
    )
    return users.cast_end_ts_to_string(store_in_scratch(history, "user_dim"))


def fact_with_user_version(spark: SparkSession, folder: str) -> DataFrame:
    """Join each interaction to the user's profile as of its first event."""
    star = Star.from_folder(spark, folder)
    history = users.build_user_dim_with_history(
        star.users, star.staged(schemas.USER_CHANGES)
    )
    return users.with_user_version(
        star.interactions.select(*fact.GRAIN, "first_event_ts"), history
    )
