"""Current-state, lookup and date dimensions, built from staged tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grandstand.functions.dates import date_id, iso_weekday
from grandstand.functions.keys import geo_key
from grandstand.functions.text import readable_label
from grandstand.operators.frames import build_date_spine

GEO_COLUMNS = ("country", "state_province", "city")
SATURDAY = 6


def build_content_dim(content: DataFrame) -> DataFrame:
    """Return one row per content item, with its type as the foreign key to `content_type_dim`."""
    return content.withColumnRenamed("content_type", "content_type_id")


def build_content_type_dim(content: DataFrame) -> DataFrame:
    """Return the distinct content types with their display labels."""
    type_col = F.col("content_type")
    return _select_distinct_members(content, "content_type").select(
        type_col.alias("content_type_id"),
        type_col,
        readable_label(type_col).alias("content_type_desc"),
    )


def build_platform_dim(sessions: DataFrame) -> DataFrame:
    """Return the distinct session platforms."""
    platform = F.col("platform_type")
    return _select_distinct_members(sessions, "platform_type").select(
        platform.alias("platform_id"), platform, platform.alias("platform_desc")
    )


def geo_dim(sessions: DataFrame) -> DataFrame:
    """Return distinct session locations with a country. Keys may collide if values contain `|`."""
    return _select_distinct_members(sessions, *GEO_COLUMNS).select(
        geo_key().alias("geo_id"), *GEO_COLUMNS
    )


def _select_distinct_members(df: DataFrame, key: str, *attributes: str) -> DataFrame:
    return df.filter(F.isnotnull(key)).select(key, *attributes).distinct()


def get_date_bounds(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return one row with the min and max event or session date, or nulls if there are none."""
    dates = _get_activity_dates(events, sessions)
    return dates.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))


def build_date_dim(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return one row per date from the earliest to the latest event or session.

    `week_of_year` is the ISO week but `year` is the calendar year, so the pair does not uniquely
    identify a week at year boundaries. Group by the week's start date (Monday) instead.
    """
    return build_date_spine(_get_activity_dates(events, sessions), "date").select(
        date_id("date").alias("date_id"),
        "date",
        iso_weekday("date").alias("iso_dow"),
        F.weekofyear("date").alias("week_of_year"),
        F.month("date").alias("month"),
        F.quarter("date").alias("quarter"),
        F.year("date").alias("year"),
        F.date_format("date", "yyyy-MM").alias("month_year"),
        (iso_weekday("date") >= SATURDAY).cast("int").alias("is_weekend"),
    )


def _get_activity_dates(events: DataFrame, sessions: DataFrame) -> DataFrame:
    return (
        events.select("event_date").union(sessions.select("session_date")).toDF("date")
    )
