"""Access to staged tables and shared models, with joins that enrich the fact table."""

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grandstand.functions.keys import geo_key
from grandstand.models import fact, hierarchy
from grandstand.models.dimensions import GEO_COLUMNS
from grandstand.models.staging import stage
from grandstand.models.tags import build_category_membership
from grandstand.sources.parquet import read_table
from grandstand.sources.schemas import (
    CATEGORIES,
    CONTENT,
    EVENTS,
    SESSIONS,
    TAGS,
    USERS,
    Table,
)

# Lookup attributes for events and interactions. Location comes from the session, not the user.
ATTRIBUTES = {
    SESSIONS: ("platform_type", *GEO_COLUMNS, "session_start_ts"),
    CONTENT: ("content_type", "author_id", "publish_ts"),
    USERS: ("marketing_channel", "fav_sport", "signup_ts"),
}


class Star:
    """Star schema models, built lazily from the raw tables returned by `read_raw`."""

    def __init__(self, read_raw: Callable[[Table], DataFrame]) -> None:
        self._read_raw = read_raw

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Star":
        return cls(partial(read_table, spark, folder))

    @classmethod
    def of(cls, spark: SparkSession, source: "str | Star") -> "Star":
        """Create a `Star` from an input folder, or return an existing one, such as a warehouse's."""
        return source if isinstance(source, Star) else cls.from_folder(spark, source)

    def staged(self, table: Table) -> DataFrame:
        return stage(self._read_raw(table), table)

    @cached_property
    def users(self) -> DataFrame:
        return self.staged(USERS)

    @cached_property
    def content(self) -> DataFrame:
        return self.staged(CONTENT)

    @cached_property
    def sessions(self) -> DataFrame:
        return self.staged(SESSIONS)

    @cached_property
    def events(self) -> DataFrame:
        return self.staged(EVENTS)

    @cached_property
    def categories(self) -> DataFrame:
        return self.staged(CATEGORIES)

    @cached_property
    def tags(self) -> DataFrame:
        return self.staged(TAGS)

    @cached_property
    def interactions(self) -> DataFrame:
        return fact.interactions(self.events)

    @cached_property
    def closure(self) -> DataFrame:
        return hierarchy.build_category_closure(
            hierarchy.build_ancestor_chains(self.categories)
        )

    def membership(self, level: str | None = None) -> DataFrame:
        """Return the item-to-category membership, optionally filtered to one hierarchy level."""
        closure = self.closure
        if level:
            closure = hierarchy.filter_closure_by_level(closure, self.categories, level)
        return build_category_membership(self.tags, closure)

    def look_up(self, df: DataFrame, *attributes: str) -> DataFrame:
        """Enrich `df` with session, content or user attributes, joining only the tables needed.

        Rows are never dropped or duplicated; unmatched attributes are null.
        """
        missing_cols = set(attributes) - set(df.columns)
        for table, available_cols in ATTRIBUTES.items():
            if lookup_cols := [name for name in available_cols if name in missing_cols]:
                lookup_df = self.staged(table).select(table.key, *lookup_cols)
                if table is SESSIONS:
                    df = _join_sessions(df, lookup_df)
                else:
                    df = df.join(lookup_df, table.key, "left")
        return df

    def interactions_with(self, *attributes: str) -> DataFrame:
        return self.look_up(self.interactions, *attributes)


def _join_sessions(df: DataFrame, sessions: DataFrame) -> DataFrame:
    """Left join to sessions, salting null session ids to avoid skew."""
    other_cols = [name for name in df.columns if name != "session_id"]
    salt = F.xxhash64(
        *([name for name in other_cols if name in fact.GRAIN] or df.columns)
    )
    join_key = F.coalesce("session_id", salt.cast("string"))
    condition = (join_key == F.col("matched_id")) & F.isnotnull("session_id")
    joined = df.join(
        sessions.withColumnRenamed("session_id", "matched_id"), condition, "left"
    )
    return joined.drop("matched_id")


def build_interaction_star(star: Star) -> DataFrame:
    """Enrich interactions with dimension keys the fact lacks, so dashboards can skip the joins."""
    attributes = (
        "platform_type",
        *GEO_COLUMNS,
        "content_type",
        "author_id",
        "marketing_channel",
    )
    return star.interactions_with(*attributes).select(
        *fact.GRAIN,
        "date_id",
        F.col("platform_type").alias("platform_id"),
        geo_key().alias("geo_id"),
        F.col("content_type").alias("content_type_id"),
        "author_id",
        "marketing_channel",
        F.col("time_spent_seconds").cast("bigint").alias("total_seconds"),
        fact.is_completed().alias("completed"),
    )
