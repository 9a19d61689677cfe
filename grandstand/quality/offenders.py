"""Find the rows and values that fail data quality checks so they can be fixed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grandstand.functions.keys import composite_key
from grandstand.models.dimensions import geo_dim
from grandstand.models.marts import STAGING_VIEWS
from grandstand.models.star import Star
from grandstand.operators.frames import union_all
from grandstand.quality.checks import (
    find_null_rows,
    find_orphan_values,
    find_duplicate_values,
)
from grandstand.quality.rules import STAGING_RULES, Rule
from grandstand.sources.schemas import TEXT


def _rule_label_columns(rule: Rule) -> list[Column]:
    return [
        F.lit(rule.table).alias("table_name"),
        F.lit(rule.column).alias("column_name"),
    ]


def find_staging_nulls(star: Star) -> DataFrame:
    """Return staging rows that fail a not-null check, identified by the raw row's first column.

    Loads already reject nulls, so only text columns can fail: staging converts blanks to null.
    """

    def find_violations(rule: Rule) -> DataFrame:
        staged_df = star.staged(STAGING_VIEWS[rule.table])
        raw_key = F.coalesce(F.col(staged_df.columns[0]).cast("string"), F.lit(""))
        return find_null_rows(staged_df, rule.column).select(
            *_rule_label_columns(rule), raw_key.alias("row_key")
        )

    return union_all(
        find_violations(rule)
        for rule in STAGING_RULES
        if STAGING_VIEWS[rule.table].columns[rule.column] == TEXT
    )


def find_staging_orphans(star: Star) -> DataFrame:
    """Return staging foreign keys that reference a missing user, session, item or category."""

    def find_violations(rule: Rule) -> DataFrame:
        child_df = star.staged(STAGING_VIEWS[rule.table])
        parent_df = star.staged(STAGING_VIEWS[rule.parent.table])
        return find_orphan_values(
            child_df, rule.column, parent_df, rule.parent.column
        ).select(
            *_rule_label_columns(rule),
            F.col(rule.column).cast("string").alias("missing_key"),
            F.col("row_count").alias("child_rows"),
        )

    return union_all(find_violations(rule) for rule in STAGING_RULES if rule.parent)


def find_duplicate_keys(star: Star, feed_df: DataFrame) -> DataFrame:
    """Return duplicates of keys whose uniqueness is expected but not enforced at load time."""
    bridge_key = composite_key(F.col("content_id"), F.col("category_id"))
    keys_by_table = {
        "geo_dim": geo_dim(star.sessions).select("geo_id"),
        "content_category_bridge": star.tags.select(bridge_key),
        "event_feed": feed_df.select("event_id"),
    }
    return union_all(
        find_duplicate_values(keys_df.toDF("key_value"), "key_value").select(
            F.lit(table_name).alias("table_name"),
            F.col("key_value").cast("string"),
            "row_count",
        )
        for table_name, keys_df in keys_by_table.items()
    )
