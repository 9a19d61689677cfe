"""Tags: the many-to-many relationship between content and categories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grandstand.models.hierarchy import roll_up

EDITORIAL = "editorial"
TAG_DETAILS = ("relationship_type", "source", "confidence_score", "attribution_weight")


def select_best_tags(tags: DataFrame) -> DataFrame:
    """Return the top-ranked tag and the tag count for each item and category.

    Tags are ranked by confidence and weight descending, then by relationship type and source
    ascending, with nulls last for each key.
    """
    sort_keys = [
        -F.col("confidence_score"),
        -F.col("attribution_weight"),
        F.col("relationship_type"),
        F.col("source"),
    ]
    ordering = F.struct(*(field for key in sort_keys for field in (key.isNull(), key)))
    best_tags = tags.groupBy("content_id", "category_id").agg(
        F.min_by(F.struct(*TAG_DETAILS), ordering).alias("best"),
        F.count("*").alias("tag_count"),
    )
    return best_tags.select("content_id", "category_id", "best.*", "tag_count")


def build_category_membership(tags: DataFrame, closure: DataFrame) -> DataFrame:
    """Return distinct item-category pairs for all tagged categories and their ancestors.

    Reports join to this instead of the tags to avoid double counting: an item tagged with two
    teams in the same league counts once for that league.
    """
    return roll_up(tags, closure).select("content_id", "category_id").distinct()


def build_category_rollup(
    tags: DataFrame, closure: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return category membership with the minimum tag depth and the count of tagged categories."""
    rolled_up = (
        roll_up(tags.select("content_id", "category_id").distinct(), closure)
        .groupBy("content_id", "category_id")
        .agg(F.min("depth").alias("min_depth"), F.count("*").alias("tagged_categories"))
    )
    return rolled_up.join(categories, "category_id").select(
        "content_id", "category_id", "category_level", "min_depth", "tagged_categories"
    )
