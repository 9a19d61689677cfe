"""Content and author performance reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grandstand.analytics.measures import measures
from grandstand.functions.dates import time_bucket_index
from grandstand.operators.ranking import top_k
from grandstand.operators.sequences import TIME_SLICE, exact_median
from grandstand.scratch import materialize

BEFORE_PUBLICATION = -1


def get_top_content(
    interactions: DataFrame, content: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` items by time spent for each content type."""
    measure_names = ("total_seconds", "interactions", "user_count")
    items = (
        interactions.groupBy("content_id")
        .agg(*measures(*measure_names))
        .join(content, "content_id")
    )
    top_items = top_k(
        items, ["content_type"], [F.desc("total_seconds"), "content_id"], k, "type_rank"
    )
    content_type_id = F.col("content_type").alias("content_type_id")
    return top_items.select(
        content_type_id, "type_rank", "content_id", "content_title", *measure_names
    )


def compute_age_curve(interactions: DataFrame, content: DataFrame) -> DataFrame:
    """Return interactions and cumulative share by content type and full days since publication."""
    days = F.timestamp_diff("DAY", "publish_ts", "first_event_ts").cast("int")
    age = F.when(
        F.col("first_event_ts") < F.col("publish_ts"), BEFORE_PUBLICATION
    ).otherwise(days)
    # Each window partition has one row per `age_days` value, regardless of interaction volume.
    type_window = Window.partitionBy("content_type")
    running_total = F.sum("interactions").over(type_window.orderBy("age_days"))
    return (
        interactions.join(content, "content_id")
        .groupBy("content_type", age.alias("age_days"))
        .agg(*measures("interactions", "total_seconds"))
        .withColumn(
            "cumulative_share", running_total / F.sum("interactions").over(type_window)
        )
    )


def compute_author_performance(events: DataFrame, content: DataFrame) -> DataFrame:
    """Compute each author's item counts, reach, top item, and total and median item time spent."""
    authors = content.select("content_id", "author_id")
    views = materialize(
        events.groupBy("content_id", "user_id").agg(
            F.sum("time_spent_seconds").alias("seconds")
        )
    )
    reach = (
        views.join(authors, "content_id")
        .groupBy("author_id")
        .agg(*measures("user_count"))
    )
    item_totals = views.groupBy("content_id").agg(F.sum("seconds").alias("seconds"))
    items = materialize(
        authors.join(item_totals, "content_id", "left")
        .withColumn("viewed", F.isnotnull("seconds"))
        .fillna(0, subset=["seconds"])
    )
    author_stats = items.groupBy("author_id").agg(
        F.count("*").alias("item_count"),
        F.count_if("viewed").alias("viewed_items"),
        F.sum("seconds").alias("total_seconds"),
        F.min_by("content_id", F.struct(-F.col("seconds"), "content_id")).alias(
            "best_content_id"
        ),
    )
    return (
        author_stats.join(reach, "author_id", "left")
        .join(
            exact_median(items, "author_id", "seconds", "median_item_seconds"),
            "author_id",
        )
        .select(
            "author_id",
            "item_count",
            "viewed_items",
            F.coalesce("user_count", F.lit(0)).alias("user_count"),
            "total_seconds",
            "median_item_seconds",
            "best_content_id",
        )
    )


def compute_peak_concurrency(interactions: DataFrame) -> DataFrame:
    """Compute each item's peak number of concurrent interactions and when it was first reached.

    Uses a sweep line over start and end times. Each time slice is processed independently and
    reduced to one row before an item's slices are combined, so a hot key such as the front page
    is not sorted in a single task.
    """
    start = F.unix_micros("first_event_ts")
    end = F.unix_micros("last_event_ts")
    # The end timestamp is inclusive, so decrement the count one microsecond later.
    deltas = F.array(
        F.struct(start.alias("micros"), F.lit(1).alias("step")),
        F.struct((end + 1).alias("micros"), F.lit(-1).alias("step")),
    )
    slice_window = Window.partitionBy("content_id", "slice").orderBy("micros")
    item_window = Window.partitionBy("content_id").orderBy("slice")
    first_peak_micros = F.max_by("micros", F.struct("active", -F.col("micros")))
    return (
        interactions.select("content_id", F.inline(deltas))
        .groupBy("content_id", "micros")
        .agg(F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("starts"))
        .withColumn(
            "slice", time_bucket_index(F.timestamp_micros("micros"), TIME_SLICE)
        )
        .withColumn("active", F.sum("step").over(slice_window))
        .groupBy("content_id", "slice")
        .agg(
            F.sum("starts").alias("starts"),
            F.sum("step").alias("net"),
            F.max("active").alias("rise"),
            first_peak_micros.alias("micros"),
        )
        .withColumn(
            "active", F.sum("net").over(item_window) - F.col("net") + F.col("rise")
        )
        .groupBy("content_id")
        .agg(
            F.sum("starts").alias("interactions"),
            F.max("active").alias("peak_concurrent"),
            F.timestamp_micros(first_peak_micros).alias("peak_ts"),
        )
    )
