"""Engagement by sport, league and team."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grandstand.analytics.measures import (
    ADDITIVE_MEASURES,
    ADDITIVE_INPUT_COLUMNS,
    STANDARD_MEASURES,
    merge_partial_aggregates,
    measures,
)
from grandstand.functions.aggregates import sum_columns
from grandstand.functions.dates import week_start
from grandstand.models.fact import GRAIN
from grandstand.models.hierarchy import roll_up
from grandstand.models.star import Star
from grandstand.operators.frames import join_null_safe
from grandstand.operators.ranking import top_k
from grandstand.scratch import materialize
from grandstand.session import run_concurrently


def rank_categories_by_engagement(star: Star) -> DataFrame:
    """Aggregate the standard measures per category and rank by time spent within each level.

    Categories include their descendants. An interaction counts once in every category its item
    belongs to, so the rows sum to more than the site total. Additive measures are pre-aggregated
    per item before the category join. Only the distinct counts need the fan-out, and their input
    is pruned to (item, user) or (item, session) pairs.
    """
    interactions, membership = run_concurrently(
        star.categories.sparkSession,
        lambda build_model: materialize(build_model()),
        [
            lambda: star.interactions.select(*GRAIN, *ADDITIVE_INPUT_COLUMNS),
            star.membership,
        ],
    )

    def aggregate_by_category(df: DataFrame, *aggregates: Column) -> DataFrame:
        return df.join(membership, "content_id").groupBy("category_id").agg(*aggregates)

    item_totals = interactions.groupBy("content_id").agg(*measures(*ADDITIVE_MEASURES))
    partials = aggregate_by_category(item_totals, *sum_columns(*ADDITIVE_MEASURES))
    for entity in ("user", "session"):
        pairs = interactions.select("content_id", f"{entity}_id").dropna()
        counts = aggregate_by_category(
            pairs, F.countDistinct(f"{entity}_id").alias(f"{entity}_count")
        )
        partials = partials.unionByName(counts, allowMissingColumns=True)
    totals = merge_partial_aggregates(partials, "category_id")
    categories = star.categories.select(
        "category_id", "category_name", "category_level"
    )
    # The window input is one row per category, regardless of traffic volume.
    level_window = Window.partitionBy("category_level").orderBy(
        F.desc("total_seconds"), "category_id"
    )
    return categories.join(totals, "category_id").withColumn(
        "level_rank", F.row_number().over(level_window)
    )


def attribute_seconds_to_categories(star: Star) -> DataFrame:
    """Attribute each item's time spent to categories by tag weight and roll it up the hierarchy.

    Null and negative weights are treated as zero. If all of an item's weights are zero, its time
    is split equally across its tags. Time on items without a known category goes to an extra row
    with a null category, so `direct_seconds` sums to the site total.
    """
    categories = star.categories.select("category_id")
    # Aggregating to one row per item and category bounds the window partition size.
    weights = (
        star.tags.join(categories, "category_id", "left_semi")
        .groupBy("content_id", "category_id")
        .agg(
            F.sum(F.greatest("attribution_weight", F.lit(0)))
            .cast("double")
            .alias("weight"),
            F.count("*").alias("tags"),
        )
    )
    item_window = Window.partitionBy("content_id")
    share = F.coalesce(
        *(F.try_divide(col, F.sum(col).over(item_window)) for col in ("weight", "tags"))
    )
    direct_totals = materialize(
        star.events.groupBy("content_id")
        .agg(F.sum("time_spent_seconds").alias("seconds"))
        .join(weights.withColumn("share", share), "content_id", "left")
        .groupBy("category_id")
        .agg(F.sum(F.col("seconds") * F.coalesce("share", F.lit(1.0))).alias("seconds"))
    )
    rolled_up = (
        roll_up(direct_totals, star.closure)
        .groupBy("category_id")
        .agg(
            F.sum(F.when(F.col("depth") == 0, F.col("seconds"))).alias(
                "direct_seconds"
            ),
            F.sum("seconds").alias("rolled_up_seconds"),
        )
    )
    untagged = direct_totals.filter(F.isnull("category_id")).agg(
        F.lit(None).cast("bigint"), F.sum("seconds"), F.sum("seconds")
    )
    report = categories.join(rolled_up, "category_id", "left").union(untagged)
    return report.fillna(0.0, subset=["direct_seconds", "rolled_up_seconds"])


def aggregate_by_live_and_tournament(star: Star) -> DataFrame:
    """Aggregate the standard measures by sport, live game flag and major tournament flag."""
    return (
        star.interactions.join(star.membership("sport"), "content_id", "left")
        .groupBy(
            F.col("category_id").alias("sport_id"),
            (F.col("live_game_flag") > 0).alias("is_live"),
            (F.col("major_tournament_flag") > 0).alias("is_major"),
        )
        .agg(*measures(*STANDARD_MEASURES))
    )


def compute_favourite_sport_affinity(star: Star) -> DataFrame:
    """Aggregate engagement by users' favourite sport and the sport they consumed.

    The denominator of `interaction_share` is all interactions by users with that favourite sport,
    including those on untagged items.
    """
    user_interactions = materialize(
        star.interactions.join(star.users, "user_id").select(
            "fav_sport", "user_id", "content_id", "time_spent_seconds"
        )
    )
    totals = user_interactions.groupBy("fav_sport").agg(
        F.count("*").alias("all_interactions")
    )
    measure_names = ("interactions", "user_count", "total_seconds")
    sport_engagement = (
        user_interactions.join(star.membership("sport"), "content_id")
        .groupBy("fav_sport", "category_id")
        .agg(*measures(*measure_names))
        .join(star.categories, "category_id")
    )
    is_favourite = F.coalesce(
        F.col("fav_sport") == F.col("category_name"), F.lit(False)
    )
    return join_null_safe(sport_engagement, totals, ["fav_sport"], "inner").select(
        "fav_sport",
        F.col("category_id").alias("sport_id"),
        *measure_names,
        (F.col("interactions") / F.col("all_interactions")).alias("interaction_share"),
        is_favourite.alias("is_favourite"),
    )


def get_trending_teams(star: Star, k: int = 10) -> DataFrame:
    """Return each week's top `k` teams by week-over-week gain in time spent.

    The first week is excluded because it has no baseline.
    """
    weekly_item_totals = materialize(
        star.events.groupBy(
            "content_id", week_start("event_date").alias("week_start")
        ).agg(F.sum("time_spent_seconds").alias("seconds"))
    )
    previous_week_window = (
        Window.partitionBy("team_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    previous_seconds = F.coalesce(
        F.sum("total_seconds").over(previous_week_window), F.lit(0)
    )
    first_week = weekly_item_totals.agg(F.min("week_start")).scalar()
    gains = (
        weekly_item_totals.join(star.membership("team"), "content_id")
        .groupBy("week_start", F.col("category_id").alias("team_id"))
        .agg(F.sum("seconds").alias("total_seconds"))
        .withColumn("previous_seconds", previous_seconds)
        .withColumn("gain_seconds", F.col("total_seconds") - F.col("previous_seconds"))
        .filter((F.col("gain_seconds") > 0) & (F.col("week_start") > first_week))
    )
    return top_k(
        gains, ["week_start"], [F.desc("gain_seconds"), "team_id"], k, "week_rank"
    ).select(
        "week_start",
        "week_rank",
        "team_id",
        "total_seconds",
        "previous_seconds",
        "gain_seconds",
    )
