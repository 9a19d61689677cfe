"""Personalised recommendations of unseen items.

An item's topics are the words in its title, which identify teams, leagues and sports. A user's
interests are the topics they view far more often than the overall audience; that ratio is the
interest's lift. Each item is scored as

    the user's recent views * the item's share of all recent views * its max lift for the user.

The item ranking within a topic is therefore the same for all users. A user's best unseen items
must rank near the top for one of their interests, so the exact top k can be found without a
cross join between users and the catalogue.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grandstand.functions.aggregates import sum_columns
from grandstand.functions.dates import seconds_between
from grandstand.functions.text import distinct_words
from grandstand.learning.training import get_holdout_start_date
from grandstand.models.star import Star
from grandstand.operators.ranking import top_k
from grandstand.operators.sequences import SlicedWindow
from grandstand.scratch import materialize

HOLDOUT_DAYS = 7

# Age at which a view's recency weight has decayed to one half.
HALF_LIFE_DAYS = 3

# Pseudo-count added to the numerator and denominator of the lift, and the minimum lift for a
# topic to count as an interest. Together they prevent a single view from creating an interest.
PRIOR_VIEWS = 1
MIN_LIFT = 2

# Fallback topic assigned to every item and every user, with a lift of 1.
CATCH_ALL_TOPIC = ""

# Every user joins to the top positions of the fallback topic, so salt those keys to avoid skew.
HOT_POSITIONS = 100
N_SALTS = 256

POSITIONS_PER_BLOCK = 10_000
USER_ITEM_KEY = ["user_id", "content_id"]


def evaluate_recommendations(star: Star, k: int = 10) -> DataFrame:
    """Recommend with the last week held out, flagging items the user viewed that week as `hit`."""
    cutoff = get_holdout_start_date(star.events, HOLDOUT_DAYS)
    is_before_cutoff = F.col("event_date") < cutoff
    holdout_views = (
        star.events.filter(~is_before_cutoff)
        .select(*USER_ITEM_KEY, F.lit(True).alias("hit"))
        .distinct()
    )
    return (
        recommend(star.events.filter(is_before_cutoff), star.content, cutoff, k)
        .join(holdout_views, USER_ITEM_KEY, "left")
        .fillna(False, subset=["hit"])
        .select("user_id", "item_rank", "content_id", "score", "hit")
    )


def recommend(
    history: DataFrame, content: DataFrame, as_of_date: Column, k: int = 10
) -> DataFrame:
    """Return each user's top `k` unseen items among catalogue items with events in `history`."""
    age_seconds = seconds_between(F.max("event_ts"), as_of_date.cast("timestamp"))
    recency = 1 / (
        1 + (age_seconds / timedelta(days=HALF_LIFE_DAYS).total_seconds()) ** 2
    )
    views = materialize(
        history.groupBy(*USER_ITEM_KEY)
        .agg(recency.alias("recency"))
        .join(content, "content_id", "semi")
    )
    topic = F.explode(F.array_append(distinct_words("content_title"), CATCH_ALL_TOPIC))
    topics = content.select("content_id", topic.alias("topic"))
    rankings = _rank_items_by_topic(views, topics)
    scored = (
        _join_ranked_items(
            _generate_candidate_positions(
                _compute_user_interests(views, topics, rankings), k
            ),
            rankings,
        )
        .groupBy(*USER_ITEM_KEY)
        .agg(F.max(F.col("weight") * F.col("trend")).alias("score"))
        .join(views, USER_ITEM_KEY, "left_anti")
    )
    return top_k(scored, ["user_id"], [F.desc("score"), "content_id"], k, "item_rank")


def _rank_items_by_topic(views: DataFrame, topics: DataFrame) -> DataFrame:
    """Compute each item's overall and recent view share, and rank by recent share per topic."""
    total_views, recent_views = views.agg(F.count("*"), F.sum("recency")).first()
    topic_items = (
        views.groupBy("content_id")
        .agg(
            (F.count("*") / total_views).alias("view_share"),
            (F.sum("recency") / recent_views).alias("trend"),
        )
        .join(topics, "content_id")
        .withColumns({"rarity": -F.col("trend"), "one": F.lit(1)})
    )
    rank_window = SlicedWindow(
        ["topic"], ["rarity", "content_id"], F.floor(-1000 * F.log("trend"))
    )
    return materialize(
        rank_window.running_sum(topic_items, "one", "position").drop("rarity", "one")
    )


def _compute_user_interests(
    views: DataFrame, topics: DataFrame, rankings: DataFrame
) -> DataFrame:
    """Return each user's interests with their viewed-item counts and scoring weights."""
    user_totals = views.groupBy("user_id").agg(
        F.count("*").alias("views"), *sum_columns("recency")
    )
    topic_shares = rankings.groupBy("topic").agg(*sum_columns("view_share"))
    expected_views = F.col("views") * F.col("view_share")
    lift = (F.col("items_seen") + PRIOR_VIEWS) / (expected_views + PRIOR_VIEWS)
    return (
        views.join(topics, "content_id")
        .groupBy("user_id", "topic")
        .agg(F.count("*").alias("items_seen"))
        .filter((F.col("items_seen") > 1) | (F.col("topic") == CATCH_ALL_TOPIC))
        .join(materialize(user_totals), "user_id")
        .join(materialize(topic_shares), "topic")
        .filter((lift >= MIN_LIFT) | (F.col("topic") == CATCH_ALL_TOPIC))
        .select(
            "user_id", "topic", "items_seen", (F.col("recency") * lift).alias("weight")
        )
    )


def _generate_candidate_positions(interests: DataFrame, k: int) -> DataFrame:
    """Generate enough top rank positions per interest to cover `k` unseen items.

    A user who has viewed most of the catalogue needs most of a topic's ranking, so positions are
    split into blocks and repartitioned to spread the explode across tasks.
    """
    max_position = F.col("items_seen") + k
    block_start = F.explode(
        F.sequence(F.lit(1), max_position, F.lit(POSITIONS_PER_BLOCK))
    )
    block_end = F.least(F.col("first") + POSITIONS_PER_BLOCK - 1, max_position)
    return (
        interests.withColumn("first", block_start)
        .repartition("user_id", "topic", "first")
        .withColumn("position", F.explode(F.sequence("first", block_end)))
    )


def _join_ranked_items(candidates: DataFrame, rankings: DataFrame) -> DataFrame:
    """Join candidate positions to ranked items, replicating items with hot keys once per salt."""
    is_hot_key = (F.col("topic") == CATCH_ALL_TOPIC) & (
        F.col("position") <= HOT_POSITIONS
    )
    n_salts = F.when(is_hot_key, N_SALTS).otherwise(1)
    salted_rankings = rankings.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    salted_candidates = candidates.withColumn(
        "salt", F.pmod(F.hash("user_id"), n_salts)
    )
    return salted_candidates.join(salted_rankings, ["topic", "position", "salt"])
