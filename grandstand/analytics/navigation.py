"""Item-to-item transitions and co-engagement within sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grandstand.models.fact import GRAIN
from grandstand.operators.cooccurrence import MAX_SMALL_BASKET_SIZE, Baskets
from grandstand.operators.graphs import connected_components, page_rank
from grandstand.operators.ranking import top_k
from grandstand.operators.sequences import SlicedWindow
from grandstand.scratch import materialize

MIN_SHARED_SESSIONS = 2
MIN_LINK_JACCARD = 0.1


def count_transitions(interactions: DataFrame) -> DataFrame:
    """Count transitions between consecutive items in a user's session, ordered by first event."""
    visits = interactions.filter(F.isnotnull("session_id")).select(
        *GRAIN, "first_event_ts"
    )
    session_window = SlicedWindow.by_time(
        ["user_id", "session_id"], "first_event_ts", "content_id"
    )
    return (
        session_window.lead(visits, "content_id", "to_content_id")
        .filter(F.isnotnull("to_content_id"))
        .groupBy(F.col("content_id").alias("from_content_id"), "to_content_id")
        .agg(F.count("*").alias("move_count"))
    )


def compute_transition_probabilities(interactions: DataFrame) -> DataFrame:
    """Return each transition's count and its share of the source item's outgoing transitions."""
    counts = materialize(count_transitions(interactions))
    outgoing = materialize(
        counts.groupBy("from_content_id").agg(F.sum("move_count").alias("total"))
    )
    probability = F.col("move_count") / F.col("total")
    return (
        counts.join(outgoing, "from_content_id")
        .withColumn("move_share", probability)
        .drop("total")
    )


def compute_navigation_pagerank(interactions: DataFrame) -> DataFrame:
    """Compute each item's PageRank in the transition graph and its incoming transition count."""
    visits = materialize(interactions.select(*GRAIN, "first_event_ts"))
    edges = materialize(count_transitions(visits).toDF("source", "target", "weight"))
    nodes = visits.select(F.col("content_id").alias("node")).distinct()
    incoming = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("moves_in")
    )
    return (
        page_rank(nodes, edges)
        .join(incoming, "node", "left")
        .fillna(0, subset=["moves_in"])
        .select(F.col("node").alias("content_id"), "moves_in", "score")
    )


def _build_session_baskets(events: DataFrame, small_session: int) -> Baskets:
    session_items = events.filter(F.isnotnull("session_id")).select(
        "session_id", "content_id"
    )
    return Baskets(session_items.toDF("basket", "item"), small_session)


def compute_co_engagement(
    events: DataFrame, k: int = 10, small_session: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Return each item's top `k` related items by shared sessions, breaking ties by lowest id.

    The result is exact for any session size; `small_session` only affects the execution strategy.
    """
    baskets = _build_session_baskets(events, small_session)
    # Keep `k + 1` representatives, since an item may itself be one of its partner's representatives.
    pairs = baskets.shared_baskets(prefer=["item"], keep=k + 1)
    both_directions = F.array(
        F.struct("item", "partner"),
        F.struct(F.col("partner").alias("item"), F.col("item").alias("partner")),
    )
    frequent_pairs = pairs.filter(F.col("shared") >= MIN_SHARED_SESSIONS)
    related = frequent_pairs.select(F.inline(both_directions), "shared")
    top_related = top_k(
        related, ["item"], [F.desc("shared"), "partner"], k, "related_rank"
    )
    return baskets.with_jaccard(top_related).select(
        F.col("item").alias("content_id"),
        "related_rank",
        F.col("partner").alias("related_content_id"),
        F.col("shared").alias("shared_sessions"),
        "jaccard",
    )


def cluster_stories(
    events: DataFrame, small_session: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Cluster items into connected components, linking pairs with high session overlap.

    Among equivalent items, the one in the fewest sessions has the highest Jaccard similarity to
    any other item. Edges to that representative therefore give the same components as all edges.
    """
    baskets = _build_session_baskets(events, small_session)
    pairs = baskets.shared_baskets(prefer=["baskets", "item"], keep=1)
    edges = (
        baskets.with_jaccard(pairs.filter(F.col("shared") >= MIN_SHARED_SESSIONS))
        .filter(F.col("jaccard") >= MIN_LINK_JACCARD)
        .select(F.col("item").alias("source"), F.col("partner").alias("target"))
    )
    members = connected_components(edges).toDF("content_id", "cluster_id")
    sizes = materialize(
        members.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    )
    items = events.select("content_id").distinct()
    return items.join(members.join(sizes, "cluster_id"), "content_id", "left").select(
        "content_id",
        F.coalesce("cluster_id", "content_id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )
