"""Graph algorithms as iterative joins over an edge table with `source` and `target` columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grandstand.scratch import LoopState, materialize, scratch_scope

ITERATIONS_PER_PASS = 5
EDGES_PER_SALT = 100_000


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute the weighted PageRank `score` of each `node` to within a relative `tolerance`.

    Edges must have a positive `weight`. Dangling nodes teleport uniformly, so the scores are
    proportional to the solution of `x = teleport + damping * inflow(x)` for any constant
    `teleport`. The convergence criterion follows: if an iteration changes no value by more than
    `e * teleport`, every value is within relative error `e` of that solution, and normalising at
    most doubles the error.
    """
    transitions, salt_counts = _build_salted_transitions(edges, damping)
    state = LoopState(
        nodes.join(salt_counts, "node", "left").select(
            "node",
            F.coalesce("salts", F.lit(0)).alias("salts"),
            F.lit(1.0).alias("score"),
        )
    )
    # Redistribute the teleport mass evenly across nodes to keep the total score stable.
    teleport_mass = F.when(F.col("salts") > 0, 1 - damping).otherwise(1.0) * F.col(
        "score"
    )
    teleport = state.rows.agg(F.avg(teleport_mass)).first()[0]
    if teleport is None:
        return state.rows.select("node", "score")
    while True:
        scores = state.rows.drop("before")
        base_scores = scores.withColumn("score", F.lit(teleport))
        for _ in range(ITERATIONS_PER_PASS):
            previous_state = scores
            scores = _propagate_scores(scores, transitions, base_scores)
        previous_scores = previous_state.select("node", F.col("score").alias("before"))
        state.replace(scores.join(previous_scores, "node"))
        max_delta, total_score, next_teleport = state.rows.agg(
            F.max(F.abs(F.col("score") - F.col("before"))),
            F.sum("score"),
            F.avg(teleport_mass),
        ).first()
        if max_delta <= teleport * tolerance / (2 + tolerance):
            return state.rows.select(
                "node", (F.col("score") / total_score).alias("score")
            )
        teleport = next_teleport


def _build_salted_transitions(
    edges: DataFrame, damping: float
) -> tuple[DataFrame, DataFrame]:
    """Return each edge's damped transition probability and each source node's salt count.

    Edges of high-degree nodes are salted so that no single task joins all of them.
    """
    source_stats = materialize(
        edges.groupBy("source").agg(
            F.sum("weight").alias("outgoing"),
            F.ceil(F.count("*") / EDGES_PER_SALT).alias("salts"),
        )
    )
    transitions = edges.join(source_stats, "source").select(
        F.col("source").alias("node"),
        F.pmod(F.xxhash64("target"), F.col("salts")).alias("salt"),
        "target",
        (damping * F.col("weight") / F.col("outgoing")).alias("share"),
    )
    return materialize(transitions), source_stats.select(
        F.col("source").alias("node"), "salts"
    )


def _propagate_scores(
    state: DataFrame, transitions: DataFrame, base_scores: DataFrame
) -> DataFrame:
    salted = state.filter(F.col("salts") > 0).select(
        "node",
        "score",
        F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"),
    )
    contributions = transitions.join(salted, ["node", "salt"]).select(
        F.col("target").alias("node"), (F.col("score") * F.col("share")).alias("score")
    )
    return (
        base_scores.unionByName(contributions, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.max("salts").alias("salts"), F.sum("score").alias("score"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` on an undirected edge with the minimum node ID in its `component`.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). These steps never increase the edge count and collapse a path of
    any length in a logarithmic number of iterations, until every component is a star centred on
    its minimum node.
    """
    edge_state = LoopState(
        edges.filter(F.col("source") != F.col("target"))
        .select(
            F.greatest("source", "target").alias("node"),
            F.least("source", "target").alias("other"),
        )
        .distinct()
    )
    while True:
        with scratch_scope(edges.sparkSession) as retain:
            neighbours = edge_state.rows.union(edge_state.rows.select("other", "node"))
            node_stats = materialize(
                neighbours.groupBy("node").agg(
                    F.least(F.min("other"), F.col("node")).alias("least"),
                    F.count("*").alias("degree"),
                )
            )
            if node_stats.filter(
                (F.col("least") < F.col("node")) & (F.col("degree") > 1)
            ).isEmpty():
                return retain(
                    node_stats.select("node", F.col("least").alias("component"))
                )
            larger_neighbours = neighbours.filter(F.col("other") > F.col("node")).join(
                node_stats, "node"
            )
            edge_state.replace(
                _small_star(
                    larger_neighbours.select("other", "least").toDF("node", "other")
                )
            )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = materialize(
        edges.groupBy("node").agg(F.min("other").alias("least"))
    )
    relinked = edges.join(min_neighbours, "node").filter(
        F.col("other") != F.col("least")
    )
    return (
        min_neighbours.union(relinked.select("other", "least"))
        .toDF("node", "other")
        .distinct()
    )
