"""The category hierarchy of sports, leagues and teams.

All models here derive from `build_ancestor_chains`, which traverses the tree once. Depth is
unlimited, and missing parents and cycles terminate a chain instead of failing the job.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grandstand.scratch import materialize

DOUBLINGS_PER_PASS = 3


def build_ancestor_chains(categories: DataFrame) -> DataFrame:
    """Build each category's `chain`: its own id followed by its existing ancestors, nearest first.

    Uses pointer doubling: each step appends the next ancestor's chain, doubling the depth
    covered, so a tree of depth d takes about log2(d) joins.
    """
    parent_id = F.nullif("parent_category_id", "category_id")
    chains = categories.select(
        "category_id", F.array("category_id").alias("chain"), parent_id.alias("next_id")
    )
    while True:
        for _ in range(DOUBLINGS_PER_PASS):
            chains = _double_chains(chains)
        chains = materialize(chains)
        if chains.filter(F.isnotnull("next_id")).isEmpty():
            return chains.drop("next_id")


def _double_chains(chains: DataFrame) -> DataFrame:
    next_chains = chains.toDF("next_id", "onward_chain", "onward_id")
    chain = F.coalesce(F.array_union("chain", "onward_chain"), "chain")
    unvisited_id = F.when(
        ~F.array_contains(chain, F.col("onward_id")), F.col("onward_id")
    )
    return chains.join(next_chains, "next_id", "left").select(
        "category_id", chain.alias("chain"), unvisited_id.alias("next_id")
    )


def build_category_closure(chains: DataFrame) -> DataFrame:
    """Build the closure table of ancestor-descendant pairs and depths. Self pairs have depth 0."""
    return chains.select(
        "category_id", F.posexplode("chain").alias("depth", "ancestor")
    ).select(
        F.col("ancestor").alias("ancestor_category_id"),
        F.col("category_id").alias("descendant_category_id"),
        "depth",
    )


def roll_up(df: DataFrame, closure: DataFrame) -> DataFrame:
    """Fan out each row to its `category_id` and every ancestor, adding `depth`.

    The original category is kept in `descendant_category_id`. Unknown categories are dropped.
    """
    return (
        df.withColumnRenamed("category_id", "descendant_category_id")
        .join(closure, "descendant_category_id")
        .withColumnRenamed("ancestor_category_id", "category_id")
    )


def filter_categories_by_level(categories: DataFrame, level: str) -> DataFrame:
    """Return the categories at the given level: sport, league or team."""
    return categories.filter(F.col("category_level") == level)


def filter_closure_by_level(
    closure: DataFrame, categories: DataFrame, level: str
) -> DataFrame:
    """Return the closure rows whose ancestor is at the given level."""
    ancestors = filter_categories_by_level(categories, level).select(
        F.col("category_id").alias("ancestor_category_id")
    )
    return closure.join(ancestors, "ancestor_category_id", "left_semi")


def flatten_team_hierarchy(categories: DataFrame, closure: DataFrame) -> DataFrame:
    """Return one row per team with its nearest league and sport, each null if missing."""
    teams = filter_categories_by_level(categories, "team").select(
        "category_id", F.col("category_name").alias("team_name")
    )
    team_ancestors = roll_up(teams, closure).join(categories, "category_id")
    agg_exprs = []
    for level in ("league", "sport"):
        distance = F.when(F.col("category_level") == level, F.col("depth"))
        agg_exprs += [
            F.min_by("category_id", distance).alias(f"{level}_id"),
            F.min_by("category_name", distance).alias(f"{level}_name"),
        ]
    team_id = F.col("descendant_category_id").alias("team_id")
    return team_ancestors.groupBy(team_id, "team_name").agg(*agg_exprs)
