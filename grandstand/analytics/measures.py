"""Standard engagement measures shared by all reports."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grandstand.functions.aggregates import sum_columns
from grandstand.models.fact import is_completed
from grandstand.scratch import materialize

STANDARD_MEASURES = (
    "interactions",
    "user_count",
    "session_count",
    "total_seconds",
    "total_scrolls",
    "completions",
    "completion_rate",
)
ADDITIVE_MEASURES = ("interactions", "total_seconds", "total_scrolls", "completions")
ADDITIVE_INPUT_COLUMNS = ("time_spent_seconds", "scroll_count", "completed_flag")
ROLLUP_MASK_COLUMN = "rollup_mask"

# Aggregate expressions over interactions.
MEASURES = {
    "interactions": lambda: F.count("*"),
    "user_count": lambda: F.countDistinct("user_id"),
    "session_count": lambda: F.countDistinct("session_id"),
    "item_count": lambda: F.countDistinct("content_id"),
    "total_seconds": lambda: F.sum("time_spent_seconds"),
    "total_scrolls": lambda: F.sum("scroll_count"),
    "completions": lambda: F.count_if(is_completed()),
    "completion_rate": lambda: F.try_divide(F.count_if(is_completed()), F.count("*")),
    "mean_seconds": lambda: F.avg("time_spent_seconds"),
    "mean_completion_pct": lambda: F.avg("completion_pct_max"),
}


def measures(*names: str) -> list[Column]:
    """Return aliased expressions for the named measures, for use in `agg` over interactions."""
    return [MEASURES[name]().alias(name) for name in names]


def aggregate_grouping_sets(
    interactions: DataFrame,
    dimensions: Sequence[str],
    masks: Collection[int],
    of_session: Collection[str] = (),
    of_user: Collection[str] = (),
) -> DataFrame:
    """Aggregate the standard measures over multiple grouping sets, identified by `rollup_mask`.

    As with `grouping_id`, a mask has a bit set for each rolled-up dimension, and the first
    dimension is the most significant bit.

    `cube` would expand every interaction into three rows per grouping set to compute two distinct
    counts. Instead, additive measures are rolled up from the finest grain, and users and sessions
    are deduplicated before being expanded. Each dimension in `of_session` has a single value per
    session, so session counts are additive across it. The same applies to users and `of_user`.
    """
    dimension_bits = {
        name: 1 << position for position, name in enumerate(reversed(dimensions))
    }
    session_totals = materialize(
        interactions.groupBy("user_id", "session_id", *dimensions).agg(
            *measures(*ADDITIVE_MEASURES)
        )
    )

    def expand_grouping_sets(df: DataFrame, target_masks: Collection[int]) -> DataFrame:
        masked_dims = {
            name: F.when(F.col(ROLLUP_MASK_COLUMN).bitwiseAND(bit) == 0, F.col(name))
            for name, bit in dimension_bits.items()
        }
        return df.withColumn(
            ROLLUP_MASK_COLUMN, F.explode(F.lit(sorted(target_masks)))
        ).withColumns(masked_dims)

    def count_distinct_keys(
        key: str, additive_dims: Collection[str], output_col: str
    ) -> DataFrame:
        non_additive_bits = sum(
            bit
            for dimension, bit in dimension_bits.items()
            if dimension not in additive_dims
        )
        non_additive_masks = {mask & non_additive_bits for mask in masks}
        key_cells = (
            session_totals.filter(F.isnotnull(key)).select(key, *dimensions).distinct()
        )
        # Each key now has at most one row per cell, so one task can deduplicate its expanded rows.
        counts = (
            expand_grouping_sets(key_cells.repartition(key), non_additive_masks)
            .groupBy(F.col(ROLLUP_MASK_COLUMN).alias("free_mask"), *dimensions)
            .agg(F.countDistinct(key).alias(output_col))
        )
        return expand_grouping_sets(counts, masks).filter(
            F.col(ROLLUP_MASK_COLUMN).bitwiseAND(non_additive_bits)
            == F.col("free_mask")
        )

    cell_totals = session_totals.groupBy(*dimensions).agg(
        *sum_columns(*ADDITIVE_MEASURES)
    )
    partials = expand_grouping_sets(cell_totals, masks)
    for entity, additive_dims in (("user", of_user), ("session", of_session)):
        counts = count_distinct_keys(f"{entity}_id", additive_dims, f"{entity}_count")
        partials = partials.unionByName(counts, allowMissingColumns=True)
    return merge_partial_aggregates(partials, ROLLUP_MASK_COLUMN, *dimensions)


def merge_partial_aggregates(partials: DataFrame, *group_cols: str) -> DataFrame:
    """Merge partial counts and sums into the standard measures for each group."""
    return (
        partials.groupBy(*group_cols)
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in STANDARD_MEASURES[:-1]
            )
        )
        .withColumn("completion_rate", F.col("completions") / F.col("interactions"))
    )
