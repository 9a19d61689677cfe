"""Mix sources to target weights using balanced sampling.

A source's sampling rate, its target divided by its size, is the expected number of copies of each
of its documents. The integer part is guaranteed. The fractional part is sampled with the cube
method, so each source's word and document counts are close to their targets in every sample, not
just in expectation. For large sources, the flight phase runs in groups of bounded size, and only
the undecided documents are regrouped for the next round.
"""

from collections.abc import Mapping
from random import Random

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grandstand.llm import cube
from grandstand.llm.columns import (
    document_key,
    document_text,
    floor_div,
    deduplicate_and_join,
    word_count,
)
from grandstand.llm.runtime import ship_library, working_tables
from grandstand.operators.frames import union_all
from grandstand.scratch import materialize

UNITS_PER_GROUP = 4096


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Build a weight expression for `plan_mix` from a mapping of source names to weights."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), weight)
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(default))


def plan_mix(
    documents: DataFrame,
    weight: Column,
    volume: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many `copies` of each document to include in the mix.

    A budget of `volume` times the total word count is allocated to sources by `weight`, an
    expression over `source`, `source_size` and `source_rank` (zero-based, in code point order,
    nulls last). Each `target` is capped at `max_repeats` times `source_size`; the excess is
    redistributed to the other sources by weight.

    The result has one row per `key` (distinct `doc_id`, `source` and text), with its `size` in
    words. The key's `n_rows` duplicate rows share its copies, at most `max_repeats` each. The plan
    is deterministic for a given input and `seed`, regardless of row order or partitioning.

    Null sources and IDs are treated as regular values. Null or empty text has size 0. Sources with
    no words or no positive weight get no copies. Documents are never split, so a source can miss
    its target by up to half of its longest document. Other columns are ignored, and empty input
    gives an empty plan.
    """
    spark = documents.sparkSession
    ship_library(spark)
    with working_tables(spark) as persist_result:
        document_sizes = documents.select(
            _mix_key(), word_count(document_text()).alias("size")
        )
        units = materialize(
            document_sizes.groupBy("key", "size").agg(F.count("*").alias("n_rows"))
        )
        sources = materialize(
            _compute_source_targets(units, weight, volume, max_repeats)
        )
        sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
        expected_copies = F.col("n_rows") * sampling_rate
        key_hash = F.xxhash64(F.lit(seed), "key")
        join_condition = F.col("key.source").eqNullSafe(F.col("source"))
        sampling_units = units.join(sources, join_condition).withColumns(
            {
                "certain": F.floor(expected_copies),
                "chance": expected_copies - F.floor(expected_copies),
                "lot": key_hash,
                "group": F.pmod(key_hash, F.col("n_groups")),
            }
        )
        decided_units = _run_balanced_sampling(
            sampling_units, sources.agg(F.max("n_groups")).first()[0] or 1
        )
        copies = (F.col("certain") + F.col("chance").cast("long")).alias("copies")
        columns = (
            "key.document.doc_id",
            "source",
            "size",
            "n_rows",
            "source_size",
            "target",
        )
        return persist_result(decided_units.select("key", *columns, copies))


def mix_sources(
    documents: DataFrame,
    weight: Column,
    volume: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Resample the documents according to `plan_mix`, leaving their columns unchanged.

    Row order is randomized within each partition to spread out the copies of a document. Rows with
    the same ID, source and text are represented by an arbitrary one of them.
    """
    plan = plan_mix(documents, weight, volume, max_repeats, seed)
    sampled = deduplicate_and_join(
        documents, _mix_key(), plan.select("key", "copies")
    ).filter("copies > 0")
    replicated = sampled.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return replicated.sortWithinPartitions(
        F.xxhash64(F.lit(seed), "key", "copy")
    ).select("row.*")


def distribute_copies_to_rows(plan: DataFrame) -> DataFrame:
    """Expand the plan to one row per input row, splitting `copies` evenly across duplicates."""
    rows = plan.withColumn(
        "row_no", F.explode(F.sequence(F.lit(0), F.col("n_rows") - 1))
    )
    copies_per_row = floor_div(F.col("copies") + F.col("row_no"), F.col("n_rows"))
    return rows.withColumn("copies", copies_per_row).drop("key", "n_rows", "row_no")


def _mix_key() -> Column:
    source = F.col("source").cast("string").alias("source")
    return F.struct(source, document_key().alias("document")).alias("key")


def _compute_source_targets(
    units: DataFrame, weight: Column, volume: float, max_repeats: int
) -> DataFrame:
    """Compute each source's target word count by weighted water-filling.

    All sources get the same level of words per unit of weight, up to their caps. With sources in
    saturation order, each gives a candidate level by assuming that exactly the preceding ones are
    capped. No candidate exceeds the true level, so the maximum is the correct one.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = (
        units.groupBy("key.source")
        .agg(
            F.sum(F.col("size") * F.col("n_rows")).alias("source_size"),
            F.ceil(F.count("*") / UNITS_PER_GROUP).alias("n_groups"),
        )
        .withColumn("source_rank", rank)
        .withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
        .withColumn("cap", F.col("source_size") * max_repeats)
    )
    saturation_order = [F.try_divide("cap", "weight"), F.col("source_rank")]
    prefix_window = Window.orderBy(*(key.asc_nulls_last() for key in saturation_order))
    suffix_window = Window.orderBy(
        *(key.desc_nulls_first() for key in saturation_order)
    )
    global_window = Window.partitionBy()
    capped_words = F.sum("cap").over(prefix_window) - F.col("cap")
    remaining_budget = volume * F.sum("source_size").over(global_window) - capped_words
    levels = sources.withColumn(
        "level", F.try_divide(remaining_budget, F.sum("weight").over(suffix_window))
    )
    uncapped_target = F.coalesce(
        F.max("level").over(global_window), F.lit(0.0)
    ) * F.col("weight")
    return levels.select(
        "source",
        "source_size",
        "n_groups",
        F.least("cap", uncapped_target).alias("target"),
    )


def _run_balanced_sampling(units: DataFrame, max_groups: int) -> DataFrame:
    """Resolve each unit's inclusion probability (`chance`) to 0 or 1.

    Groups are merged after each round until every source has a single group.
    """
    groups_per_merge = UNITS_PER_GROUP // 2
    is_undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    decided_dfs = []
    while True:
        updated_units = units.groupBy("source", "group").applyInArrow(
            _run_group_flight_phase, units.schema
        )
        if max_groups == 1:
            return union_all([*decided_dfs, updated_units])
        updated_units = materialize(updated_units)
        decided_dfs.append(updated_units.filter(~is_undecided))
        units = updated_units.filter(is_undecided).withColumns(
            {
                "group": floor_div(F.col("group"), groups_per_merge),
                "n_groups": F.ceil(F.col("n_groups") / groups_per_merge),
            }
        )
        max_groups = -(-max_groups // groups_per_merge)


def _run_group_flight_phase(group: pa.Table) -> pa.Table:
    group = group.sort_by([("size", "descending"), ("lot", "ascending")])
    units = list(
        map(cube.SamplingUnit, group["size"].to_pylist(), group["chance"].to_pylist())
    )
    rng = Random(sum(group["lot"].to_pylist()))
    undecided = [unit for unit in units if unit.is_open]
    cube.run_flight_phase(undecided, rng)
    if group["n_groups"][0].as_py() == 1:
        cube.run_landing_phase(undecided, rng)
    probabilities = pa.array([unit.chance for unit in units], pa.float64())
    return group.set_column(
        group.schema.get_field_index("chance"), group.field("chance"), probabilities
    )
