"""Exact substring deduplication using suffix arrays over bounded-size blocks.

A corpus-wide suffix array would not fit on one machine, and is not needed as long as all
occurrences of a window (a substring of the minimum length) reach the same block.

1. Assign each window an anchor, identical for equal windows. An anchor seen once has no repeats.
2. Assign each remaining anchor a route (a partition key). Rare anchors are routed by one of their
   locations, which keeps a long shared passage together. Frequent anchors are their own route.
3. Extract adjacent windows with the same route as a region. Deduplicate identical regions into a
   single weighted region, regardless of how many copies there are.
4. Hash-partition routes into blocks and find each block's repeats from its Burrows-Wheeler
   transform.

A route that is still oversized, such as the boundary of a passage shared by a third of all
documents, gets a second pass with whole windows as anchors. Hashes are only used for routing;
substring equality is checked on the bytes.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grandstand.llm.anchors import find_anchor_runs
from grandstand.llm.batches import split_batches_by_size, to_bytes_and_offsets
from grandstand.llm.bwt import flag_repeat_starts
from grandstand.llm.columns import let
from grandstand.llm.hashing import LOAD_BYTES
from grandstand.llm.runtime import ship_library, get_shuffle_partitions, working_tables
from grandstand.scratch import materialize

ANCHOR_BYTES = 64
RARE_ANCHOR_RUNS = 16
NEIGHBOURHOOD_BITS = 13
BLOCK_BYTES = 256 << 10
MAX_ROUTE_BYTES = 1 << 20

_SPANS_TYPE = "array<struct<start long, end long>>"


def find_repeats(documents: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Add a `repeats` column: the maximal UTF-8 byte spans of `text` covered by substrings of
    length `min_bytes` that also occur elsewhere. Each span has a zero-based `start` and an `end`.

    All occurrences are reported, including overlapping ones and those within a single document.
    Matches never cross document boundaries.

    Null, empty or short text has no repeats, and long text is searched in full. Each row is a
    separate document regardless of its id, so duplicate rows match each other. An existing
    `repeats` column is replaced, and empty input produces empty output.
    """
    return _with_repeats(documents.drop("repeats"), min_bytes).select(
        "row.*", "repeats"
    )


def remove_repeats(documents: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove all spans found by `find_repeats` from each document's `text`.

    A character is removed if any of its bytes is. Documents without repeats, including those with
    null text, are unchanged. Documents reduced to only whitespace are dropped.
    """
    with_repeats = _with_repeats(documents, min_bytes)
    text = F.col("row.text")
    has_no_repeats = F.size("repeats") == 0
    remaining_text = F.when(has_no_repeats, text).otherwise(
        strip_repeated_text(text, F.col("repeats"))
    )
    deduplicated = with_repeats.withColumn(
        "row", F.col("row").withField("text", remaining_text)
    )
    return deduplicated.filter(has_no_repeats | text.rlike(r"\S")).select("row.*")


def strip_repeated_bytes(text: Column, repeats: Column) -> Column:
    """Return the UTF-8 bytes of `text` outside the `repeats` spans."""
    return _concat_gaps(text, repeats, lambda data, offset, step: offset).cast("binary")


def strip_repeated_text(text: Column, repeats: Column) -> Column:
    """Return the characters of `text` entirely outside the `repeats` spans."""

    def align_to_char_boundary(data: Column, offset: Column, step: int) -> Column:
        def boundary_or_null(position: Column) -> Column:
            is_continuation_byte = F.substr(data, position + 1, F.lit(1)).between(
                b"\x80", b"\xbf"
            )
            return F.when(~is_continuation_byte, position)

        return F.coalesce(
            *(boundary_or_null(offset + step * i) for i in range(4)), offset
        )

    return _concat_gaps(text, repeats, align_to_char_boundary)


def _concat_gaps(
    text: Column, repeats: Column, align_offset: Callable[[Column, Column, int], Column]
) -> Column:
    """Concatenate the gaps between repeats, moving each gap's ends inward with `align_offset`."""

    def concat_gaps(data: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            start = align_offset(data, start, 1)
            end = align_offset(data, end, -1)
            return F.substr(data, start + 1, end - start).cast("string")

        starts = F.array_prepend(repeats["end"], F.lit(0).cast("long"))
        ends = F.array_append(repeats["start"], F.length(data).cast("long"))
        return F.array_join(F.zip_with(starts, ends, extract_gap), "")

    return let(text.cast("binary"), concat_gaps)


def _with_repeats(documents: DataFrame, min_bytes: int) -> DataFrame:
    """Return each document as a `row` struct alongside its `repeats`."""
    if min_bytes < LOAD_BYTES:
        raise ValueError(f"Repeats must be at least {LOAD_BYTES} bytes long")
    spark = documents.sparkSession
    ship_library(spark)
    with working_tables(spark) as materialize_result:
        row_id = F.monotonically_increasing_id().alias("id")
        rows = materialize_result(documents.select(F.struct("*").alias("row"), row_id))
        data = F.col("row.text").cast("binary").alias("data")
        strings = rows.select("id", data, F.lit(1).cast("long").alias("copies"))
        anchor_bytes = max(LOAD_BYTES, min(ANCHOR_BYTES, min_bytes // 2))
        candidates = strings.filter(F.length("data") >= min_bytes)
        spans = materialize_result(
            _find_repeated_spans(candidates, min_bytes, anchor_bytes)
        )
    repeats = F.coalesce("repeats", F.array().cast(_SPANS_TYPE)).alias("repeats")
    # Avoid a broadcast: spans grow with the corpus, and compressed files understate their size.
    return rows.join(spans.hint("shuffle_hash"), "id", "left").select("row", repeats)


def _find_repeated_spans(
    strings: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Return the `repeats` of each `id` that has any, given `data` strings weighted by `copies`."""
    regions = materialize(_extract_candidate_regions(strings, min_bytes, anchor_bytes))
    unique_regions = materialize(
        regions.groupBy("route", "digest", "data")
        .agg(F.sum("copies").alias("copies"))
        .withColumns(
            {"id": F.monotonically_increasing_id(), "n_bytes": F.length("data")}
        )
    )
    route_sizes = unique_regions.groupBy("route").agg(F.sum("n_bytes").alias("load"))
    total_bytes, largest_route_bytes = route_sizes.agg(
        F.sum("load"), F.max("load")
    ).first()
    n_blocks = max(
        (total_bytes or 0) // BLOCK_BYTES, get_shuffle_partitions(strings.sparkSession)
    )
    if anchor_bytes < min_bytes and (largest_route_bytes or 0) > MAX_ROUTE_BYTES:
        skewed_routes = materialize(route_sizes.filter(F.col("load") > MAX_ROUTE_BYTES))
        skewed_spans = _find_repeated_spans(
            unique_regions.join(skewed_routes, "route", "semi"), min_bytes, min_bytes
        )
        matches = _search_regions(
            unique_regions.join(skewed_routes, "route", "anti"), n_blocks, min_bytes
        )
        matches = matches.union(
            materialize(skewed_spans).select("id", F.inline("repeats"))
        )
    else:
        matches = _search_regions(unique_regions, n_blocks, min_bytes)
    matches_by_digest = matches.join(unique_regions.select("id", "digest"), "id").drop(
        "id"
    )
    occurrences = regions.select("id", "offset", "digest").join(
        matches_by_digest, "digest"
    )
    spans = occurrences.selectExpr(
        "id", "offset + start AS start", "offset + end AS end"
    )
    sorted_spans = spans.groupBy("id").agg(
        _collect_sorted_structs("start", "end").alias("spans")
    )
    repeats = _merge_spans(
        F.col("spans"), lambda span, next_span: next_span["start"] <= span["end"]
    )
    return sorted_spans.select("id", repeats.alias("repeats"))


def _extract_candidate_regions(
    strings: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Extract the regions that may contain repeats, each with its `data`, `offset` and `route`."""
    strings = strings.select("id", "data", "copies")
    runs = materialize(_extract_anchor_runs(strings, min_bytes, anchor_bytes))
    location_key = F.xxhash64("id", F.shiftright("start", NEIGHBOURHOOD_BITS))
    # Whole-window anchors add no new bytes to their target location, so they cannot cause skew.
    route_by_location = F.lit(anchor_bytes == min_bytes) | (
        F.count("*") <= RARE_ANCHOR_RUNS
    )
    anchors = runs.groupBy("anchor").agg(
        F.sum("copies").alias("copies"),
        route_by_location.alias("goes_home"),
        F.min(location_key).alias("home"),
    )
    route = (
        F.when(F.col("goes_home"), F.col("home"))
        .otherwise(F.col("anchor"))
        .alias("route")
    )
    routes = materialize(
        anchors.filter(F.col("copies") > 1).select("anchor", "goes_home", route)
    )

    def can_merge_runs(run: Column, next_run: Column) -> Column:
        is_adjacent = next_run["start"] == run["end"] - min_bytes + 1
        return is_adjacent & run["goes_home"] & (next_run["route"] == run["route"])

    candidate_regions = materialize(
        runs.join(routes, "anchor")
        .groupBy("id")
        .agg(
            _collect_sorted_structs("start", "end", "route", "goes_home").alias("runs")
        )
        .select("id", _merge_spans(F.col("runs"), can_merge_runs).alias("regions"))
    )
    data = F.substr("data", F.col("start") + 1, F.col("end") - F.col("start"))
    return (
        strings.join(candidate_regions.hint("shuffle_hash"), "id")
        .select("id", "data", "copies", F.inline("regions"))
        .select(
            "id", F.col("start").alias("offset"), "route", "copies", data.alias("data")
        )
        .withColumn("digest", F.unhex(F.sha2("data", 256)))
    )


def _extract_anchor_runs(
    strings: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "data"):
            data, offsets = to_bytes_and_offsets(batch["data"])
            runs = find_anchor_runs(data, offsets, min_bytes, anchor_bytes)
            copies = batch["copies"].to_numpy()[runs.string] + runs.recurs
            columns = [
                batch["id"].take(runs.string),
                runs.start,
                runs.end,
                runs.anchor,
                copies,
            ]
            yield pa.record_batch(
                columns, names=["id", "start", "end", "anchor", "copies"]
            )

    return strings.mapInArrow(
        extract_runs, "id long, start long, end long, anchor long, copies long"
    )


def _search_regions(regions: DataFrame, n_blocks: int, min_bytes: int) -> DataFrame:
    """Find runs of repeated windows within the regions, searching each block independently."""

    def search_block(block: pa.Table) -> pa.Table:
        data, offsets = to_bytes_and_offsets(block["data"])
        sizes = np.diff(offsets)
        weights = np.repeat(
            np.minimum(block["copies"].to_numpy(), 2).astype(np.uint8), sizes
        )
        # Mask windows that cross a region boundary, since they do not exist in the corpus.
        weights[(offsets[1:, None] - np.arange(1, min_bytes)).ravel()] = 0
        is_repeat_start = flag_repeat_starts(data, weights, min_bytes)
        edges = np.flatnonzero(np.diff(is_repeat_start, prepend=False, append=False))
        region_idx = np.searchsorted(offsets, edges[::2], "right") - 1
        start = edges[::2] - offsets[region_idx]
        end = edges[1::2] - offsets[region_idx] + min_bytes - 1
        return pa.table(
            {"id": block["id"].take(region_idx), "start": start, "end": end}
        )

    block_id = F.pmod(F.xxhash64("route"), F.lit(n_blocks)).alias("block")
    blocks = regions.select("id", "data", "copies", block_id).groupBy("block")
    return blocks.applyInArrow(search_block, "id long, start long, end long")


def _collect_sorted_structs(*fields: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*fields)))


def _merge_spans(
    spans: Column, can_merge: Callable[[Column, Column], Column]
) -> Column:
    """Merge consecutive sorted spans that satisfy `can_merge`. Assumes non-decreasing ends."""

    def is_group_start(index: Column) -> Column:
        return ~can_merge(F.get(spans, index - 1), F.get(spans, index)).eqNullSafe(True)

    first_spans = F.filter(spans, lambda _, index: is_group_start(index))
    last_spans = F.filter(spans, lambda _, index: is_group_start(index + 1))
    return F.zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )
