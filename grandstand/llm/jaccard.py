"""Exact Jaccard similarity join on word shingles, using vertical partitioning.

Based on Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics"
(2017). The global shingle order is partitioned into fragments, and each set is split into the
corresponding segments. A pair's overlap is computed per fragment and then summed.

Only candidate pairs that could reach the threshold are verified. They must share one of their
rarest shingles (prefix filter), have enough shingles remaining after it (length filter), and not
differ in too many parity bits (parity filter). These filters produce no false negatives.
Identical sets are deduplicated before the join.

All operators in this module lowercase A-Z and split words on ASCII whitespace. A text shorter than
the shingle size is a single shingle. Null or blank text has no shingles and matches nothing. Long
texts are not truncated. `doc_id` may be null or duplicated, other columns are ignored, and empty
input gives an empty result.
"""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grandstand.llm.columns import document_key, floor_div, deduplicate_and_join
from grandstand.llm.components import find_connected_components
from grandstand.llm.runtime import ship_library, working_tables
from grandstand.llm.shingles import PARITY_WORDS, build_ordered_sets
from grandstand.operators.frames import left_join_bypassing_nulls
from grandstand.scratch import materialize

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8
POSTINGS_PER_SALT = 256


class SimilarityGraph(NamedTuple):
    """A graph with distinct shingle sets as nodes and similar pairs as edges.

    `members` maps each `doc_id` to its `set_id`, which is null if no match is possible.
    `pairs` holds the `source`, `target` and `jaccard` similarity of each edge.
    """

    members: DataFrame
    pairs: DataFrame


def build_similarity_graph(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
) -> SimilarityGraph:
    """Build the graph of all pairs of sets that meet the similarity threshold.

    A cluster of near-duplicates has quadratically many edges; finding components needs far fewer.
    """
    with working_tables(documents.sparkSession) as persist_result:
        similarity_join = _SetSimilarityJoin(documents, shingle_words, threshold)
        members = similarity_join.members().select("key.doc_id", "n_shingles", "set_id")
        singleton_postings = similarity_join.postings.withColumn(
            "component", F.col("set_id")
        )
        pairs = similarity_join.linked(
            _find_cross_component_candidates(
                singleton_postings, similarity_join.threshold
            )
        )
        return SimilarityGraph(persist_result(members), persist_result(pairs))


def find_jaccard_components(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` for each input row.

    `component_id` is the minimum ID in the row's connected component, including its own, or null
    if all of those IDs are null.
    """
    assignments = _assign_components(documents, shingle_words, threshold)
    return assignments.select(
        "key.doc_id", "n_shingles", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
) -> DataFrame:
    """Keep the document with the minimum ID in each component, with its columns unchanged.

    Rows with the same ID and text are deduplicated even if they contain no words.
    """
    duplicates = _assign_components(documents, shingle_words, threshold).filter(
        F.col("key") != F.col("first")
    )
    flagged = deduplicate_and_join(
        documents, document_key(), duplicates.select("key", F.lit(True).alias("goes"))
    )
    return flagged.filter(F.col("goes").isNull()).select("row.*")


def _assign_components(
    documents: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return each row's `key` and `n_shingles`, with its component's minimum key as `first`.

    The first pass compares each set with a few leaders, which connects most near-duplicates in
    linear work. The second pass verifies only the candidates that still span different components.
    """
    with working_tables(documents.sparkSession) as persist_result:
        similarity_join = _SetSimilarityJoin(documents, shingle_words, threshold)
        initial_components = find_connected_components(
            similarity_join.linked(similarity_join.pairs_with_leaders())
        )
        postings = materialize(
            _with_component(similarity_join.postings, initial_components)
        )
        cross_edges = similarity_join.linked(
            _find_cross_component_candidates(postings, similarity_join.threshold)
        )
        components = find_connected_components(
            cross_edges.drop("jaccard").union(initial_components)
        )

        members = materialize(_with_component(similarity_join.members(), components))
        nulls_last_key = F.struct(F.col("key.doc_id").isNull(), "key")
        representatives = materialize(
            members.filter(F.col("component").isNotNull())
            .groupBy("component")
            .agg(F.min(nulls_last_key)["key"].alias("first"))
        )
        assignments = left_join_bypassing_nulls(members, representatives, "component")
        return persist_result(
            assignments.select(
                "key", "n_shingles", F.coalesce("first", "key").alias("first")
            )
        )


class _SetSimilarityJoin:
    """Holds a corpus's distinct shingle sets that could have a match, and their prefix index."""

    def __init__(
        self, documents: DataFrame, shingle_words: int, threshold: float
    ) -> None:
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must lie in (0, 1]"
            )
        ship_library(documents.sparkSession)
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._rows = materialize(
            build_ordered_sets(documents, shingle_words, self.threshold)
        )
        self._sets = materialize(
            self._rows.filter(F.col("digest").isNotNull())
            .drop("key")
            .dropDuplicates(["digest"])
            .withColumn("set_id", F.monotonically_increasing_id())
        )
        self.postings = self._prefix_postings()

    def members(self) -> DataFrame:
        rows = self._rows.select("key", "n_shingles", "digest")
        set_ids = self._sets.select("digest", "set_id")
        return left_join_bypassing_nulls(rows, set_ids, "digest").drop("digest")

    def _prefix_postings(self) -> DataFrame:
        """Build an inverted index with one row per set and prefix `shingle`.

        A prefix shingle is one that could be the first shared with a matching set. The overlap is
        then bounded by the shingles from that position on, so a match has at most `reach` shingles.
        """
        p, q = self.threshold.as_integer_ratio()
        size = F.col("n_shingles")
        n_shared = F.size("shared")
        min_overlap = floor_div(size * p + q - 1, q).cast("int")
        prefix = F.slice("shared", 1, n_shared - min_overlap + 1)
        n_remaining = F.col("n_shared") - F.col("place")
        return (
            self._sets.withColumn("shared", F.flatten("segments.shingles"))
            .select(
                "set_id",
                "n_shingles",
                "parity",
                n_shared.alias("n_shared"),
                F.posexplode(prefix).alias("place", "shingle"),
            )
            .select(
                "shingle",
                "set_id",
                "n_shingles",
                "parity",
                (floor_div(n_remaining.cast("long") * (p + q), p) - size).alias(
                    "reach"
                ),
            )
        )

    def pairs_with_leaders(self) -> DataFrame:
        """Pair each set with the leaders of similar size that share one of its prefix shingles.

        A leader is the set with the highest `reach`-to-size ratio for a shingle and size class.
        """
        log_base = max(1 / float(self.threshold), 1.01)
        size_class = F.floor(F.log(log_base, "n_shingles"))
        postings = self.postings.drop("parity").withColumn("size_class", size_class)
        slack = (F.col("reach") / F.col("n_shingles")).alias("slack")
        leaders = materialize(
            postings.groupBy("shingle", "size_class")
            .agg(
                F.max(F.struct(slack, "n_shingles", "reach", "set_id")).alias("leader")
            )
            .select("shingle", "size_class", "leader.*")
        )
        is_similar_size = (
            F.abs(F.col("one.size_class") - F.col("other.size_class")) <= 1
        )
        candidates = postings.alias("one").join(leaders.alias("other"), "shingle")
        return _deduplicate_pairs(
            candidates.filter(is_similar_size & _passes_length_filter())
        )

    def linked(self, pairs: DataFrame) -> DataFrame:
        """Return the `pairs` that meet the Jaccard threshold, summing overlaps across fragments."""

        def explode_segments(side: str) -> DataFrame:
            segments = self._sets.select("set_id", "n_shingles", F.inline("segments"))
            return segments.toDF(side, f"{side}_size", "fragment", f"{side}_shingles")

        partial_overlap = F.size(
            F.array_intersect("source_shingles", "target_shingles")
        )
        overlaps = (
            materialize(pairs)
            .join(explode_segments("source"), "source")
            .join(explode_segments("target"), ["target", "fragment"])
            .groupBy("source", "target", "source_size", "target_size")
            .agg(F.sum(partial_overlap).alias("overlap"))
        )
        p, q = self.threshold.as_integer_ratio()
        overlap = F.col("overlap")
        union_size = F.col("source_size") + F.col("target_size") - overlap
        edges = overlaps.filter(overlap * q >= union_size * p)
        return edges.select("source", "target", (overlap / union_size).alias("jaccard"))


def _find_cross_component_candidates(
    postings: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return all candidate pairs whose sets are in different components.

    For each shingle, only sets outside its largest component are on the probe side of the join, so
    a large cluster is never joined with itself. Shingles with many postings are salted to limit skew.
    """
    multi_component_shingles = materialize(
        postings.groupBy("shingle", "component")
        .agg(F.count("*").alias("members"), F.min("n_shingles").alias("smallest"))
        .groupBy("shingle")
        .agg(
            F.count("*").alias("n_components"),
            F.max_by("component", "members").alias("largest"),
            F.min("smallest").alias("smallest"),
            F.ceil(F.sum("members") / POSTINGS_PER_SALT).alias("salts"),
        )
        .filter(F.col("n_components") > 1)
    )
    eligible_postings = materialize(
        postings.join(multi_component_shingles, "shingle").filter(
            F.col("reach") >= F.col("smallest")
        )
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    probe_side = eligible_postings.filter(
        F.col("component") != F.col("largest")
    ).withColumn("salt", all_salts)
    index_side = eligible_postings.withColumn(
        "salt", F.pmod(F.xxhash64("set_id"), F.col("salts"))
    )
    # If both sets are on the probe side, emit the pair in one direction only.
    component = F.col("one.component")
    other_component = F.col("other.component")
    is_canonical_pair = (other_component == F.col("other.largest")) | (
        other_component < component
    )
    candidates = probe_side.alias("one").join(
        index_side.alias("other"), ["shingle", "salt"]
    )
    return _deduplicate_pairs(
        candidates.filter(
            is_canonical_pair
            & _passes_length_filter()
            & _passes_parity_filter(threshold)
        )
    )


def _passes_length_filter() -> Column:
    return (F.col("one.n_shingles") <= F.col("other.reach")) & (
        F.col("other.n_shingles") <= F.col("one.reach")
    )


def _passes_parity_filter(threshold: Fraction) -> Column:
    """Check that two sets' parity bitmaps are close enough for the pair to meet the threshold.

    Each differing bit implies at least one shingle in the sets' symmetric difference.
    """
    p, q = threshold.as_integer_ratio()
    left = F.col("one.parity")
    right = F.col("other.parity")
    hamming_distance = sum(
        F.bit_count(left[i].bitwiseXOR(right[i])) for i in range(PARITY_WORDS)
    )
    return hamming_distance * (q + p) <= (
        F.col("one.n_shingles") + F.col("other.n_shingles")
    ) * (q - p)


def _deduplicate_pairs(candidates: DataFrame) -> DataFrame:
    ids = F.col("one.set_id"), F.col("other.set_id")
    pairs = candidates.select(
        F.least(*ids).alias("source"), F.greatest(*ids).alias("target")
    )
    return pairs.filter(F.col("source") < F.col("target")).distinct()


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` of each row's `set_id`. A set with no edges is its own component."""
    joined = left_join_bypassing_nulls(
        df, components.withColumnRenamed("node", "set_id"), "set_id"
    )
    return joined.withColumn("component", F.coalesce("component", "set_id"))
