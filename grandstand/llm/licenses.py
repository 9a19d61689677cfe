"""License text detection using k-gram matching and diagonal voting.

Each document's word k-grams are joined to the template k-grams by hash. A hit at document word `i`
and template word `j` votes for the diagonal `i - j`. An exact copy of a template puts all its hits
on one diagonal, and each inserted or deleted word shifts the remaining hits to an adjacent one.
Nearby diagonals are merged into bands, and each band is verified word by word.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grandstand.llm.columns import document_key, document_text, extract_words
from grandstand.llm.license_templates import STANDARD_TEMPLATES, Template
from grandstand.operators.frames import create_literal_df

# Matches runs of digits, lowercase ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Equivalent to WORD_PATTERN on lowercased text, but several times faster in Java's regex engine.
_JAVA_WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"
# Limit the number of template k-grams because they are broadcast.
MAX_TEMPLATE_WORDS = 500_000

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_TEMPLATE_GRAM_SCHEMA = """
    template struct<name string, label string, n_words int, k int, min_score double>,
    template_word int, expected array<string>
"""


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = STANDARD_TEMPLATES,
    gram_words: int = 3,
    max_drift: int = 8,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words` and license `matches`, sorted by position in the text.

    Each match has zero-based `first_word` and `last_word` positions, the `template` and its `label`,
    and a `score`: the fraction of the template's words that matched. Diagonals up to `max_drift`
    apart are merged. Matching ignores ASCII case and punctuation.

    Null or empty text has no words and no matches, and long texts are not truncated. Overlapping
    matches are all returned. Duplicate rows and rows with a null or non-unique `doc_id` each get
    their own output row. Other columns are ignored, and empty input gives an empty result.
    """
    template_grams, gram_sizes = _build_template_grams(
        documents.sparkSession, templates, gram_words
    )
    # Keep each document's first k-gram even without a hit, so the same scan yields its word count.
    is_first_gram = (F.coalesce("word", F.lit(0)) == 0) & (F.col("size_no") == 0)
    grams = _extract_document_grams(documents, gram_sizes).join(
        F.broadcast(template_grams), "gram", "left"
    )
    hits = grams.filter(F.col("template").isNotNull() | is_first_gram).withColumn(
        "is_first", is_first_gram
    )
    bands = _merge_adjacent_diagonals(_group_hits_by_diagonal(hits), max_drift)
    document_matches = bands.groupBy("key", "n_words").agg(
        F.max("copies").alias("copies"),
        F.sort_array(
            F.collect_list(_verify_match(F.col("hits"), F.col("template")))
        ).alias("matches"),
    )
    rows = document_matches.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return rows.select("key.doc_id", "n_words", "matches")


def _gram_hash(words: Column, start: Column | int, size: int) -> Column:
    return F.xxhash64(
        F.lit(size), *(F.get(words, start + offset) for offset in range(size))
    )


def _build_template_grams(
    spark: SparkSession, templates: Sequence[Template], gram_words: int
) -> tuple[DataFrame, list[int]]:
    """Return all template k-grams and the distinct values of k.

    A template with fewer than `gram_words` words becomes a single k-gram.
    """
    rows, gram_sizes = [], set()
    for template in templates:
        words = re.findall(
            WORD_PATTERN, template.text.translate(_ASCII_LOWERCASE_TABLE)
        )
        size = min(gram_words, len(words))
        if size < 1:
            raise ValueError(f"The template {template.name!r} gives no k-gram")
        gram_sizes.add(size)
        metadata = (template.name, template.label, len(words), size, template.min_score)
        rows += [
            (metadata, i, words[i : i + size]) for i in range(len(words) - size + 1)
        ]
    if not 0 < len(rows) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Templates must hold between 1 and {MAX_TEMPLATE_WORDS} words in all"
        )
    expected = F.col("expected")
    gram = F.coalesce(
        *(F.when(F.size(expected) == k, _gram_hash(expected, 0, k)) for k in gram_sizes)
    )
    return create_literal_df(spark, rows, _TEMPLATE_GRAM_SCHEMA).withColumn(
        "gram", gram
    ), sorted(gram_sizes)


def _extract_document_grams(
    documents: DataFrame, gram_sizes: Sequence[int]
) -> DataFrame:
    lowercase_text = F.translate(
        document_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    words = extract_words(lowercase_text, _JAVA_WORD_PATTERN)
    tokenized = documents.select(document_key().alias("key"), words.alias("words"))
    word_positions = tokenized.withColumn(
        "n_words", F.size("words").cast("long")
    ).select("*", F.posexplode_outer("words").alias("word", "spelling"))
    hashes = F.array(
        *(_gram_hash(F.col("words"), F.col("word"), size) for size in gram_sizes)
    )
    return word_positions.select(
        "*", F.posexplode_outer(hashes).alias("size_no", "gram")
    )


def _group_hits_by_diagonal(hits: DataFrame) -> DataFrame:
    """Group hits by diagonal, deduplicating identical input rows and counting them in `copies`."""
    actual_words = F.slice("words", F.col("word") + 1, F.col("template.k"))
    hit = F.struct(
        "word", "template_word", (actual_words == F.col("expected")).alias("same_words")
    )
    diagonal = (F.col("word") - F.col("template_word")).alias("diagonal")
    return (
        hits.select(
            "key", "n_words", "template", diagonal, hit.alias("hit"), "is_first"
        )
        .groupBy("key", "n_words", "template", "diagonal")
        .agg(F.collect_set("hit").alias("hits"), F.count_if("is_first").alias("copies"))
    )


def _merge_adjacent_diagonals(diagonals: DataFrame, max_drift: int) -> DataFrame:
    diagonal_window = Window.partitionBy("key", "template").orderBy("diagonal")
    allowed_drift = F.when(F.col("template.min_score") < 1, max_drift).otherwise(0)
    starts_new_band = (
        F.col("diagonal") - F.lag("diagonal").over(diagonal_window) > allowed_drift
    )
    return (
        diagonals.repartition("key")
        .withColumn("opens", starts_new_band)
        .withColumn("band", F.count_if("opens").over(diagonal_window))
        .groupBy("key", "n_words", "template", "band")
        .agg(
            F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits"),
            F.max("copies").alias("copies"),
        )
    )


def _verify_match(hits: Column, template: Column) -> Column:
    """Chain a band's hits into a match, or return null if template coverage is below `min_score`.

    A hit counts only if its words equal the template's, ruling out hash collisions, and it advances
    the position in both the document and the template.
    """
    gram_size = template["k"]

    def build_state(
        first: Column, last: Column, template_end: Column, n_covered: Column
    ) -> Column:
        fields = {
            "first": first,
            "last": last,
            "reached": template_end,
            "covered": n_covered,
        }
        return F.struct(
            *(value.cast("int").alias(name) for name, value in fields.items())
        )

    def extend_chain(acc: Column, hit: Column) -> Column:
        template_end = hit["template_word"] + gram_size
        n_new_words = F.least(gram_size, template_end - acc["reached"])
        first = F.coalesce(acc["first"], hit["word"])
        next_state = build_state(
            first, hit["word"], template_end, acc["covered"] + n_new_words
        )
        is_valid_hit = (
            hit["same_words"] & (n_new_words > 0) & (hit["word"] > acc["last"])
        )
        return F.when(is_valid_hit, next_state).otherwise(acc)

    def finalize_match(acc: Column) -> Column:
        score = acc["covered"] / template["n_words"]
        match = F.struct(
            acc["first"].cast("long").alias("first_word"),
            (acc["last"] + gram_size - 1).cast("long").alias("last_word"),
            template["name"].alias("template"),
            template["label"].alias("label"),
            score.alias("score"),
        )
        return F.when(score >= template["min_score"], match)

    return F.aggregate(
        hits,
        build_state(F.lit(None), F.lit(-1), F.lit(0), F.lit(0)),
        extend_chain,
        finalize_match,
    )
