"""Text statistics implemented as built-in column expressions."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from grandstand.llm.columns import WORD_PATTERN, let, array_sum

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW_WORDS = 8


@dataclass(frozen=True)
class TextMeasures:
    """One column expression per count, each evaluated only if a query uses it.

    Lines are split on line feeds and count only if they contain a word. Lengths are in code points.
    """

    n_words: Column
    word_chars: Column
    n_symbols: Column
    n_non_letters: Column
    n_capitals: Column
    n_lines: Column
    n_dup_lines: Column
    n_repeat_words: Column
    n_echoed_words: Column


def measure_text(text: Column, words: Column) -> TextMeasures:
    """Build the count expressions for a non-null `text` that has been split into `words`."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": _count_matching_characters(text, SYMBOL_PATTERN),
        "n_non_letters": _count_matching_characters(text, r"[^\p{L}\s\p{M}]"),
        "n_capitals": _count_matching_characters(text, r"\p{Lu}"),
        "n_lines": F.size(lines),
        "n_dup_lines": let(lines, _count_duplicates),
        "n_repeat_words": let(words, _count_words_in_repeated_windows),
        "n_echoed_words": let(words, _count_consecutive_duplicates),
    }
    return TextMeasures(**{name: count.cast("long") for name, count in counts.items()})


def _count_matching_characters(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_consecutive_duplicates(words: Column) -> Column:
    return F.size(F.filter(words, lambda word, index: word == F.get(words, index - 1)))


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by windows of `REPEAT_WINDOW_WORDS` words that repeat in the text.

    Hashes cheaply rule out most windows as unique. The remaining candidates are compared as text.
    """
    width = REPEAT_WINDOW_WORDS

    def extract_window(start: Column) -> Column:
        # Inside a lambda, `slice` would copy all words for every window.
        text = F.concat_ws(
            " ", *(F.get(words, start + offset) for offset in range(width))
        )
        return F.struct(text.alias("text"), start.alias("at"))

    def count_repeated_words(hashes: Column) -> Column:
        candidates = F.transform(_duplicate_hash_positions(hashes), extract_window)
        repeat_starts = F.sort_array(
            _find_duplicates_by_sort_key(candidates, lambda window: window["text"])[
                "at"
            ]
        )
        return F.when(
            _count_duplicates(hashes) > 0, let(repeat_starts, _count_covered_words)
        ).otherwise(0)

    n_windows = F.greatest(F.size(words) - width + 1, F.lit(0))
    return let(
        F.slice(_window_hashes(words, width), 1, n_windows), count_repeated_words
    )


def _window_hashes(words: Column, width: int) -> Column:
    """Hash each sliding window of `width` words by recursively combining half-window hashes."""
    if width == 1:
        return words

    def combine_halves(halves: Column) -> Column:
        right_halves = F.slice(halves, width // 2 + 1, F.size(halves))
        return F.zip_with(
            halves, right_halves, lambda left, right: F.xxhash64(left, right)
        )

    return let(_window_hashes(words, width - width // 2), combine_halves)


def _duplicate_hash_positions(hashes: Column) -> Column:
    """Return the indices of the hashes whose low 32 bits occur more than once.

    Each hash and index are packed into one long, because longs sort faster than structs.
    """
    packed = F.transform(hashes, lambda value, index: F.shiftleft(value, 32) + index)
    duplicates = _find_duplicates_by_sort_key(
        packed, lambda value: F.shiftright(value, 32)
    )
    return F.transform(
        duplicates, lambda value: value.bitwiseAND(2**32 - 1).cast("int")
    )


def _find_duplicates_by_sort_key(
    values: Column, sort_key: Callable[[Column], Column]
) -> Column:
    """Return the values with a duplicate `sort_key`, which must be their leading sort component."""

    def filter_duplicates(sorted_values: Column) -> Column:
        def has_duplicate_key(value: Column, index: Column) -> Column:
            prev_value = F.get(sorted_values, index - 1)
            next_value = F.get(sorted_values, index + 1)
            return sort_key(value).isin(sort_key(prev_value), sort_key(next_value))

        return F.filter(sorted_values, has_duplicate_key)

    return let(F.sort_array(values), filter_duplicates)


def _count_covered_words(starts: Column) -> Column:
    def count_new_words(start: Column, index: Column) -> Column:
        return F.least(F.lit(REPEAT_WINDOW_WORDS), start - F.get(starts, index - 1))

    return array_sum(F.transform(starts, count_new_words))
