"""Document columns, keys and expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In Java regexes, whitespace is only the ASCII space and tab through carriage return.
WORD_PATTERN = r"\S+"


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def document_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def document_key() -> Column:
    """Return a null-safe struct join key that uses a text hash to disambiguate null or duplicate IDs."""
    return F.struct(document_id(), F.xxhash64(document_text()).alias("text_hash"))


def deduplicate_and_join(
    documents: DataFrame, key: Column, table: DataFrame
) -> DataFrame:
    """Deduplicate documents by `key`, wrap each in a `row` struct and left-join a stored `table`.

    The key is cast to the stored key's exact type so that texts are shuffled only once. Otherwise
    Spark would cast it for the join and trigger a second shuffle.
    """
    key = key.cast(table.schema["key"].dataType).alias("key")
    deduplicated = documents.select(key, F.struct("*").alias("row")).dropDuplicates(
        ["key"]
    )
    return deduplicated.join(table.hint("shuffle_hash"), "key", "left")


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient of two non-negative numbers."""
    return F.call_function("div", dividend, F.lit(divisor))


def array_sum(numbers: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)
