"""Not-null, uniqueness and referential integrity checks, each returning its violations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from grandstand.scratch import materialize


def find_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where `column` is null."""
    return df.filter(F.isnull(column))


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return each non-null value that occurs more than once, with its `row_count`."""
    if is_integer(df, column):
        df = _find_duplicate_candidates(df, column)
    return _value_counts(df, column).filter(F.col("row_count") > 1)


def is_integer(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, IntegralType)


def _find_duplicate_candidates(df: DataFrame, column: str) -> DataFrame:
    """Return the values in each block of 64 consecutive integers that contains a duplicate.

    A block contains a duplicate if its row count exceeds the number of bits set in its bitmap.
    Ids are densely allocated, so verifying uniqueness shuffles one row per 64 ids, not one per id.
    """
    values = df.filter(F.isnotnull(column)).select(
        column, F.shiftright(column, 6).alias("block")
    )
    bitmap = F.bit_or(F.expr(f"shiftleft(1L, int(`{column}` & 63))"))
    blocks = values.groupBy("block").agg(
        (F.count("*") > F.bit_count(bitmap)).alias("repeats")
    )
    return values.join(materialize(blocks.filter("repeats")), "block", "left_semi")


def find_orphan_values(
    df: DataFrame, column: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return each non-null value that is missing from the parent table, with its `row_count`.

    Values are aggregated before the join, so a hot key becomes a single row and causes no skew.
    """
    parent_keys = parent.select(F.col(parent_key).alias(column))
    return _value_counts(df, column).join(parent_keys, column, "left_anti")


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return (
        df.filter(F.isnotnull(column))
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
    )
