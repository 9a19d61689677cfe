"""Helpers for common aggregate expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, aliasing the result to the original column name."""
    return [F.sum(column).alias(column) for column in columns]


def sum_where(column: str, condition: Column) -> Column:
    """Sum `column` over the rows matching `condition`, counting other rows as 0."""
    return F.sum(F.when(condition, F.col(column)).otherwise(0))
