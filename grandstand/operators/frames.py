"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name, keeping duplicates."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    # Spark reanalyses the whole plan at every union, so a balanced tree is cheaper than a chain.
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its `table_name` and `row_count`."""
    return union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame inlined in the query plan, so reading it needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    arrow_table = pyarrow.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join like `left.join(right, keys, how)`, but with null-safe equality on the join keys."""
    right_keys = {key: f"right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_keys.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_keys), conditions, how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def left_join_bypassing_nulls(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on `key`, routing null-key rows around the join to avoid skewing one task."""
    joined = left.where(F.col(key).isNotNull()).join(right, key, "left")
    return joined.unionByName(left.where(F.col(key).isNull()), allowMissingColumns=True)


def collect_distinct_values(df: DataFrame, column: str) -> list:
    """Collect the sorted distinct values of a low-cardinality column, e.g. date or batch number."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def build_date_spine(df: DataFrame, column: str, step_days: int = 1) -> DataFrame:
    """Return dates from the minimum to the maximum of `column`, `step_days` apart.

    The result is empty if the column has no dates.
    """
    dates = F.sequence(
        F.min(column), F.max(column), F.make_interval(days=F.lit(step_days))
    )
    return df.agg(dates.alias("dates")).select(F.explode("dates").alias(column))
