"""Test helpers for building input rows and comparing results."""

import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy
import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from grandstand.definitions import load_definition
from grandstand.models.staging import stage
from grandstand.operators.frames import create_literal_df
from grandstand.sources import schemas
from grandstand.sources.parquet import table_path

INPUT_TABLES = (
    *schemas.RAW_TABLES,
    schemas.EVENT_FEED,
    schemas.USER_CHANGES,
    schemas.CONTENT_UPDATES,
    schemas.LANDING_RECORDS,
    schemas.SCREENED_EVENTS,
    schemas.SESSION_REVIEWS,
    schemas.METRIC_REQUESTS,
)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def at_minute(offset: float) -> datetime:
    """Return the timestamp `offset` minutes after noon UTC on Wednesday, 2025-03-05."""
    return parse_utc("2025-03-05 12:00") + timedelta(minutes=offset)


def make_event(
    event_id,
    ts=None,
    *,
    user=1,
    session="s1",
    item=10,
    kind="watch",
    seconds=10,
    done=0,
):
    return (
        event_id,
        user,
        session,
        item,
        ts or at_minute(0),
        kind,
        seconds,
        0,
        0,
        done,
        0,
        0,
    )


def make_message(message_id: int, batch_no: int, payload: tuple) -> tuple:
    return (message_id, batch_no, at_minute(0), *payload)


def raw(spark: SparkSession, table: schemas.Table, rows: Iterable[tuple]) -> DataFrame:
    return create_literal_df(spark, rows, table.schema)


def staged(
    spark: SparkSession, table: schemas.Table, rows: Iterable[tuple]
) -> DataFrame:
    return stage(raw(spark, table, rows), table)


def write_parquet(
    path: Path | str, table: schemas.Table, rows: Iterable[tuple]
) -> None:
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    pyarrow.parquet.write_table(
        pyarrow.Table.from_pylist(records, to_arrow_schema(table.schema)), path
    )


def write_tables(directory: Path, tables: Mapping[schemas.Table, list[tuple]]) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    directory.mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        write_parquet(table_path(str(directory), table), table, tables.get(table, []))
    return str(directory)


def run_sql(input_dir: str, sql: str) -> pyarrow.Table:
    """Run SQL in DuckDB against the tables in `input_dir`."""
    connection = duckdb.connect()
    connection.execute("SET timezone = 'UTC'")
    for table in INPUT_TABLES:
        path = Path(table_path(input_dir, table))
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return pyarrow.table(connection.sql(sql))


def run_reference_query(input_dir: str, name: str) -> pyarrow.Table:
    return run_sql(input_dir, load_definition(name))


def to_sorted_rows(result: DataFrame | pyarrow.Table | Iterable[tuple]) -> list[tuple]:
    """Return rows as sorted tuples, with nulls last and timestamps in UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pyarrow.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)

    def sort_key(row: tuple) -> list:
        rounded = (round(value, 6) if type(value) is float else value for value in row)
        return [(value is None, value) for value in rounded]

    return sorted(result, key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match, including duplicates, ignoring order and floating-point rounding."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for row, expected_row in zip(actual, expected, strict=False):
        assert (
            row == expected_row
            or all(map(_is_close, row, expected_row))
            and len(row) == len(expected_row)
        )
    assert len(actual) == len(expected)


def _is_close(value, wanted) -> bool:
    if isinstance(value, float) and wanted is not None:
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return value == wanted


def assert_same_table(actual: pyarrow.Table, expected: pyarrow.Table) -> None:
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_plan_leaf_paths(df: DataFrame) -> list[list[str]]:
    """Return the operators along each leaf-to-root path of the physical plan."""

    def get_leaf_paths(node) -> list[list[str]]:
        children = [node.children().apply(i) for i in range(node.children().size())]
        child_paths = [
            path for child in children for path in get_leaf_paths(child)
        ] or [[]]
        return [[*path, node.simpleString(100)] for path in child_paths]

    return get_leaf_paths(df._jdf.queryExecution().executedPlan().executedPlan())


def compute_exact_page_rank(num_nodes: int, edges: list[tuple]) -> numpy.ndarray:
    transitions = numpy.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        transitions[source, target] += weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    return numpy.linalg.solve(
        numpy.eye(num_nodes) - 0.85 * transitions.T,
        numpy.full(num_nodes, 0.15 / num_nodes),
    )
