"""Read and write raw tables as UTF-8 CSV with a header, doubled quotes and ISO 8601 timestamps.

On both read and write, an unquoted empty field is null and `""` is the empty string.
"""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grandstand.errors import WriteVerificationFailed, MalformedInput, MissingInput
from grandstand.files import Files, OwnPath
from grandstand.operators.copies import checksum
from grandstand.scratch import scratch_scope
from grandstand.session import run_concurrently, configure
from grandstand.sources.csv_records import (
    CSV_ERROR_PREFIX,
    read_csv_records,
    raise_csv_error,
    parse_csv_records,
)
from grandstand.sources.schemas import RAW_TABLES, Table
from grandstand.sources.snapshot import Snapshot

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Gzip files are not splittable, so limit each one to about one input split of text.
RECORDS_PER_COMPRESSED_FILE = 1_000_000

# The latest export written by this process, keyed by export root.
_owned_exports: dict[str, OwnPath] = {}


def write_csv(rows: DataFrame, folder: str, compressed: bool = False) -> None:
    """Write rows to a new folder of CSV files, using gzip if `compressed` is set."""
    timestamp_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"
    writer = rows.write.options(**_CSV_OPTIONS)
    if compressed:
        writer = writer.options(
            compression="gzip", maxRecordsPerFile=RECORDS_PER_COMPRESSED_FILE
        )
    writer.csv(folder, timestampFormat=timestamp_format)


def read_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a CSV file or folder, mapping fields to the table's schema by position.

    A malformed record or invalid value fails any job on the result, whichever columns it selects.
    Missing values are left to the load's constraint checks.
    """
    with reporting_malformed_records():
        parsed_df = parse_csv_records(read_csv_records(configure(spark), path), table)
    error_expr = raise_csv_error(
        F.col("reason"), F.col("column_name"), F.left("csv_text", F.lit(200))
    )
    is_unparseable = F.col("reason").isin("malformed", "bad_value")
    row_struct = F.when(is_unparseable, error_expr).otherwise(F.struct(*table.columns))
    return parsed_df.select(F.inline_outer(F.array(row_struct)))


def read_csv_tables(spark: SparkSession, folder: str) -> dict[Table, DataFrame]:
    """Read each of the six raw tables from its `<table>.csv` file or folder. All are required."""
    paths = {table: f"{folder}/{table.name}.csv" for table in RAW_TABLES}
    fs = Files(spark, folder)
    if missing_paths := [path for path in paths.values() if not fs.names(path)]:
        raise MissingInput(f"No CSV file at {', '.join(missing_paths)}")
    dfs = run_concurrently(
        spark, lambda table: read_csv(spark, paths[table], table), paths
    )
    return dict(zip(paths, dfs, strict=True))


@contextmanager
def reporting_malformed_records() -> Iterator[None]:
    """Re-raise bad-record failures as `MalformedInput` to separate them from transient errors."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        if error_match := re.search(f"{CSV_ERROR_PREFIX}(.*)", str(error)):
            raise MalformedInput(error_match[1]) from error
        raise


def export_csv_tables(
    spark: SparkSession, tables: Mapping[Table, DataFrame], root: str
) -> str:
    """Export tables to a new folder under `root` and return its path.

    Each table is read back and verified by checksum before the export becomes visible to
    `get_latest_export`. The previous export is then deleted if this process wrote it.
    """
    snapshot = Snapshot(spark, root)
    folder = Files(spark, root).new_folder(root, "export-")

    def export_table(table: Table) -> None:
        path = f"{folder.path}/{table.name}.csv"
        df = tables[table].select(*table.columns)
        write_csv(df, path)
        if checksum(read_csv(spark, path, table)) != checksum(df):
            raise WriteVerificationFailed(
                f"{path} does not read back as the rows that were written"
            )

    try:
        with scratch_scope(spark):
            run_concurrently(spark, export_table, tables)
    except Exception:
        folder.remove()
        raise
    snapshot.commit(export=folder.name)
    if previous_export := _owned_exports.get(snapshot.root):
        previous_export.remove()
    _owned_exports[snapshot.root] = folder
    return folder.path


def get_latest_export(spark: SparkSession, root: str) -> str:
    """Return the path of the latest complete, verified export under `root`."""
    return f"{root}/{Snapshot(spark, root).marks['export']}"
