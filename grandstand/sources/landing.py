"""Parse landed CSV records, stored one per row, and find those a load must reject."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grandstand.operators.copies import later_copies
from grandstand.operators.frames import union_all
from grandstand.scratch import materialize
from grandstand.session import run_concurrently
from grandstand.sources.csv_records import parse_csv_records
from grandstand.sources.schemas import RAW_TABLES, Table
from grandstand.sources.snapshot import store_table

HEADER_RECORD_NO = 1
LINEAGE_COLUMNS = ("record_id", "delivery_no", "target_table")


def parse_records(records: DataFrame, table: Table) -> DataFrame:
    """Parse one table's records with `parse_csv_records`, reporting the first error in each."""
    table_records_df = records.filter(
        f"target_table = '{table.name}' AND record_no <> {HEADER_RECORD_NO}"
    )
    return parse_csv_records(
        table_records_df.select(*LINEAGE_COLUMNS, "csv_text"), table
    )


def parse_all_tables(records: DataFrame) -> dict[Table, DataFrame]:
    """Parse and materialize the records of all six tables."""

    def parse_table(table: Table) -> DataFrame:
        return materialize(parse_records(records, table).drop("csv_text"))

    return dict(
        zip(RAW_TABLES, run_concurrently(records.sparkSession, parse_table, RAW_TABLES))
    )


def parse_and_quarantine_records(
    records: DataFrame, table: Table, root: str
) -> DataFrame:
    """Return a table's valid records as typed rows and quarantine the rest with their raw text.

    Invalid records are written to the table `unreadable_<table>` under `root`.
    """
    is_valid = F.isnull("reason")
    parsed_df = materialize(
        parse_records(records, table).withColumn(
            "csv_text", F.when(~is_valid, F.col("csv_text"))
        )
    )
    invalid_df = parsed_df.filter(~is_valid).select(
        *LINEAGE_COLUMNS, "reason", "column_name", "csv_text"
    )
    store_table(invalid_df, root, f"unreadable_{table.name}")
    return parsed_df.filter(is_valid).select("record_id", "delivery_no", *table.columns)


def find_rejected_records(records: DataFrame) -> DataFrame:
    """Return every record that blocks a load because of a parse error or a duplicate key."""
    return _find_table_rejects(
        {table: parse_records(records, table) for table in RAW_TABLES}
    )


def _find_table_rejects(parsed_tables: Mapping[Table, DataFrame]) -> DataFrame:
    def get_parse_results(table: Table) -> DataFrame:
        key = F.col(table.key) if table.key else F.lit(None)
        return parsed_tables[table].select(
            *LINEAGE_COLUMNS,
            "reason",
            "column_name",
            F.lit(table.key).cast("string").alias("key_column"),
            key.cast("string").alias("key"),
        )

    results_df = materialize(
        union_all(get_parse_results(table) for table in RAW_TABLES)
    )
    keyed_df = results_df.filter(F.isnull("reason") & F.isnotnull("key"))
    duplicates_df = later_copies(
        keyed_df, ["delivery_no", "target_table", "key"], "record_id", "first_id"
    )
    invalid_df = results_df.filter(F.isnotnull("reason")).select(
        *LINEAGE_COLUMNS, "reason", "column_name"
    )
    return invalid_df.union(
        duplicates_df.select(*LINEAGE_COLUMNS, F.lit("duplicate_key"), "key_column")
    )


def summarize_deliveries(
    records: DataFrame, parsed_tables: Mapping[Table, DataFrame]
) -> DataFrame:
    """Count files, records and rejected records for each of the six tables in every delivery.

    `loadable` is true if the delivery has a file for every table and no rejected records.
    """
    keys = ["delivery_no", "target_table"]
    landed_counts_df = records.groupBy(*keys).agg(
        F.countDistinct("file_name").alias("file_count"),
        F.count_if(F.col("record_no") != HEADER_RECORD_NO).alias("record_count"),
    )
    reject_counts_df = (
        _find_table_rejects(parsed_tables)
        .groupBy(*keys)
        .agg(F.count("*").alias("bad_records"))
    )
    table_names = F.explode(F.lit([table.name for table in RAW_TABLES]))
    expected_df = (
        records.select("delivery_no").distinct().withColumn("target_table", table_names)
    )
    counts_df = (
        expected_df.join(landed_counts_df, keys, "left")
        .join(reject_counts_df, keys, "left")
        .fillna(0)
    )
    is_loadable = (F.col("file_count") > 0) & (F.col("bad_records") == 0)
    return counts_df.withColumn(
        "loadable", F.every(is_loadable).over(Window.partitionBy("delivery_no"))
    )


def get_delivery_tables(
    parsed_tables: Mapping[Table, DataFrame], delivery_no: int
) -> dict[Table, DataFrame]:
    """Return the six typed tables of a delivery that `summarize_deliveries` marked loadable."""
    in_delivery = F.col("delivery_no") == delivery_no
    return {
        table: df.filter(in_delivery).select(*table.columns)
        for table, df in parsed_tables.items()
    }
