"""Landing ingestion and CSV export queries that run on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from grandstand.scratch import scratch_folder
from grandstand.sources import csv_files, landing
from grandstand.sources.parquet import read_raw_tables, read_table
from grandstand.sources.schemas import CONTENT, EVENTS, LANDING_RECORDS, SESSIONS


def landing_events_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse landed event records into typed rows and quarantine malformed ones for repair."""
    records = read_table(spark, folder, LANDING_RECORDS)
    return landing.parse_and_quarantine_records(
        records, EVENTS, scratch_folder(spark, "landing")
    )


def landing_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return every landed record that would fail a load, with the reason and offending column."""
    return landing.find_rejected_records(read_table(spark, folder, LANDING_RECORDS))


def csv_export_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export and verify all six raw tables as CSV, then read back the content table."""
    tables = read_raw_tables(spark, folder)
    export = csv_files.export_csv_tables(spark, tables, scratch_folder(spark, "csv"))
    return csv_files.read_csv_tables(spark, export)[CONTENT]
