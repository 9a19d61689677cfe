"""Read input tables stored as Parquet files or directories under a single folder."""

from pyspark.sql import DataFrame, SparkSession

from grandstand.session import configure
from grandstand.sources.schemas import RAW_TABLES, Table


def table_path(folder: str, table: Table) -> str:
    prefix = "raw_" if table in RAW_TABLES else ""
    return f"{folder}/{prefix}{table.name}.parquet"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read one input table with its declared schema."""
    return configure(spark).read.schema(table.schema).parquet(table_path(folder, table))


def read_raw_tables(spark: SparkSession, folder: str) -> dict[Table, DataFrame]:
    return {table: read_table(spark, folder, table) for table in RAW_TABLES}
