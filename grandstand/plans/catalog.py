"""Register the warehouse in the Spark catalog so other sessions and SQL tools can query it."""

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession

from grandstand.functions.text import sql_literal
from grandstand.models.descriptions import DESCRIPTIONS
from grandstand.models.marts import LAYERS, STAGING_VIEWS
from grandstand.models.staging import staging_expressions
from grandstand.operators.frames import create_literal_df
from grandstand.quality.rules import RULES
from grandstand.session import run_concurrently
from grandstand.sources.event_store import EVENT_PARTITION_COLUMN
from grandstand.sources.snapshot import Snapshot

# Table property holding a hash of the directories that a catalog table and its statistics cover.
CONTENTS_PROPERTY = "grandstand.contents"

DICTIONARY_SCHEMA = """
    layer string, table_name string, column_name string, object_type string, data_type string,
    table_description string, checks string, row_count bigint, null_count bigint,
    distinct_count bigint
"""


def publish_catalog(snapshot: Snapshot, prefix: str) -> None:
    """Sync the `<prefix>raw`, `<prefix>staging` and `<prefix>marts` databases with a snapshot.

    Raw tables and marts are registered as external tables with descriptions and statistics, and
    staging models as views. Unchanged tables are skipped. Catalog updates are not atomic, so
    catalog readers may briefly find a table missing or see a mix of old and new tables. Readers
    that open a `Warehouse` always see a consistent snapshot.
    """
    spark = snapshot.spark
    for layer in LAYERS:
        location = sql_literal(f"{snapshot.root}/{layer}")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{prefix}{layer}` LOCATION {location}"
        )
    stored_models = [
        (layer, n)
        for layer in LAYERS
        for n in LAYERS[layer]
        if f"{layer}/{n}" in snapshot
    ]
    run_concurrently(
        spark, lambda model: _publish_table(snapshot, prefix, *model), stored_models
    )
    for view, table in STAGING_VIEWS.items():
        if ("raw", table.name) in stored_models:
            spark.sql(
                f"""
                CREATE OR REPLACE VIEW `{prefix}staging`.{view}
                COMMENT 'The raw table {table.name}, with blank text as null.' AS
                SELECT {", ".join(staging_expressions(table))} FROM `{prefix}raw`.{table.name}"""
            )


def _publish_table(snapshot: Snapshot, prefix: str, layer: str, name: str) -> None:
    spark = snapshot.spark
    qualified_name = f"`{prefix}{layer}`.{name}"
    table_path = f"{layer}/{name}"
    data_dirs = snapshot.partition_of_folders(table_path)
    partition_col = snapshot.partition_column(table_path)
    fingerprint = hashlib.sha256(
        repr([snapshot.root, *sorted(data_dirs)]).encode()
    ).hexdigest()
    if spark.catalog.tableExists(qualified_name):
        # Only external tables can be dropped without deleting their data files.
        if spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
            raise FileExistsError(
                f"{qualified_name} exists and is not an external table"
            )
        if (
            _query_as_dict(spark, f"SHOW TBLPROPERTIES {qualified_name}").get(
                CONTENTS_PROPERTY
            )
            == fingerprint
        ):
            return
        spark.sql(f"DROP TABLE {qualified_name}")
    columns_ddl = ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in snapshot.schema(table_path)
    )
    location = (
        f"{snapshot.root}/{table_path}" if partition_col else next(iter(data_dirs))
    )
    partition_clause = f"PARTITIONED BY ({partition_col})" if partition_col else ""
    spark.sql(f"""
        CREATE TABLE {qualified_name} ({columns_ddl}) USING parquet {partition_clause}
        LOCATION {sql_literal(location)} COMMENT {sql_literal(DESCRIPTIONS[name])}""")
    if partition_col and data_dirs:
        partition_specs = (
            f"PARTITION ({partition_col} = {value}) LOCATION {sql_literal(data_dir)}"
            for data_dir, value in data_dirs.items()
        )
        spark.sql(f"ALTER TABLE {qualified_name} ADD {' '.join(partition_specs)}")
    spark.sql(f"ANALYZE TABLE {qualified_name} COMPUTE STATISTICS FOR ALL COLUMNS")
    spark.sql(
        f"ALTER TABLE {qualified_name} SET TBLPROPERTIES ('{CONTENTS_PROPERTY}' = '{fingerprint}')"
    )


def build_data_dictionary(spark: SparkSession, prefix: str) -> DataFrame:
    """Return one row of catalog metadata per column of every published table and view."""
    checks = {
        (rule.table, rule.column): ",".join(sorted(rule.checks)) for rule in RULES
    }

    def describe_table(layer: str, name: str) -> list[tuple]:
        qualified_name = f"`{prefix}{layer}`.{name}"
        table = spark.catalog.getTable(qualified_name)
        rows = []
        object_type = "view" if table.tableType == "VIEW" else "table"
        table_stats = _query_as_dict(spark, f"DESCRIBE EXTENDED {qualified_name}").get(
            "Statistics", ""
        )
        for column, data_type in (
            spark.table(qualified_name).drop(EVENT_PARTITION_COLUMN).dtypes
        ):
            counts = [None] * 3
            if row_count_match := re.search(r"(\d+) rows", table_stats):
                column_stats = _query_as_dict(
                    spark, f"DESCRIBE EXTENDED {qualified_name} `{column}`"
                )
                counts = map(
                    int,
                    (
                        row_count_match[1],
                        column_stats["num_nulls"],
                        column_stats["distinct_count"],
                    ),
                )
            metadata = (
                object_type,
                data_type,
                table.description,
                checks.get((name, column)),
            )
            rows.append((layer, name, column, *metadata, *counts))
        return rows

    models = [(layer, name) for layer, names in LAYERS.items() for name in names]
    rows_per_model = run_concurrently(
        spark, lambda model: describe_table(*model), models
    )
    return create_literal_df(
        spark, (row for rows in rows_per_model for row in rows), DICTIONARY_SCHEMA
    )


def _query_as_dict(spark: SparkSession, statement: str) -> dict[str, str]:
    return {row[0]: row[1] for row in spark.sql(statement).collect()}
