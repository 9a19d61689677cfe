"""Nightly warehouse publishing that retains only the latest two versions."""

from collections.abc import Iterable, Mapping
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession

from grandstand.models.fact import FACT_TABLE
from grandstand.models.marts import EVENT_MARTS, MARTS
from grandstand.models.staging import stage
from grandstand.operators.frames import create_literal_df, row_counts
from grandstand.plans.incremental import add_to_fact
from grandstand.plans.warehouse import Warehouse
from grandstand.scratch import scratch_scope
from grandstand.session import run_concurrently
from grandstand.sources.compaction import compact_size_tiers
from grandstand.sources.event_store import EVENT_STORE_TABLE, with_date_partition
from grandstand.sources.schemas import EVENTS, RAW_TABLES, Table

REPORT_SCHEMA = "run_no int, table_name string, row_count bigint, retained boolean, rows_at_end bigint"


def publish_runs(
    spark: SparkSession,
    root: str,
    full_loads: Iterable[Mapping[Table, DataFrame]],
    event_batches: Iterable[DataFrame] = (),
) -> DataFrame:
    """Publish a sequence of runs with refreshed marts and report the retention status of each.

    Each entry in `full_loads` is a set of validated raw tables and triggers a full refresh. Each
    entry in `event_batches` holds validated events that are not yet stored and then triggers an
    incremental run, which shares all unchanged folders with the previous run.

    Every commit releases data that neither the current nor the previous run references. A run is
    `retained` if its commit and all its folders still exist at the end, in which case its rows
    are recounted by a reader pinned to that version.
    """
    runs = []
    for write, inputs in (
        (_replace_all_tables, full_loads),
        (_add_events, event_batches),
    ):
        for run_input in inputs:
            warehouse = Warehouse(spark, root)
            with scratch_scope(spark):
                write(warehouse, run_input)
            warehouse.snapshot.release_older_versions()
            warehouse.publish()
            runs.append((warehouse, _count_table_rows(warehouse)))

    report = []
    for run_no, (reader, published_counts) in enumerate(runs):
        retained = reader.snapshot.is_kept()
        final_counts = _count_table_rows(reader) if retained else {}
        report += [
            (run_no, name, count, retained, final_counts.get(name))
            for name, count in published_counts.items()
        ]
    return create_literal_df(spark, report, REPORT_SCHEMA)


def _replace_all_tables(
    warehouse: Warehouse, tables: Mapping[Table, DataFrame]
) -> None:
    warehouse.load(tables, checked=True)
    warehouse.build()


def _add_events(warehouse: Warehouse, events: DataFrame) -> None:
    """Append raw events and update the dependent marts to match a full refresh."""
    snapshot = warehouse.snapshot
    snapshot.append(EVENT_STORE_TABLE, with_date_partition(events))
    compact_size_tiers(snapshot, EVENT_STORE_TABLE)
    steps = [
        partial(add_to_fact, snapshot, f"marts/{FACT_TABLE}", stage(events, EVENTS)),
        partial(warehouse.build, [name for name in EVENT_MARTS if name != FACT_TABLE]),
    ]
    run_concurrently(warehouse.spark, call, steps)


def _count_table_rows(warehouse: Warehouse) -> dict[str, int]:
    tables = {f"raw_{table.name}": warehouse.raw(table) for table in RAW_TABLES}
    tables |= {name: warehouse.table("marts", name) for name in MARTS}
    return dict(row_counts(tables).collect())
