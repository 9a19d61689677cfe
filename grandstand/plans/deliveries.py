"""Ingest landed deliveries, each a full snapshot of the site, into a warehouse.

Every attempt is logged in the same commit as its writes. A restarted job resumes after the last
logged delivery, so readers never revert to an older one.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grandstand.models.fact import FACT_TABLE, GRAIN, compare_facts
from grandstand.operators.frames import create_literal_df
from grandstand.plans.warehouse import Warehouse
from grandstand.quality.gate import describe_failures
from grandstand.scratch import materialize
from grandstand.sources.landing import (
    summarize_deliveries,
    get_delivery_tables,
    parse_all_tables,
)
from grandstand.sources.schemas import Table

logger = logging.getLogger(__name__)

LIVE_DELIVERY_KEY = "live_delivery_no"
LOAD_LOG = "audit/loads"
PUBLISH_LOG = "audit/publications"
LOG_SCHEMAS = {
    LOAD_LOG: (
        "delivery_no int, target_table string, file_count bigint, record_count bigint,"
        " bad_records bigint, loaded boolean, rows_after bigint"
    ),
    PUBLISH_LOG: (
        "delivery_no int, loaded boolean, failed_checks int, published boolean,"
        " live_delivery_no int, live_fact_rows bigint"
    ),
}


class Deliveries:
    """Landed records, parsed and validated once across all deliveries."""

    def __init__(self, records: DataFrame) -> None:
        self._parsed = parse_all_tables(records)
        self.summary = materialize(summarize_deliveries(records, self._parsed))
        statuses = self.summary.select("delivery_no", "loadable").distinct().collect()
        self.numbers = sorted(delivery_no for delivery_no, _ in statuses)
        self.loadable = sorted(
            delivery_no for delivery_no, is_loadable in statuses if is_loadable
        )

    def tables(self, delivery_no: int) -> Mapping[Table, DataFrame]:
        """Return the typed tables of a loadable delivery."""
        if delivery_no not in self.loadable:
            raise ValueError(f"Delivery {delivery_no} is missing, incomplete or faulty")
        return get_delivery_tables(self._parsed, delivery_no)


def _get_unprocessed_deliveries(
    warehouse: Warehouse, log_table: str, records: DataFrame
) -> Deliveries:
    if log_table not in warehouse.snapshot:
        warehouse.snapshot.create(log_table, StructType.fromDDL(LOG_SCHEMAS[log_table]))
        warehouse.publish()
    watermark = warehouse.snapshot.marks.get(log_table)
    return Deliveries(
        records
        if watermark is None
        else records.filter(F.col("delivery_no") > watermark)
    )


def load_deliveries(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Load new deliveries in order. An invalid delivery leaves the raw tables unchanged.

    Returns the load log: each delivery's summary, with table row counts after the attempt.
    """
    warehouse.ensure_raw_tables()
    deliveries = _get_unprocessed_deliveries(warehouse, LOAD_LOG, records)
    for delivery_no in deliveries.numbers:
        if delivery_no in deliveries.loadable:
            warehouse.load(deliveries.tables(delivery_no), checked=True)
        log_entry = (
            deliveries.summary.filter(F.col("delivery_no") == delivery_no)
            .withColumnRenamed("loadable", "loaded")
            .join(
                warehouse.row_counts("raw").toDF("target_table", "rows_after"),
                "target_table",
            )
        )
        warehouse.snapshot.append(LOAD_LOG, log_entry)
        warehouse.publish(**{LOAD_LOG: delivery_no})
    return warehouse.snapshot.read(LOAD_LOG)


def reload_and_refresh_fact(
    warehouse: Warehouse, deliveries: Deliveries, delivery_no: int
) -> DataFrame:
    """Overwrite the raw tables, then rebuild only the fact table and return it.

    A reload requires a full refresh, because a merge never deletes interactions whose source
    events no longer exist.
    """
    warehouse.load(deliveries.tables(delivery_no), checked=True)
    warehouse.build([FACT_TABLE])
    warehouse.publish()
    return warehouse.table("marts", FACT_TABLE)


def diff_fact_after_reload(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Load the first valid delivery, then the last, and diff the fact table by interaction."""
    deliveries = Deliveries(records)
    if deliveries.loadable:
        before = reload_and_refresh_fact(warehouse, deliveries, deliveries.loadable[0])
        after = reload_and_refresh_fact(warehouse, deliveries, deliveries.loadable[-1])
    else:
        warehouse.ensure_raw_tables()
        warehouse.build([FACT_TABLE])
        before = after = warehouse.table("marts", FACT_TABLE)
    return compare_facts(before, after).select(
        *GRAIN,
        "change_kind",
        F.col("before.time_spent_seconds").alias("seconds_before"),
        F.col("after.time_spent_seconds").alias("seconds_after"),
    )


def publish_deliveries(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Run write-audit-publish on each new delivery and return the log of attempts.

    If all checks pass, the delivery's raw tables and marts are published atomically. Otherwise, or
    if the job is interrupted at any point, readers keep seeing the last published version.
    """
    deliveries = _get_unprocessed_deliveries(warehouse, PUBLISH_LOG, records)
    for delivery_no in deliveries.numbers:
        loaded = delivery_no in deliveries.loadable
        failed_checks = None
        if loaded:
            warehouse.load(deliveries.tables(delivery_no), checked=True)
            warehouse.build()
            failures = describe_failures(warehouse.check())
            failed_checks = len(failures)
            for failure in failures:
                logger.warning("Delivery %d is held back by %s", delivery_no, failure)
        passed = failed_checks == 0
        if not passed:
            warehouse.discard()
        live_delivery_no = (
            delivery_no if passed else warehouse.snapshot.marks.get(LIVE_DELIVERY_KEY)
        )
        fact_row_count = (
            None
            if live_delivery_no is None
            else warehouse.table("marts", FACT_TABLE).count()
        )
        log_entry = (
            delivery_no,
            loaded,
            failed_checks,
            passed,
            live_delivery_no,
            fact_row_count,
        )
        warehouse.snapshot.append(
            PUBLISH_LOG,
            create_literal_df(warehouse.spark, [log_entry], LOG_SCHEMAS[PUBLISH_LOG]),
        )
        warehouse.publish(
            **{PUBLISH_LOG: delivery_no, LIVE_DELIVERY_KEY: live_delivery_no}
        )
    return warehouse.snapshot.read(PUBLISH_LOG)
