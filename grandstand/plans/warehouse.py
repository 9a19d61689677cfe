"""The stored warehouse: six raw tables, six staging views over them, and ten marts."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grandstand.errors import MissingInput
from grandstand.functions.dates import date_id
from grandstand.models.fact import (
    FACT_TABLE,
    GRAIN,
    build_interaction_fact,
    get_high_water_micros,
)
from grandstand.models.marts import LAYERS, MARTS, STAGING_VIEWS
from grandstand.models.staging import stage
from grandstand.models.star import Star
from grandstand.operators.frames import create_literal_df, row_counts
from grandstand.plans.catalog import publish_catalog
from grandstand.plans.incremental import HIGH_WATER_MARK_KEY, advance_high_water
from grandstand.quality.audits import find_fact_drift
from grandstand.quality.constraints import enforce_constraints
from grandstand.quality.gate import run_checks
from grandstand.scratch import materialize
from grandstand.session import run_concurrently, get_bulk_codec
from grandstand.sources.event_store import EVENT_PARTITION_COLUMN, with_date_partition
from grandstand.sources.schemas import EVENTS, RAW_TABLES, Table
from grandstand.sources.snapshot import Snapshot
from grandstand.sources.upserts import merge_into

CHECK_REPORT_TABLE = "audit/check_report"


class Warehouse:
    """The last published warehouse under `root`, plus this instance's unpublished changes.

    Loads and builds are isolated from other readers until `publish` commits all of their changes
    atomically.

    With `external_raw`, those externally managed tables serve as the raw layer and are not copied.
    With `catalog_prefix`, publishing also registers the new tables in the Spark catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        external_raw: Mapping[Table, DataFrame] | None = None,
        catalog_prefix: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.external_raw = external_raw
        self.catalog_prefix = catalog_prefix
        self.snapshot = Snapshot(spark, root, get_bulk_codec(spark))

    def raw(self, table: Table) -> DataFrame:
        if self.external_raw:
            return self.external_raw[table]
        return self._stored("raw", table.name).drop(EVENT_PARTITION_COLUMN)

    def table(self, layer: str, name: str) -> DataFrame:
        """Return a raw table, staging view or mart."""
        if name not in LAYERS[layer]:
            raise ValueError(f"No such model: {layer}.{name}")
        if layer == "raw":
            return self.raw(next(table for table in RAW_TABLES if table.name == name))
        if layer == "staging":
            return stage(self.raw(STAGING_VIEWS[name]), STAGING_VIEWS[name])
        return self._stored(layer, name)

    def models(self) -> dict[str, DataFrame]:
        """Return the staging views and built marts, keyed by name."""
        views = {name: self.table("staging", name) for name in STAGING_VIEWS}
        built_marts = [name for name in MARTS if f"marts/{name}" in self.snapshot]
        return views | {name: self.table("marts", name) for name in built_marts}

    def row_counts(self, layer: str) -> DataFrame:
        """Return the `table_name` and `row_count` of every table or view in a layer."""
        return row_counts({name: self.table(layer, name) for name in LAYERS[layer]})

    def create_session_views(self) -> None:
        """Register each model as a temporary view under its own name, such as `stg_users`."""
        for name, df in self.models().items():
            df.createOrReplaceTempView(name)

    def _stored(self, layer: str, name: str) -> DataFrame:
        if f"{layer}/{name}" not in self.snapshot:
            raise MissingInput(
                f"The warehouse at {self.root} has no {layer}.{name} yet"
            )
        return self.snapshot.read(f"{layer}/{name}")

    def star(self) -> Star:
        """Return the star schema for reports, reusing the stored fact and closure tables."""
        star = Star(self.raw)
        star.interactions = self.table("marts", FACT_TABLE)
        star.closure = self.table("marts", "category_closure_bridge")
        return star

    def ensure_raw_tables(self) -> None:
        """Create any missing raw tables as empty tables, leaving existing ones unchanged."""
        missing = [
            table for table in RAW_TABLES if f"raw/{table.name}" not in self.snapshot
        ]
        if missing:
            self._write_raw(
                {
                    table: create_literal_df(self.spark, [], table.schema)
                    for table in missing
                }
            )
            self.publish()

    def _write_raw(self, tables: Mapping[Table, DataFrame]) -> None:
        def write_table(table: Table) -> None:
            if table is EVENTS:
                self.snapshot.replace(
                    f"raw/{table.name}",
                    with_date_partition(tables[table]),
                    EVENT_PARTITION_COLUMN,
                )
            else:
                self.snapshot.replace(
                    f"raw/{table.name}", tables[table].to(table.schema)
                )

        run_concurrently(self.spark, write_table, tables)

    def load(self, tables: Mapping[Table, DataFrame], checked: bool = False) -> None:
        """Replace all six raw tables, or none if any is missing or violates a constraint.

        Constraints are validated on the written Parquet, so the input is parsed only once.
        Set `checked` to skip validation for input that is already known to satisfy them.
        """
        if missing := [table.name for table in RAW_TABLES if table not in tables]:
            raise MissingInput(
                f"A load needs all raw tables, but lacks {', '.join(missing)}"
            )
        try:
            self._write_raw(tables)
            if not checked:
                enforce_constraints({table: self.raw(table) for table in RAW_TABLES})
        except Exception:
            self.discard()
            raise

    def build(self, models: Iterable[str] | None = None) -> None:
        """Rebuild the selected marts (all by default) from the raw tables. Views need no build."""
        mart_names = (
            list(MARTS)
            if models is None
            else [n for n in models if n not in STAGING_VIEWS]
        )
        if unknown := [name for name in mart_names if name not in MARTS]:
            raise ValueError(f"No such model: {', '.join(unknown)}")
        star = Star(self.raw)

        def write_mart(name: str) -> None:
            mart, table_name = MARTS[name], f"marts/{name}"
            bucket_by = (
                self.snapshot.bucket_keys(table_name)
                if table_name in self.snapshot
                else ()
            )
            self.snapshot.replace(
                table_name, mart.build(star), mart.partition_by, bucket_by
            )
            if name == FACT_TABLE:
                self.snapshot.marks[HIGH_WATER_MARK_KEY] = get_high_water_micros(
                    star.events, "event_ts"
                )

        run_concurrently(self.spark, write_mart, mart_names)

    def merge_fact(self) -> None:
        """Merge raw events after the high-water mark into the fact table.

        Falls back to a full build if there is no mark. Merging is far cheaper than `build`, but
        can lose data; see `advance_high_water`. The first merge buckets the table by its key, and
        the bucketing is preserved so that later merges do not shuffle it.
        """
        table_name = f"marts/{FACT_TABLE}"
        snapshot = self.snapshot
        if HIGH_WATER_MARK_KEY not in snapshot.marks:
            self.build([FACT_TABLE])
            return
        if not snapshot.bucket_keys(table_name):
            snapshot.replace(
                table_name,
                snapshot.read(table_name),
                MARTS[FACT_TABLE].partition_by,
                bucket_by=GRAIN,
            )
        events = self.raw(EVENTS)
        if not self.external_raw:
            start_date_id = date_id(
                F.timestamp_micros(F.lit(snapshot.marks[HIGH_WATER_MARK_KEY]))
            )
            events = self._stored("raw", EVENTS.name).filter(
                F.col(EVENT_PARTITION_COLUMN) >= start_date_id
            )
        updates = materialize(advance_high_water(snapshot, stage(events, EVENTS)))
        merge_into(snapshot, table_name, updates, outdated=updates.dropna(subset=GRAIN))

    def drift(self) -> DataFrame:
        """Return the interactions where the stored fact table differs from a full refresh."""
        return find_fact_drift(
            build_interaction_fact(Star(self.raw).events),
            self.table("marts", FACT_TABLE),
        )

    def check(self) -> DataFrame:
        """Run all declared checks and store the report, to be published with the checked data."""
        models = {name: self.table("staging", name) for name in STAGING_VIEWS}
        models |= {name: self.table("marts", name) for name in MARTS}
        self.snapshot.replace(CHECK_REPORT_TABLE, run_checks(models))
        return self.snapshot.read(CHECK_REPORT_TABLE)

    def publish(self, **marks: int | None) -> None:
        """Commit all changes since the last publish, making them visible to readers."""
        self.snapshot.commit(**marks)
        if self.catalog_prefix is not None:
            publish_catalog(self.snapshot, self.catalog_prefix)

    def discard(self) -> None:
        """Discard unpublished changes and reset to the latest published snapshot."""
        self.snapshot = Snapshot(self.spark, self.root, get_bulk_codec(self.spark))
