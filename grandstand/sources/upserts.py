"""Upserts whose shuffle and write costs scale with batch size rather than table size.

Stored rows are bucketed by key, so a batch can be joined without shuffling the table. Late
events span weeks of daily partitions, so rewriting every affected partition would rewrite half
the table per batch. `KeyedTable` therefore buffers several batches before compacting them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grandstand.operators.frames import collect_distinct_values
from grandstand.sources.buckets import KEY_HASH, join_by_key, key_hash
from grandstand.sources.snapshot import Snapshot

UPSERTS_PER_FOLD = 8


def merge_into(
    snapshot: Snapshot, name: str, df: DataFrame, outdated: DataFrame
) -> None:
    """Delete the keys in `outdated` from a bucketed table and insert the rows of `df`.

    Only partitions with inserted or deleted rows are rewritten.
    """
    retained_df = join_by_key(
        snapshot.read_buckets(name), outdated, snapshot.bucket_keys(name), "anti"
    )
    affected_partitions = None
    if column := snapshot.partition_column(name):
        deleted_df = snapshot.look_up(name, outdated)
        affected_partitions = collect_distinct_values(
            deleted_df.select(column).union(df.select(column)), column
        )
        retained_df = retained_df.filter(F.col(column).isin(affected_partitions))
    snapshot.drop_folders(name, snapshot.folders(name, affected_partitions))
    snapshot.append(name, retained_df.drop(KEY_HASH).unionByName(df))


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in which upserting a key replaces all existing rows for that key.

    If `nulls_match` is false, a key containing a null never matches, as in SQL's `MERGE`, so its
    rows are append-only. A key may have multiple rows, but their number must be bounded.

    The snapshot has no table called `name`, only a base part and a delta part that `read` merges.
    """

    name: str
    keys: Sequence[str]
    partition_by: str | None = None
    nulls_match: bool = True

    @property
    def _older(self) -> str:
        return f"{self.name}/older_part"

    @property
    def _recent(self) -> str:
        return f"{self.name}/recent_part"

    def create(self, snapshot: Snapshot, schema: StructType) -> None:
        """Create an empty table, replacing any existing one."""
        snapshot.create(self._older, schema, self.partition_by, bucket_by=self.keys)
        snapshot.forget(self._recent)

    def replace(self, snapshot: Snapshot, df: DataFrame) -> None:
        """Overwrite the table with `df`."""
        self.create(snapshot, df.schema)
        snapshot.append(self._older, df)

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the current rows. Filters on the partition column still prune the scan."""
        return self._current(snapshot, wanted=None)

    def look_up(self, snapshot: Snapshot, wanted: DataFrame) -> DataFrame:
        """Return the current rows whose key occurs in `wanted`."""
        return self._current(snapshot, self._matchable(wanted))

    def upsert(
        self, snapshot: Snapshot, df: DataFrame, remove: DataFrame | None = None
    ) -> None:
        """Upsert the rows of `df`, and delete the keys in `remove` that are not in `df`."""
        if self._recent not in snapshot:
            metadata_fields = StructType.fromDDL("is_removal boolean, upsert_no int")
            snapshot.create(
                self._recent,
                StructType([*snapshot.schema(self._older), *metadata_fields]),
            )
        changes = df.withColumn("is_removal", F.lit(False))
        if remove is not None:
            tombstones = remove.select(
                *self.keys, F.lit(True).alias("is_removal")
            ).distinct()
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        upsert_no = len(snapshot.folders(self._recent)) + 1
        snapshot.append(self._recent, changes.withColumn("upsert_no", F.lit(upsert_no)))
        if upsert_no >= UPSERTS_PER_FOLD:
            self.fold(snapshot)

    def fold(self, snapshot: Snapshot) -> None:
        """Compact the buffered upserts into the base part."""
        if self._recent in snapshot:
            changes = snapshot.read(self._recent)
            merge_into(
                snapshot, self._older, self._latest(changes), self._matchable(changes)
            )
            snapshot.forget(self._recent)

    def _current(self, snapshot: Snapshot, wanted: DataFrame | None) -> DataFrame:
        def filter_by_keys(df: DataFrame) -> DataFrame:
            matched_df = (
                df if wanted is None else join_by_key(df, wanted, self.keys, "semi")
            )
            return matched_df.drop(KEY_HASH)

        base_df = snapshot.read_buckets(self._older)
        if self._recent not in snapshot:
            return filter_by_keys(base_df)
        changes = snapshot.read(self._recent)
        unchanged_df = join_by_key(base_df, self._matchable(changes), self.keys, "anti")
        changed_df = self._latest(
            filter_by_keys(changes.select("*", key_hash(self.keys)))
        )
        return filter_by_keys(unchanged_df).unionByName(changed_df)

    def _latest(self, changes: DataFrame) -> DataFrame:
        """Return the rows from each key's latest upsert, excluding tombstones."""
        is_current = F.col("upsert_no") == F.max("upsert_no").over(
            Window.partitionBy(*self.keys)
        )
        if not self.nulls_match:
            is_current |= F.array_contains(F.array(*map(F.isnull, self.keys)), True)
        current_df = changes.withColumn("stands", is_current).filter(
            "stands AND NOT is_removal"
        )
        return current_df.drop("stands", "is_removal", "upsert_no")

    def _matchable(self, df: DataFrame) -> DataFrame:
        return df if self.nulls_match else df.dropna(subset=list(self.keys))
