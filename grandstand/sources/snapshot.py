"""Parquet tables with atomic multi-table commits.

Plain Parquet cannot be overwritten safely while it is being read, so every write goes to a new
folder and a small versioned manifest in `_commits` lists the current folders:

    <root>/<table>/write=<id>/[<partition column>=<value>/]part-*.parquet
    <root>/_commits/0000000007.json

If a job fails before committing, its writes are never visible to readers. The previous version
of each table is retained for in-flight readers. Each commit deletes the expired and orphaned
folders that this process wrote; those from other processes are reported by `unused_folders`.
"""

import json
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from grandstand.files import Files, OwnPath
from grandstand.operators.frames import create_literal_df
from grandstand.scratch import scratch_folder
from grandstand.session import configure
from grandstand.sources.buckets import (
    KEY_HASH,
    BucketedFolder,
    get_bucket_count,
    join_by_key,
    key_hash,
)

# Per root, the paths this process has written and not yet deleted, mapped to their base version.
_owned_paths: dict[str, dict[OwnPath, int]] = defaultdict(dict)


class Snapshot:
    """The tables under `root` as of the latest commit, plus this object's uncommitted writes.

    `marks` holds small metadata values, such as applied batches, committed with the tables.
    A table may be partitioned by one non-null integer column, and bucketed by a key.
    If given, `codec` overrides the session's compression codec for non-bucketed tables.
    """

    def __init__(
        self, spark: SparkSession, root: str, codec: str | None = None
    ) -> None:
        self.spark = configure(spark)
        self._codec = codec
        self._files = Files(spark, root)
        self.root = self._files.absolute(root)
        self.version = self._latest_version()
        manifest = {"tables": {}, "marks": {}}
        if self.version:
            manifest = json.loads(
                self._files.read_text(self._commit_path(self.version))
            )
        self.marks: dict = manifest["marks"]
        self._tables: dict[str, dict] = manifest["tables"]
        self._previous: dict[str, list[str]] = manifest.get("previous", {})
        self._committed = self._current_folders()

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(list(self._tables))

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._tables[name]["schema"])

    def partition_column(self, name: str) -> str | None:
        return self._tables[name]["partition_by"]

    def bucket_keys(self, name: str) -> Sequence[str]:
        return self._tables[name].get("bucket_by", [])

    def folders(
        self, name: str, partitions: Collection[int] | None = None
    ) -> list[str]:
        """Return a table's data folders, optionally limited to the given partitions."""
        return [
            folder
            for folder, partition in self.partition_of_folders(name).items()
            if partitions is None or partition in partitions
        ]

    def partition_of_folders(self, name: str) -> dict[str, int | None]:
        folders = self._tables[name]["folders"]
        return {
            f"{self.root}/{name}/{folder}": value for folder, value in folders.items()
        }

    def read(self, name: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        return self.read_folders(name, self.folders(name, partitions))

    def read_folders(self, name: str, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], self.schema(name))
        return _read_folders(
            self.spark, f"{self.root}/{name}", tuple(folders), self.schema(name)
        )

    def read_buckets(self, name: str) -> DataFrame:
        """Read a bucketed table with its `key_hash`, so `join_by_key` can avoid shuffling it."""
        partitions_by_write = defaultdict(list)
        for folder, partition in self._tables[name]["folders"].items():
            partitions_by_write[folder.partition("/")[0].removeprefix("write=")].append(
                partition
            )
        if not partitions_by_write:
            return self.read(name).select("*", key_hash(self.bucket_keys(name)))
        return self._buckets(name).scan(partitions_by_write)

    def look_up(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Return the rows of a bucketed table whose key occurs in `keys_df`."""
        stored_df = self.read_buckets(name)
        return join_by_key(stored_df, keys_df, self.bucket_keys(name), "semi").drop(
            KEY_HASH
        )

    def create(
        self,
        name: str,
        schema: StructType,
        partition_by: str | None = None,
        bucket_by: Sequence[str] = (),
    ) -> None:
        """Create an empty table, replacing any existing table with the same name."""
        self._tables[name] = {
            "schema": schema.toNullable().jsonValue(),
            "partition_by": partition_by,
            "bucket_by": list(bucket_by),
            "buckets": get_bucket_count(self.spark),
            "folders": {},
        }

    def forget(self, name: str) -> None:
        """Drop a table from the snapshot if it exists."""
        self._tables.pop(name, None)

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        bucket_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the table with `df`."""
        self.create(name, df.schema, partition_by, bucket_by)
        self.append(name, df)

    def drop_folders(self, name: str, folders: Collection[str]) -> None:
        """Remove the given data folders from a table's metadata."""
        for folder in folders:
            del self._tables[name]["folders"][
                folder.removeprefix(f"{self.root}/{name}/")
            ]

    def append(self, name: str, df: DataFrame, rebalance: bool = True) -> None:
        """Append `df` to a table, resolving columns by name.

        Rebalancing coalesces small partitions into fewer tasks and splits skewed ones across many.
        """
        df = df.to(self.schema(name))
        partition_col = self.partition_column(name)
        write_dir = self._claim(
            self._files.new_folder(f"{self.root}/{name}", "write=w")
        )
        if self.bucket_keys(name):
            self._buckets(name).insert(df, write_dir.name.removeprefix("write="))
        elif partition_col:
            output_df = df.hint("rebalance", partition_col) if rebalance else df
            output_df.write.partitionBy(partition_col).parquet(
                write_dir.path, compression=self._codec
            )
        else:
            df.write.parquet(write_dir.path, compression=self._codec)
        folders = self._tables[name]["folders"]
        if partition_col:
            for part in map(self._claim, write_dir.children()):
                folders[f"{write_dir.name}/{part.name}"] = int(
                    part.name.removeprefix(f"{partition_col}=")
                )
        elif write_dir.exists(write_dir.path):
            folders[write_dir.name] = None

    def commit(self, **marks: object) -> None:
        """Publish pending writes to new readers. Fails if another writer has committed first."""
        if self._latest_version() != self.version:
            raise FileExistsError(f"Another writer has committed to {self.root}")
        current = self._current_folders()
        previous = dict(self._previous)
        for name, folders in self._committed.items():
            if replaced := folders - current.get(name, set()):
                previous[name] = sorted(replaced)
        manifest = {
            "tables": self._tables,
            "previous": previous,
            "marks": self.marks | marks,
        }
        folder, _, file_name = self._commit_path(self.version + 1).rpartition("/")
        self._claim(
            self._files.create(folder, file_name, json.dumps(manifest).encode())
        )
        self.version, self.marks = self.version + 1, manifest["marks"]
        self._committed, self._previous = current, previous
        self._free_unused()

    def release_previous(self, name: str) -> None:
        """Commit without retaining the table's previous version for in-flight readers."""
        self._previous.pop(name, None)
        self._committed.pop(name, None)
        self.commit()

    def release_older_versions(self) -> None:
        """Expire versions older than this one at the next commit, even for unchanged tables."""
        self._previous = {}

    def is_kept(self) -> bool:
        """Return whether this version's manifest and all of its data folders still exist."""
        folders = (folder for name in self for folder in self.folders(name))
        return all(map(self._files.exists, [self._commit_path(self.version), *folders]))

    def unused_folders(self) -> list[str]:
        """List folders no retained version references. Delete them only if no writer is active."""
        referenced, unused = self._needed_paths(), []
        for name in sorted({*self._tables, *self._previous}):
            for write_dir in self._children(f"{self.root}/{name}"):
                candidates = (
                    self._children(write_dir)
                    if write_dir in referenced
                    else [write_dir]
                )
                unused += [path for path in candidates if path not in referenced]
        return unused

    def _children(self, folder: str) -> list[str]:
        return [f"{folder}/{name}" for name in self._files.names(folder) if "=" in name]

    def _claim(self, owned_path: OwnPath) -> OwnPath:
        _owned_paths[self.root][owned_path] = self.version
        return owned_path

    def _free_unused(self) -> None:
        """Delete unreferenced owned paths from older versions; they can no longer be committed."""
        referenced = self._needed_paths()
        base_versions = _owned_paths[self.root]
        for owned_path, base_version in list(base_versions.items()):
            if base_version < self.version and owned_path.path not in referenced:
                owned_path.remove()
                del base_versions[owned_path]

    def _needed_paths(self) -> set[str]:
        referenced = {
            self._commit_path(self.version),
            self._commit_path(self.version - 1),
        }
        for name, folders in [
            *self._current_folders().items(),
            *self._previous.items(),
        ]:
            write_dirs = {folder.partition("/")[0] for folder in folders}
            referenced |= {
                f"{self.root}/{name}/{folder}" for folder in [*folders, *write_dirs]
            }
        return referenced

    def _current_folders(self) -> dict[str, set[str]]:
        return {name: set(table["folders"]) for name, table in self._tables.items()}

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:010d}.json"

    def _latest_version(self) -> int:
        commits = self._files.names(f"{self.root}/_commits")
        return int(commits[-1].removesuffix(".json")) if commits else 0

    def _buckets(self, name: str) -> BucketedFolder:
        table = self._tables[name]
        layout = table["partition_by"], table["bucket_by"], table["buckets"]
        return BucketedFolder(
            self.spark, f"{self.root}/{name}", self.schema(name), *layout
        )


@lru_cache(maxsize=64)
def _read_folders(
    spark: SparkSession, base: str, folders: tuple[str, ...], schema: StructType
) -> DataFrame:
    """Read data folders. They are immutable, so their file listing is cached across batches."""
    return (
        spark.read.schema(schema).option("basePath", base).parquet(*folders).to(schema)
    )


def store_table(
    df: DataFrame, root: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite one table under `root`, leaving the others unchanged, and read it back."""
    snapshot = Snapshot(df.sparkSession, root)
    snapshot.replace(name, df, partition_by)
    snapshot.commit()
    return snapshot.read(name)


def store_in_scratch(
    df: DataFrame, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write a temporary table that lasts for the application's lifetime, and read it back."""
    return store_table(
        df, scratch_folder(df.sparkSession, "tables"), name, partition_by
    )
