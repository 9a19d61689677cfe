"""Compact the small files and folders created by frequent appends, without changing the data."""

import math
from collections import defaultdict
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from grandstand.files import Files
from grandstand.sources.snapshot import Snapshot

TARGET_FILE_BYTES = 128 << 20
WRITES_PER_MERGE = 8
SMALLEST_TIER_BYTES = 1 << 20


class PartitionFiles(NamedTuple):
    writes: int
    files: int
    size: int


def get_partition_file_stats(
    snapshot: Snapshot, table_name: str
) -> dict[int, PartitionFiles]:
    """Return the write count, live file count and size in bytes of each partition of a table."""
    fs = Files(snapshot.spark, snapshot.root)
    folder_stats = defaultdict(list)
    for folder, partition in snapshot.partition_of_folders(table_name).items():
        folder_stats[partition].append((1, len(fs.names(folder)), fs.size(folder)))
    return {
        value: PartitionFiles(*map(sum, zip(*stats)))
        for value, stats in folder_stats.items()
    }


def compact(
    spark: SparkSession,
    root: str,
    table_name: str,
    target_bytes: int = TARGET_FILE_BYTES,
) -> list[int]:
    """Rewrite partitions that would fit in fewer files of `target_bytes` and return their values.

    Files are swapped in one atomic commit, so an interruption cannot lose or duplicate rows. The
    replaced files are released immediately, so readers still using them must restart.
    """
    snapshot = Snapshot(spark, root)
    rewritten_partitions = set()
    if not snapshot.partition_column(table_name) or snapshot.bucket_keys(table_name):
        raise ValueError(f"{table_name} must be partitioned, and not bucketed")
    # Repeat, because merged files compress better and may fit in even fewer files.
    while file_counts := _plan_compaction(snapshot, table_name, target_bytes):
        _rewrite_partitions(snapshot, table_name, file_counts)
        rewritten_partitions |= set(file_counts)
    if rewritten_partitions:
        snapshot.release_previous(table_name)
    return sorted(rewritten_partitions)


def _plan_compaction(
    snapshot: Snapshot, table_name: str, target_bytes: int
) -> dict[int, int]:
    """Return the target file count for each partition that currently exceeds it."""
    file_stats = get_partition_file_stats(snapshot, table_name)
    target_counts = {
        value: math.ceil(stats.size / target_bytes)
        for value, stats in file_stats.items()
    }
    return {
        value: count
        for value, count in target_counts.items()
        if count < file_stats[value].files
    }


def _rewrite_partitions(
    snapshot: Snapshot, table_name: str, file_counts: dict[int, int]
) -> None:
    """Hash-distribute each partition's rows across its output files, with one task per file."""
    df = snapshot.read(table_name, file_counts)

    def lookup_by_partition(values: list[int]) -> Column:
        mapping = F.map_from_arrays(F.lit(list(file_counts)), F.lit(values))
        return mapping[F.col(snapshot.partition_column(table_name))]

    *file_offsets, num_files = accumulate(file_counts.values(), initial=0)
    file_index = F.pmod(
        F.xxhash64(*df.columns), lookup_by_partition(list(file_counts.values()))
    )
    repartitioned_df = df.repartitionById(
        num_files, (lookup_by_partition(file_offsets) + file_index).cast("int")
    )
    snapshot.drop_folders(table_name, snapshot.folders(table_name, file_counts))
    snapshot.append(table_name, repartitioned_df, rebalance=False)


def compact_size_tiers(snapshot: Snapshot, table_name: str) -> None:
    """Merge each size tier that has at least `WRITES_PER_MERGE` writes into a single write.

    This keeps both the number of writes and the write amplification logarithmic in table size.
    """
    folders_by_write = defaultdict(list)
    for folder, partition in snapshot.partition_of_folders(table_name).items():
        folders_by_write[
            folder if partition is None else folder.rpartition("/")[0]
        ].append(folder)
    if len(folders_by_write) < WRITES_PER_MERGE:
        return
    fs = Files(snapshot.spark, snapshot.root)
    writes_by_tier = defaultdict(list)
    for write_path in folders_by_write:
        size_ratio = max(fs.size(write_path) / SMALLEST_TIER_BYTES, 1)
        writes_by_tier[int(math.log(size_ratio, WRITES_PER_MERGE))].append(write_path)
    for writes in writes_by_tier.values():
        if len(writes) >= WRITES_PER_MERGE:
            folders = [
                folder
                for write_path in writes
                for folder in folders_by_write[write_path]
            ]
            snapshot.drop_folders(table_name, folders)
            snapshot.append(table_name, snapshot.read_folders(table_name, folders))
