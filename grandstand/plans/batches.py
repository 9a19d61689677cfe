"""Base class for jobs that maintain stored tables incrementally, one batch at a time."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grandstand.errors import UnsafeBatch
from grandstand.operators.frames import collect_distinct_values
from grandstand.scratch import scratch_scope
from grandstand.sources.compaction import compact_size_tiers
from grandstand.sources.snapshot import Snapshot

APPLIED_BATCHES_KEY = "applied_batches"


class BatchJob(ABC):
    """Maintains the tables under `root`, applying each numbered batch exactly once.

    A batch's writes and its number are committed atomically. On restart, a batch is therefore
    either already committed and skipped, or has had no effect and is retried. An out-of-order
    batch is applied if `TAKES_ANY_ORDER` is set, and rejected otherwise.
    """

    TAKES_ANY_ORDER = False

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    @abstractmethod
    def create_tables(self, snapshot: Snapshot) -> None:
        """Initialise the tables before the first batch."""

    @abstractmethod
    def merge(self, snapshot: Snapshot, batch_df: DataFrame) -> None:
        """Merge one batch into the tables. Every input row has a `batch_no`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the maintained table as currently visible to readers."""

    def open(self) -> Snapshot:
        """Return the committed snapshot, creating the tables first if there is none."""
        snapshot = Snapshot(self.spark, self.root)
        if not snapshot.version:
            self.create_tables(snapshot)
            snapshot.commit()
        return snapshot

    def applied_batches(self) -> list[list[int]]:
        """Return the applied batch numbers as inclusive `[start, end]` ranges."""
        return Snapshot(self.spark, self.root).marks.get(APPLIED_BATCHES_KEY, [])

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        """Merge and commit one batch, unless it has already been applied."""
        snapshot = self.open()
        applied = snapshot.marks.get(APPLIED_BATCHES_KEY, [])
        if any(start <= batch_no <= end for start, end in applied):
            return
        if applied and batch_no < applied[-1][1] and not self.TAKES_ANY_ORDER:
            raise UnsafeBatch(
                f"Batch {batch_no} cannot be applied after batch {applied[-1][1]}"
            )
        if "batch_no" not in batch_df.columns:
            batch_df = batch_df.withColumn("batch_no", F.lit(batch_no))
        with scratch_scope(self.spark):
            self.merge(snapshot, batch_df)
        for table_name in snapshot:
            compact_size_tiers(snapshot, table_name)
        snapshot.commit(**{APPLIED_BATCHES_KEY: _add_to_ranges(applied, batch_no)})

    def catch_up(self, log_df: DataFrame) -> DataFrame:
        """Apply a log's pending batches in `batch_no` order and return the result."""
        for batch_no in collect_distinct_values(log_df, "batch_no"):
            self.apply(log_df.filter(F.col("batch_no") == batch_no), batch_no)
        return self.result()


def _add_to_ranges(ranges: list[list[int]], batch_no: int) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted([*ranges, [batch_no, batch_no]]):
        if merged and merged[-1][1] + 1 == start:
            merged[-1][1] = end
        else:
            merged.append([start, end])
    return merged
