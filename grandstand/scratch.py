"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from grandstand.files import TemporaryFolder

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(
            TemporaryFolder(spark, tempfile.gettempdir(), "grandstand").path
        )
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty temporary folder on shared storage, kept until the application exits."""
    return TemporaryFolder(spark, get_checkpoint_dir(spark), purpose).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete everything `materialize` writes inside the block when the block exits.

    Yields a function that materializes a result in the enclosing scope, so it survives cleanup.
    """
    materialize_in_outer_scope = partial(_write_and_read, parent=_scope_folder.get())
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark), "scope")
    token = _scope_folder.set(folder.path)
    try:
        yield materialize_in_outer_scope
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame, codec: str | None = None) -> DataFrame:
    """Write `rows` to a scratch table and read it back, so it is computed only once.

    Besides truncating the lineage, this gives the planner accurate size statistics, so it
    broadcasts the result only if it is small. It also helps with hot keys: Spark splits a
    skewed join only when both sides come directly from a shuffle, which is not the case for
    an aggregation on the join key until it has been materialized.
    """
    return _write_and_read(rows, _scope_folder.get(), codec)


class LoopState:
    """A DataFrame checkpointed between loop iterations. Only the latest checkpoint is kept."""

    def __init__(self, rows: DataFrame) -> None:
        self._parent = _scope_folder.get() or get_checkpoint_dir(rows.sparkSession)
        self._folder: TemporaryFolder | None = None
        self.replace(rows)

    def replace(self, rows: DataFrame) -> None:
        """Write `rows` before deleting the previous checkpoint, which it may depend on."""
        previous_folder = self._folder
        self._folder = TemporaryFolder(rows.sparkSession, self._parent, "pass")
        self.rows = _write_and_read(rows, self._folder.path)
        if previous_folder:
            previous_folder.remove()


def _write_and_read(
    rows: DataFrame, parent: str | None, codec: str | None = None
) -> DataFrame:
    spark = rows.sparkSession
    path = f"{parent or scratch_folder(spark, 'rows')}/{uuid4().hex}"
    rows.write.parquet(path, compression=codec)
    return spark.read.schema(rows.schema).parquet(path)
