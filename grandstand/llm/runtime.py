"""Runtime support for corpus operators: intermediate tables and shipping code to executors."""

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

import grandstand
from grandstand.files import Files
from grandstand.scratch import scratch_folder, scratch_scope

WORKING_TABLE_SETTINGS = {
    # Free disk space: shuffle files are no longer needed once a step's table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # One row may hold megabytes, so row groups are kept small and their size is checked often.
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a `scratch_scope` configured for corpus-sized tables, restoring settings on exit."""
    previous_settings = {
        name: spark.conf.get(name, None) for name in WORKING_TABLE_SETTINGS
    }
    try:
        for name, value in WORKING_TABLE_SETTINGS.items():
            spark.conf.set(name, value)
        with scratch_scope(spark) as materialize_result:
            yield materialize_result
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on Python workers, even if it is not installed there."""
    context = spark.sparkContext
    package_dir = Path(grandstand.__file__).parent
    imported_from_archive = not package_dir.is_dir()
    if context in _contexts_with_library or imported_from_archive:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = scratch_folder(spark, "library")
    archive_name = f"{package_dir.name}-workers.zip"
    Files(spark, folder).create(folder, archive_name, zip_buffer.getvalue())
    context.addPyFile(f"{folder}/{archive_name}")
    _contexts_with_library.add(context)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
