"""Run a `BatchJob` on a streaming source.

These jobs accept arbitrarily late events, so a watermark could never evict anything from Spark's
state store. State is kept in partitioned tables instead, and a micro-batch rewrites only the
affected partitions. Spark replays an unfinished micro-batch from its checkpoint with the same
batch ID, and the job skips IDs it has already committed, giving exactly-once semantics.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grandstand.errors import UnsafeBatch
from grandstand.files import Files
from grandstand.operators.frames import collect_distinct_values
from grandstand.plans.batches import BatchJob
from grandstand.session import configure
from grandstand.sources.schemas import Table

MICRO_BATCH_BYTES_PER_CORE = 1 << 30

# By default, Spark skips files that are more than a week older than the newest file.
MAX_FILE_AGE = "36500d"


def read_stream(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read the Parquet files at `path` as a stream.

    Event micro-batches are sized to the cluster. Log tables have no size limit, because message
    order within a log batch determines which messages are accepted.
    """
    if not Files(spark, path).is_folder(path):
        # The file source accepts a directory or a glob pattern, but not a single file path.
        parent, _, name = path.rpartition("/")
        path = f"{parent}/{{{name}}}"
    reader = (
        configure(spark)
        .readStream.schema(table.schema)
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if "batch_no" not in table.columns:
        max_bytes = MICRO_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(path)


def start(
    job: BatchJob, stream_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start the job's streaming query, triggering every `interval` or else with `availableNow`."""
    checkpoint = f"{job.root}/_stream"
    _validate_checkpoint(checkpoint, job)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(job.apply)
        .option("checkpointLocation", f"{job.root}/_stream")
        .trigger(**trigger)
        .start()
    )


def _validate_checkpoint(checkpoint: str, job: BatchJob) -> None:
    """Reject a lost or stale checkpoint: the job would skip the batch IDs that Spark reuses."""
    planned_ids = map(int, Files(job.spark, checkpoint).names(f"{checkpoint}/offsets"))
    applied_batches = job.applied_batches()
    if applied_batches and max(planned_ids, default=-1) < applied_batches[-1][1]:
        raise UnsafeBatch(
            f"{checkpoint} lacks micro-batches that the job has already applied"
        )


def process_available(job: BatchJob, stream_df: DataFrame) -> DataFrame:
    """Process all data that has arrived since the job last ran, and return its result."""
    start(job, stream_df).awaitTermination()
    return job.result()


def replay(job: BatchJob, log_df: DataFrame, table: Table) -> DataFrame:
    """Backfill a job from a stored log, delivering its batches sequentially as files.

    A batch may span any number of files: the stream runs only after all of them are written.
    Batches already delivered by an earlier call are not written again.
    """
    input_dir = f"{job.root}/inbox"
    fs = Files(job.spark, job.root)
    for batch_no in collect_distinct_values(log_df, "batch_no"):
        batch_dir = f"{input_dir}/batch{batch_no}"
        if not fs.exists(f"{batch_dir}/_DELIVERED"):
            log_df.filter(F.col("batch_no") == batch_no).write.mode("append").parquet(
                batch_dir
            )
            fs.create(batch_dir, "_DELIVERED", b"")
        start(
            job, read_stream(job.spark, f"{input_dir}/batch*", table)
        ).awaitTermination()
    return job.result()
