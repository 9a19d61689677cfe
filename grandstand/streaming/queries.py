"""Run streaming jobs over all available data in an input folder, writing to a scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from grandstand.models.star import Star
from grandstand.plans.batches import BatchJob
from grandstand.scratch import scratch_folder
from grandstand.sources.parquet import read_table, table_path
from grandstand.sources.schemas import EVENT_FEED, EVENTS, USER_CHANGES, Table
from grandstand.streaming import runner
from grandstand.streaming.completions import OpenToComplete
from grandstand.streaming.feed import EventIngest, FeedFact, LatenessMonitor
from grandstand.streaming.profiles import UserHistory
from grandstand.streaming.totals import PlatformHourly, TrendingContent
from grandstand.streaming.visits import Visits


def _replay(job: BatchJob, folder: str, log_table: Table) -> DataFrame:
    return runner.replay(job, read_table(job.spark, folder, log_table), log_table)


def _stream_events(job: BatchJob, folder: str) -> DataFrame:
    return runner.process_available(
        job, runner.read_stream(job.spark, table_path(folder, EVENTS), EVENTS)
    )


def stream_event_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and deduplicate the streamed feed, and return each message's outcome."""
    job = EventIngest(
        scratch_folder(spark, "ingest"), read_table(spark, folder, EVENTS)
    )
    return _replay(job, folder, EVENT_FEED)


def stream_interaction_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Build the interaction fact table incrementally, using only the streamed feed."""
    return _replay(FeedFact(spark, scratch_folder(spark, "fact")), folder, EVENT_FEED)


def stream_late_event_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Report event lateness and the number of events behind the high-water mark per feed batch."""
    return _replay(
        LatenessMonitor(spark, scratch_folder(spark, "lateness")), folder, EVENT_FEED
    )


def stream_user_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build profile versions from streamed changes, recomputing them when changes arrive late."""
    job = UserHistory(
        scratch_folder(spark, "users"), Star.from_folder(spark, folder).users
    )
    return _replay(job, folder, USER_CHANGES)


def stream_platform_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate streamed events into hourly totals per platform."""
    sessions = Star.from_folder(spark, folder).sessions
    return _stream_events(
        PlatformHourly(scratch_folder(spark, "hourly"), sessions), folder
    )


def stream_trending_content(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five content items per one-hour window, sliding every 15 minutes."""
    return _stream_events(
        TrendingContent(spark, scratch_folder(spark, "trending")), folder
    )


def stream_gap_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each user's events into visits, splitting on inactivity gaps over 30 minutes."""
    return _stream_events(Visits(spark, scratch_folder(spark, "visits")), folder)


def stream_open_to_complete(spark: SparkSession, folder: str) -> DataFrame:
    """Pair open events with the completions that follow within 30 minutes."""
    return _stream_events(OpenToComplete(spark, scratch_folder(spark, "pairs")), folder)
