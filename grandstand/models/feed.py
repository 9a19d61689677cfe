"""Validate and deduplicate event feed messages."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grandstand.models.staging import stage
from grandstand.operators.copies import already_held
from grandstand.operators.frames import create_literal_df
from grandstand.operators.ranking import first_per_key
from grandstand.sources.schemas import EVENT_FEED, EVENTS


def is_valid_message() -> Column:
    """Return whether all event columns of a raw message are non-null. Empty strings are valid."""
    return ~F.array_contains(
        F.array(*(F.isnull(name) for name in EVENTS.columns)), True
    )


def deduplicate_valid_messages(messages: DataFrame) -> DataFrame:
    """Keep the earliest valid message per event id, treating later ones as retries."""
    valid_messages = messages.filter(is_valid_message())
    return first_per_key(valid_messages, ["event_id"], ["batch_no", "message_id"])


def get_accepted_messages(messages: DataFrame, existing_events: DataFrame) -> DataFrame:
    """Return valid, deduplicated messages whose event id is not in `existing_events`."""
    replayed = already_held(existing_events, messages, "event_id")
    return deduplicate_valid_messages(messages).join(replayed, "event_id", "left_anti")


def get_accepted_events(messages: DataFrame, existing_events: DataFrame) -> DataFrame:
    """Return the accepted messages as staged events, each with its `batch_no`."""
    return stage(get_accepted_messages(messages, existing_events), EVENT_FEED)


def get_batch_high_water_marks(events: DataFrame) -> DataFrame:
    """Return one row per `batch_no` with `mark_ts`, the latest event time in all prior batches."""
    batch_maxima = sorted(
        events.groupBy("batch_no").agg(F.unix_micros(F.max("event_ts"))).collect()
    )
    prior_maxima = [
        None,
        *accumulate((max_micros for _, max_micros in batch_maxima), max),
    ]
    marks = [
        (batch_no, mark)
        for (batch_no, _), mark in zip(batch_maxima, prior_maxima, strict=False)
    ]
    marks_df = create_literal_df(
        events.sparkSession, marks, "batch_no int, micros bigint"
    )
    return marks_df.select("batch_no", F.timestamp_micros("micros").alias("mark_ts"))
