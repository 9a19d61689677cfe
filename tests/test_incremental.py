"""Tests for incremental batch jobs with late events, replays and interruptions."""

import pytest

from grandstand.errors import UnsafeBatch
from grandstand.plans import queries
from grandstand.plans.incremental import (
    ContentDimension,
    DailyContentMart,
    HighWaterFact,
    LateEventFact,
)
from grandstand.sources.schemas import CONTENT, CONTENT_UPDATES, EVENT_FEED, EVENTS
from grandstand.sources.snapshot import Snapshot
from tests.sites import TINY_TABLES
from tests.support import (
    parse_utc,
    make_event,
    at_minute,
    raw,
    to_sorted_rows,
    staged,
)

FIRST_EVENT = make_event(1, parse_utc("2025-12-28 23:55"), seconds=30)
AFTER_MIDNIGHT_EVENT = make_event(2, parse_utc("2025-12-29 00:05"), seconds=20)
LATE_EVENT = make_event(3, parse_utc("2025-12-27 23:52"), seconds=7)
AT_WATERMARK_EVENT = make_event(4, parse_utc("2025-12-28 23:55"), seconds=100)


@pytest.mark.parametrize(
    "job_type, expected",
    [(HighWaterFact, (20251229, 20)), (LateEventFact, (20251227, 157))],
)
def test_cross_batch_interaction_with_late_events(spark, tmp_path, job_type, expected):
    job = job_type(str(tmp_path), staged(spark, EVENTS, [FIRST_EVENT]))
    job.apply(
        staged(spark, EVENTS, [AFTER_MIDNIGHT_EVENT, LATE_EVENT, AT_WATERMARK_EVENT]), 1
    )
    assert to_sorted_rows(job.result().select("date_id", "time_spent_seconds")) == [
        expected
    ]


def test_high_water_merge_always_inserts_rows_without_a_session(spark, tmp_path):
    job = HighWaterFact(str(tmp_path), staged(spark, EVENTS, []))
    for batch_no in (1, 2):
        job.apply(
            staged(
                spark, EVENTS, [make_event(batch_no, at_minute(batch_no), session="")]
            ),
            batch_no,
        )
    assert to_sorted_rows(job.result().select("first_event_ts")) == [
        (at_minute(1),),
        (at_minute(2),),
    ]


def test_failed_batch_is_reapplied_and_committed_batch_is_skipped(
    spark, tmp_path, monkeypatch
):
    def restart_job():
        return LateEventFact(str(tmp_path), staged(spark, EVENTS, [FIRST_EVENT]))

    def fail_commit(*_, **__):
        raise OSError

    batch_df = staged(spark, EVENTS, [AFTER_MIDNIGHT_EVENT])
    restart_job().open()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Snapshot, "commit", fail_commit)
        restart_job().apply(batch_df, 1)
    assert to_sorted_rows(restart_job().result().select("time_spent_seconds")) == [
        (30,)
    ]
    restart_job().apply(batch_df, 1)
    restart_job().apply(batch_df, 1)
    assert to_sorted_rows(restart_job().result().select("time_spent_seconds")) == [
        (50,)
    ]


def test_backdated_interaction_updates_both_mart_dates(spark, tmp_path):
    history = [
        make_event(1, at_minute(0)),
        make_event(2, at_minute(0), item=11),
        make_event(3, user=2, item=11),
    ]
    job = DailyContentMart(str(tmp_path), staged(spark, EVENTS, history))
    day_before = at_minute(-24 * 60)
    late_events = [
        make_event(4, day_before, done=2),
        make_event(5, day_before, item=11),
    ]
    job.apply(staged(spark, EVENTS, late_events), 1)
    assert to_sorted_rows(job.result()) == [
        (20250304, 10, 1, 1, 20, 1),
        (20250304, 11, 1, 1, 20, 0),
        (20250305, 11, 1, 1, 10, 0),
    ]


def test_high_water_merge_rejects_out_of_order_batch(spark, tmp_path):
    job = HighWaterFact(str(tmp_path), staged(spark, EVENTS, []))
    job.apply(staged(spark, EVENTS, [AFTER_MIDNIGHT_EVENT]), 3)
    with pytest.raises(UnsafeBatch):
        job.apply(staged(spark, EVENTS, [FIRST_EVENT]), 2)


def test_mart_writes_only_affected_date_partition(spark, tmp_path):
    history = [
        make_event(day, at_minute(day * 24 * 60), session=f"s{day}") for day in range(3)
    ]
    job = DailyContentMart(str(tmp_path), staged(spark, EVENTS, history))
    before = job.open()
    job.apply(
        staged(spark, EVENTS, [make_event(9, at_minute(24 * 60), session="other")]), 1
    )
    after = job.open()
    for name in after:
        new_dirs = set(after.folders(name)) - set(
            before.folders(name) if name in before else []
        )
        written_rows = after.read_folders(name, new_dirs).collect()
        assert {row.date_id for row in written_rows} <= {20250306}
    assert [row[2:4] for row in to_sorted_rows(job.result())] == [
        (1, 1),
        (2, 1),
        (1, 1),
    ]


def test_stale_update_does_not_overwrite_newer_record(spark, tmp_path):
    def make_update(update_id, batch_no, offset, title):
        return (update_id, batch_no, 10, at_minute(offset), title, None, "", None, None)

    updates = [
        make_update(5, 1, 0, "newest"),
        make_update(4, 2, 0, "same instant"),
        make_update(6, 3, -1, "older"),
    ]
    job = ContentDimension(
        str(tmp_path), staged(spark, CONTENT, TINY_TABLES[CONTENT][:1])
    )
    job.catch_up(staged(spark, CONTENT_UPDATES, updates[1:]))
    stored_df = job.catch_up(
        staged(spark, CONTENT_UPDATES, [*updates, make_update(7, 4, -2, "oldest")])
    )
    assert to_sorted_rows(stored_df) == [
        (10, "newest", None, None, None, None, at_minute(0))
    ]
