"""Tests that streaming results match the batch definitions despite arbitrary batch boundaries and crashes."""

import os
import random
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from grandstand.cli import STREAM_JOBS
from grandstand.errors import UnsafeBatch
from grandstand.models.star import Star
from grandstand.sources.schemas import EVENT_FEED, EVENTS, USER_CHANGES, USERS
from grandstand.streaming import runner
from grandstand.streaming.feed import EventIngest
from grandstand.streaming.profiles import UserHistory
from grandstand.streaming.visits import Visits
from tests.sites import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    make_event,
    make_message,
    at_minute,
    raw,
    to_sorted_rows,
    staged,
    write_parquet,
)

DEFINITIONS = {
    "ingest": "stream_event_ingest",
    "fact": "stream_interaction_fact",
    "lateness": "stream_late_event_monitor",
    "user-history": "stream_user_history",
    "platform-hourly": "stream_platform_hourly",
    "trending": "stream_trending_content",
    "visits": "stream_gap_sessions",
    "open-to-complete": "stream_open_to_complete",
}


def inject_failure_after(job, method_name: str):
    original_method = getattr(job, method_name)

    def call_then_fail(*args):
        original_method(*args)
        raise OSError("planned crash")

    setattr(job, method_name, call_then_fail)
    return job


def stream_in_parts(spark, site: str, folder: Path, name: str):
    """Stream the input as four files, injecting one failure before a commit and one just after a commit."""
    table, make_job = STREAM_JOBS[name]
    rows = generate_edge_case_tables()[table]
    random.Random(5).shuffle(rows)
    if table is EVENT_FEED:
        rows = sorted(rows, key=lambda row: (row[1], row[0])) + rows[:9]
    input_dir = folder / "inbox"
    input_dir.mkdir()

    def run_stream(crash_after: str | None = None):
        job = make_job(spark, str(folder / "state"), Star.from_folder(spark, site))
        job = inject_failure_after(job, crash_after) if crash_after else job
        return runner.process_available(
            job, runner.read_stream(spark, str(input_dir), table)
        )

    part_size = len(rows) // 4 + 1
    for part, crash_after in enumerate([None, "merge", "apply", None]):
        write_parquet(
            input_dir / f"{part}.parquet",
            table,
            rows[part * part_size : (part + 1) * part_size],
        )
        # Backdate each file's modification time to a month before that of the previous file.
        os.utime(
            input_dir / f"{part}.parquet",
            (0, at_minute(-part * 31 * 24 * 60).timestamp()),
        )
        if crash_after:
            with pytest.raises(StreamingQueryException, match="planned crash"):
                run_stream(crash_after)
        result = run_stream()
    return result.toArrow()


@pytest.fixture(scope="module")
def streamed(shuffling_spark, odd_site, tmp_path_factory, frequent_folds):
    run_job = partial(stream_in_parts, shuffling_spark, odd_site)
    with ThreadPoolExecutor(len(STREAM_JOBS)) as pool:
        yield {
            name: pool.submit(run_job, tmp_path_factory.mktemp(name), name)
            for name in STREAM_JOBS
        }


def test_ingest_stores_accepted_events_and_quarantines_invalid_ones(spark, tmp_path):
    job = EventIngest(str(tmp_path), raw(spark, EVENTS, [make_event(1)]))
    invalid = make_message(1, 1, make_event(2, kind=None))
    messages = [
        invalid,
        invalid,
        make_message(2, 1, make_event(1)),
        make_message(3, 1, make_event(2, session="")),
    ]
    job.apply(
        raw(
            spark,
            EVENT_FEED,
            [*messages, make_message(4, 1, make_event(2, seconds=99))],
        ),
        0,
    )
    assert_same_rows(job.open().read(job.EVENTS), [make_event(2, session="")])
    assert_same_rows(job.open().read(job.QUARANTINE), [invalid])
    assert [row[-1] for row in to_sorted_rows(job.result())] == [
        "invalid",
        "replay",
        "accepted",
        "retry",
    ]

    reloaded_job = EventIngest(
        str(tmp_path), raw(spark, EVENTS, [make_event(1), make_event(2)])
    )
    reloaded_job.apply(raw(spark, EVENT_FEED, [make_message(5, 2, make_event(2))]), 1)
    assert to_sorted_rows(reloaded_job.result().filter("batch_no = 2")) == [
        (5, 2, 2, "replay")
    ]


def test_late_event_merges_visits_at_exact_gap_threshold(spark, tmp_path):
    job = Visits(spark, str(tmp_path))
    job.apply(
        raw(
            spark,
            EVENTS,
            [make_event(n, at_minute(m)) for n, m in enumerate([0, 60, 90.01])],
        ),
        0,
    )
    job.apply(raw(spark, EVENTS, [make_event(9, at_minute(30))]), 1)
    assert to_sorted_rows(
        job.result().select("visit_start", "visit_end", "event_count")
    ) == [
        (at_minute(0), at_minute(60), 3),
        (at_minute(90.01), at_minute(90.01), 1),
    ]


def test_late_change_turns_noop_change_into_new_version(spark, tmp_path):
    job = UserHistory(
        str(tmp_path), staged(spark, USERS, [(1, at_minute(0), "CA", "", "Polo")])
    )
    job.apply(
        raw(spark, USER_CHANGES, [(1, 1, 1, at_minute(20), "CA", None, "Polo")]), 0
    )
    assert job.result().count() == 1
    job.apply(
        raw(spark, USER_CHANGES, [(2, 2, 1, at_minute(10), "CA", None, "Judo")]), 1
    )
    assert to_sorted_rows(
        job.result().select("version_no", "valid_to", "fav_sport")
    ) == [
        (1, at_minute(10), "Polo"),
        (2, at_minute(20), "Judo"),
        (3, None, "Polo"),
    ]


def test_replay_is_idempotent_and_detects_missing_checkpoint(spark, tmp_path):
    job = UserHistory(
        str(tmp_path), staged(spark, USERS, [(1, at_minute(0), "CA", "", "Polo")])
    )
    changes_df = raw(
        spark,
        USER_CHANGES,
        [(n, n, 1, at_minute(n), "CA", None, f"{n}") for n in (1, 2)],
    )
    runner.replay(job, changes_df.filter("batch_no = 1"), USER_CHANGES)
    for _ in range(2):
        assert runner.replay(job, changes_df, USER_CHANGES).count() == 3
        assert job.open().read(job.EDITS).count() == 2

    (tmp_path / "_stream").rename(tmp_path / "_misplaced")
    with pytest.raises(UnsafeBatch):
        runner.replay(job, changes_df, USER_CHANGES)
