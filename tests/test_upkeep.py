"""Tests for event store compaction, run retention and the warehouse data dictionary."""

import pytest

from grandstand.models.fact import FACT_TABLE
from grandstand.plans import catalog, queries
from grandstand.plans.warehouse import Warehouse
from grandstand.sources import compaction
from grandstand.sources.event_store import EVENT_STORE_TABLE, append_events
from grandstand.sources.parquet import read_raw_tables
from grandstand.sources.schemas import EVENT_FEED, EVENTS, USERS
from grandstand.sources.snapshot import Snapshot
from tests.sites import TINY_TABLES
from tests.support import (
    assert_same_rows,
    parse_utc,
    run_reference_query,
    make_event,
    make_message,
    at_minute,
    raw,
    to_sorted_rows,
    write_tables,
)


def test_compaction_report_matches_reference_sql(spark, odd_site):
    report = queries.event_store_compaction(spark, odd_site)
    expected = run_reference_query(odd_site, "stored_event_days")
    assert_same_rows(report.drop("files_before", "files_after"), expected)
    assert report.filter("files_after <> 1 OR files_before < write_count").isEmpty()


def test_compaction_rewrites_only_fragmented_partitions_and_is_crash_safe(
    spark, tmp_path, monkeypatch
):
    root = str(tmp_path)
    unfragmented_events = [make_event(-1, at_minute(-24 * 60))]
    fragmented_events = [
        make_event(n, at_minute(n / 97), session=f"s{n * 7919 % 3001}")
        for n in range(3000)
    ]
    for batch in (
        unfragmented_events,
        *(fragmented_events[offset::6] for offset in range(6)),
    ):
        append_events(raw(spark, EVENTS, batch), root)
    before = Snapshot(spark, root)

    def fail_commit(*_):
        raise OSError

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Snapshot, "commit", fail_commit)
        compaction.compact(spark, root, EVENT_STORE_TABLE)
    assert Snapshot(spark, root).read(EVENT_STORE_TABLE).count() == 3001

    assert compaction.compact(spark, root, EVENT_STORE_TABLE, target_bytes=30_000) == [
        20250305
    ]
    assert compaction.compact(spark, root, EVENT_STORE_TABLE, target_bytes=30_000) == []
    after = Snapshot(spark, root)
    assert_same_rows(
        after.read(EVENT_STORE_TABLE).select(*EVENTS.columns),
        unfragmented_events + fragmented_events,
    )
    assert (
        1
        < compaction.get_partition_file_stats(after, EVENT_STORE_TABLE)[20250305].files
        < 6
    )
    assert after.folders(EVENT_STORE_TABLE, [20250304]) == before.folders(
        EVENT_STORE_TABLE, [20250304]
    )
    assert len(list(tmp_path.glob(f"{EVENT_STORE_TABLE}/write=*"))) == 2


def test_only_last_two_runs_are_retained(spark, tmp_path):
    feed = [
        make_message(1, 3, make_event(8, item=99)),
        make_message(2, 5, make_event(8)),
    ]
    report = queries.warehouse_retention(
        spark, write_tables(tmp_path, TINY_TABLES | {EVENT_FEED: feed})
    )
    assert report.count() == 3 * 16
    assert to_sorted_rows(
        report.filter(f"table_name = '{FACT_TABLE}'").drop("table_name")
    ) == [
        (0, 4, False, None),
        (1, 5, True, 5),
        (2, 5, True, 5),
    ]


def run_retention(spark, tmp_path, monkeypatch, tables) -> tuple:
    """Run the retention query on `tables` and return its report and the resulting warehouse."""
    root = str(tmp_path / "warehouse")
    monkeypatch.setattr(queries, "scratch_folder", lambda *_: root)
    report = queries.warehouse_retention(spark, write_tables(tmp_path / "site", tables))
    return report, Warehouse(spark, root)


def test_runs_without_new_events_still_expire_older_runs(spark, tmp_path, monkeypatch):
    feed = [make_message(batch_no, batch_no, make_event(2)) for batch_no in (1, 2, 3)]
    tables = TINY_TABLES | {EVENTS: [make_event(1)], EVENT_FEED: feed}
    report, warehouse = run_retention(spark, tmp_path, monkeypatch, tables)
    assert to_sorted_rows(report.filter("retained").select("run_no").distinct()) == [
        (2,),
        (3,),
    ]
    assert len(list(tmp_path.glob(f"warehouse/marts/{FACT_TABLE}/write=*"))) == 1
    assert to_sorted_rows(
        warehouse.table("marts", FACT_TABLE).select("time_spent_seconds")
    ) == [(20,)]
    assert warehouse.snapshot.unused_folders() == []


def test_data_dictionary_reflects_published_tables(spark, tiny_site, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), catalog_prefix="described_")
    warehouse.load(read_raw_tables(spark, tiny_site))
    warehouse.build()
    warehouse.publish()
    warehouse.snapshot.replace(
        "raw/users", raw(spark, USERS, [(7, at_minute(0), "", None, "Polo")])
    )
    warehouse.publish()

    entries = {
        row[:3]: row
        for row in catalog.build_data_dictionary(spark, "described_").collect()
    }
    assert entries["raw", "users", "country"][-4:] == (None, 1, 0, 1)
    assert entries["raw", "users", "marketing_channel"][-3:] == (1, 1, 0)
    assert entries["staging", "stg_users", "user_id"][-4:] == (
        "not_null,unique",
        None,
        None,
        None,
    )
    assert entries["marts", FACT_TABLE, "date_id"][-4:] == (
        "not_null,relationships",
        4,
        0,
        3,
    )
    assert entries["marts", "user_dim", "row_active_end_ts"].data_type == "timestamp"
    assert [key[2] for key in entries if key[1] == EVENTS.name] == list(EVENTS.columns)
    assert all(row.table_description for row in entries.values())
