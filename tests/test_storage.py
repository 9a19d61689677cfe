"""Tests for snapshots, upserts and scratch storage."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from grandstand import scratch
from grandstand.files import Files
from grandstand.operators.frames import create_literal_df
from grandstand.plans.batches import BatchJob
from grandstand.session import configure
from grandstand.sources import upserts
from grandstand.sources.snapshot import Snapshot, store_table
from grandstand.sources.upserts import KeyedTable, merge_into
from tests.support import (
    assert_same_rows,
    physical_plan,
    get_plan_leaf_paths,
    to_sorted_rows,
)


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "tables with space")


@pytest.fixture
def frame(spark):
    return lambda *rows: create_literal_df(
        spark, rows, "key string, day int, value int"
    )


def test_writes_become_visible_atomically_on_commit(spark, root, frame):
    store_table(frame(("a", 1, 1)), root, "first")
    reader = Snapshot(spark, root)
    writer = Snapshot(spark, root)
    writer.replace("first", frame(("b", 1, 2)))
    writer.replace("second", frame(("c", 1, 3)))
    assert "second" not in Snapshot(spark, root)
    assert to_sorted_rows(Snapshot(spark, root).read("first")) == [("a", 1, 1)]

    writer.commit(batch_no=7)
    new_reader = Snapshot(spark, root)
    assert to_sorted_rows(
        new_reader.read("first").union(new_reader.read("second"))
    ) == [("b", 1, 2), ("c", 1, 3)]
    assert new_reader.marks == {"batch_no": 7}
    assert to_sorted_rows(reader.read("first")) == [("a", 1, 1)]


def test_conflicting_concurrent_commit_is_rejected(spark, root):
    first_writer = Snapshot(spark, root)
    second_writer = Snapshot(spark, root)
    first_writer.commit(winner="first")
    with pytest.raises(FileExistsError):
        second_writer.commit(winner="second")
    assert Snapshot(spark, root).marks == {"winner": "first"}


def test_filters_prune_stored_partitions(root, frame):
    filtered_df = store_table(
        frame(("a", 1, 1), ("b", 2, 2)), root, "table", "day"
    ).filter("day = 2")
    assert "PartitionFilters: [isnotnull(day" in physical_plan(filtered_df)
    assert to_sorted_rows(filtered_df) == [("b", 2, 2)]


def test_merge_rewrites_only_affected_partitions(spark, root, frame):
    snapshot = Snapshot(spark, root)
    updates_df = frame(("moves", 2, 5))
    snapshot.replace(
        "table", frame(("stays", 1, 1), ("moves", 3, 1)), "day", bucket_by=["key"]
    )
    folders_before = snapshot.folders("table")
    merge_into(snapshot, "table", updates_df, outdated=updates_df)
    assert snapshot.folders("table", [1, 3]) == folders_before[:1]
    assert to_sorted_rows(snapshot.read("table")) == [("moves", 2, 5), ("stays", 1, 1)]


def test_bucketed_table_is_not_shuffled_when_joined_to_batch(shuffling_spark, root):
    df = shuffling_spark.range(500).selectExpr(
        "string(id) AS key", "int(id % 2) AS day"
    )
    snapshot = Snapshot(shuffling_spark, root)
    table = KeyedTable("table", ["key"], "day")
    catalog_before = shuffling_spark.sql("SHOW TABLES").collect()
    table.replace(snapshot, df)
    table.upsert(snapshot, df.filter("key = '7'").withColumn("day", df.day + 4))
    # Simulate a new process, which would start with an empty catalog.
    for entry in set(shuffling_spark.sql("SHOW TABLES").collect()) - set(
        catalog_before
    ):
        shuffling_spark.sql(f"DROP TABLE {entry.tableName}")

    matched_df = table.look_up(snapshot, df.filter("key IN ('7', '8')"))
    for result_df in (matched_df, table.read(snapshot)):
        (branch,) = (
            branch
            for branch in get_plan_leaf_paths(result_df)
            if "Bucketed: true" in branch[0]
        )
        assert not any("Exchange" in operator for operator in branch)
    assert to_sorted_rows(matched_df) == [("7", 5), ("8", 0)]
    assert "table" not in snapshot


def test_overwrites_retain_two_versions_and_preserve_untracked_folders(
    spark, root, frame
):
    untracked_folder = Path(root, "table", "write=from-another-process")
    untracked_folder.mkdir(parents=True)
    stale_writer = Snapshot(spark, root)
    stale_writer.replace("table", frame(("abandoned", 1, 0)))
    readers = [
        store_table(frame(("a", 1, run)), root, "table", "day") for run in range(10)
    ]
    assert len(list(Path(root, "table").iterdir())) == 3
    assert [to_sorted_rows(reader) for reader in readers[-2:]] == [
        [("a", 1, 8)],
        [("a", 1, 9)],
    ]
    assert Snapshot(spark, root).unused_folders() == [f"file:{untracked_folder}"]
    with pytest.raises(FileExistsError):
        stale_writer.commit()


def test_folder_and_commit_counts_stay_bounded_across_batches(spark, root, frame):
    class AppendLogJob(BatchJob):
        def create_tables(self, snapshot):
            snapshot.create("log", frame().schema)

        def merge(self, snapshot, batch_df):
            snapshot.append("log", batch_df)

        def result(self):
            return self.open().read("log")

    job = AppendLogJob(spark, root)
    for batch_no in range(50):
        job.apply(frame(("a", 1, batch_no)), batch_no)
    assert [row[2] for row in to_sorted_rows(job.result())] == list(range(50))
    assert job.applied_batches() == [[0, 49]]
    assert len(list(Path(root, "log").iterdir())) <= 14
    assert len(list(Path(root, "_commits").glob("*.json"))) == 2


@pytest.mark.parametrize("partition_by", ["day", None])
def test_keyed_table_upserts_and_deletes_match_dict_semantics(
    spark, root, frame, partition_by, monkeypatch
):
    monkeypatch.setattr(upserts, "UPSERTS_PER_FOLD", 3)
    rng, keys, expected = random.Random(4), [None, *"abcdef"], {}
    snapshot = Snapshot(spark, root)
    table = KeyedTable("table", ["key"], partition_by)
    table.create(snapshot, frame().schema)
    for step in range(6):
        deleted_keys = rng.sample(keys, 2)
        updates = {key: (key, rng.randrange(4), step) for key in rng.sample(keys, 3)}
        table.upsert(
            snapshot,
            frame(*updates.values()),
            frame(*((key, 0, 0) for key in deleted_keys)),
        )
        expected = {
            key: row for key, row in expected.items() if key not in deleted_keys
        } | updates
        assert_same_rows(table.read(snapshot), expected.values())


def test_upsert_appends_null_keys_when_null_matching_is_disabled(spark, root, frame):
    snapshot = Snapshot(spark, root)
    table = KeyedTable("table", ["key"], "day", nulls_match=False)
    table.replace(snapshot, frame((None, 1, 1), ("a", 1, 1)))
    for value in (2, 3):
        table.upsert(snapshot, frame((None, 1, value), ("a", 1, value)))
    expected = [("a", 1, 3), (None, 1, 1), (None, 1, 2), (None, 1, 3)]
    assert to_sorted_rows(table.read(snapshot)) == expected
    table.fold(snapshot)
    assert to_sorted_rows(table.read(snapshot)) == expected


def test_scratch_folders_are_under_checkpoint_dir(spark):
    folder = Path(scratch.scratch_folder(spark, "test"))
    assert folder.parent == Path(scratch.get_checkpoint_dir(spark))


def test_scratch_scope_cleans_up_only_its_own_tables(spark, frame):
    unscoped_df = scratch.materialize(frame(("a", 1, 1)))
    with scratch.scratch_scope(spark):
        (scoped_file,) = scratch.materialize(unscoped_df).inputFiles()
        assert Files(spark, scoped_file).exists(scoped_file)
    assert not Files(spark, scoped_file).exists(scoped_file)
    assert to_sorted_rows(unscoped_df) == [("a", 1, 1)]


def test_loop_state_retains_only_latest_iteration(spark, frame):
    state = scratch.LoopState(frame(("a", 1, 1)))
    (old_file,) = state.rows.inputFiles()
    state.replace(state.rows.withColumn("value", state.rows.value + 1))
    assert to_sorted_rows(state.rows) == [("a", 1, 2)] and not Files(
        spark, old_file
    ).exists(old_file)


def test_configure_preserves_user_tuning_and_enforces_utc(spark):
    session = spark.newSession()
    skew_factor_key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    session.conf.set(skew_factor_key, "7")
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    configure(session)
    assert session.conf.get(skew_factor_key) == "7"
    assert session.conf.get("spark.sql.session.timeZone") == "UTC"


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
