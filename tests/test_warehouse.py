"""Tests for the warehouse load, build, check and publish steps, including invalid input and crash recovery."""

from contextlib import nullcontext
from itertools import count, takewhile

import pytest

from grandstand import cli
from grandstand.analytics.categories import rank_categories_by_engagement
from grandstand.errors import ConstraintViolation, MalformedInput, MissingInput
from grandstand.models.fact import FACT_TABLE
from grandstand.operators.frames import collect_distinct_values
from grandstand.plans import deliveries, run
from grandstand.plans.warehouse import Warehouse
from grandstand.sources.csv_files import read_csv_tables
from grandstand.sources.schemas import (
    CATEGORIES,
    EVENTS,
    LANDING_RECORDS,
    RAW_TABLES,
    TAGS,
    USERS,
)
from grandstand.sources.snapshot import Snapshot
from tests.sites import (
    TINY_TABLES,
    make_landing_records,
    extend_tiny_tables,
    write_csv_files,
)
from tests.support import (
    assert_same_rows,
    parse_utc,
    make_event,
    get_plan_leaf_paths,
    raw,
    to_sorted_rows,
)


class SimulatedCrash(BaseException):
    """Raised to simulate the process being killed."""


def stop(*_, **__):
    raise SimulatedCrash


def create_raw_dataframes(spark, tables):
    return {table: raw(spark, table, rows) for table, rows in tables.items()}


@pytest.fixture(scope="module")
def first_run(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("run")
    root = str(folder / "warehouse")
    csv_folder = write_csv_files(folder / "csv", TINY_TABLES)
    return (
        root,
        run.run_warehouse(spark, csv_folder, root, catalog_prefix="tiny_").collect(),
    )


@pytest.fixture
def warehouse(spark, first_run):
    """Return the warehouse from a successful run. Tests may modify it but must not publish."""
    return Warehouse(spark, first_run[0])


def test_clean_run_loads_builds_and_passes_checks(warehouse, first_run):
    summary = first_run[1]
    assert len(summary) == 22
    assert sum(row.check_count for row in summary) == 64
    assert all(row.run_passed and row.row_count for row in summary)
    for table in RAW_TABLES:
        assert_same_rows(warehouse.table("raw", table.name), TINY_TABLES[table])


def test_catalog_exposes_all_layers_to_other_sessions(spark, warehouse):
    other_session = spark.newSession()
    assert_same_rows(other_session.table("tiny_raw.users"), TINY_TABLES[USERS])
    for layer, name, table_type in (
        ("staging", "stg_sessions", "VIEW"),
        ("marts", FACT_TABLE, "EXTERNAL"),
    ):
        stored_df = warehouse.table(layer, name)
        assert (
            other_session.catalog.getTable(f"tiny_{layer}.{name}").tableType
            == table_type
        )
        assert_same_rows(
            other_session.table(f"tiny_{layer}.{name}").select(*stored_df.columns),
            stored_df,
        )


def test_raw_events_are_partitioned_by_day(warehouse):
    partitions = warehouse.snapshot.partition_of_folders(f"raw/{EVENTS.name}").values()
    assert set(partitions) == {int(f"{row[4]:%Y%m%d}") for row in TINY_TABLES[EVENTS]}


def test_compression_defaults_to_zstd_unless_overridden(spark, warehouse, tmp_path):
    def get_codecs(df) -> set[str]:
        return {path.split(".")[-2] for path in df.inputFiles()}

    assert (
        get_codecs(warehouse.raw(EVENTS))
        == get_codecs(warehouse.table("marts", FACT_TABLE))
        == {"zstd"}
    )
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.compression.codec", "snappy")
    snappy_warehouse = Warehouse(session, str(tmp_path))
    snappy_warehouse.snapshot.replace(
        "raw/users", raw(session, USERS, TINY_TABLES[USERS])
    )
    assert get_codecs(snappy_warehouse.raw(USERS)) == {"snappy"}


def test_cli_commands_query_stored_marts(spark, warehouse, tmp_path):
    request_path = tmp_path / "request.json"
    request_path.write_text('{"measures": ["interactions"], "first_day": "2025-12-29"}')
    commands = {"metrics": str(request_path), "report": "daily_interactions"}
    for command, argument in commands.items():
        output_args = ["--output", f"{tmp_path}/{command}"]
        assert cli.main([command, argument, warehouse.root, *output_args]) == 0
    daily_df = spark.read.parquet(f"{tmp_path}/report").filter("date_id >= 20251229")
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/metrics")) == [(3,)]
    assert sum(row.interactions for row in daily_df.collect()) == 3


def test_reports_run_on_stored_fact_without_double_counting(warehouse):
    ranked_df = rank_categories_by_engagement(warehouse.star()).filter(
        "category_level = 'sport'"
    )
    assert to_sorted_rows(ranked_df.select("interactions", "total_seconds")) == [
        (3, 60)
    ]


def test_fact_is_aggregated_by_content_before_category_join(warehouse):
    branches = get_plan_leaf_paths(rank_categories_by_engagement(warehouse.star()))
    (fact_branch,) = (
        branch for branch in branches if "time_spent_seconds" in branch[0]
    )
    before_join = takewhile(lambda operator: "Join" not in operator, fact_branch)
    assert any(
        operator.startswith("HashAggregate(keys=[content_id")
        for operator in before_join
    )


def test_ensure_raw_tables_creates_empty_tables_and_preserves_existing_rows(
    spark, warehouse, tmp_path
):
    Warehouse(spark, str(tmp_path), catalog_prefix="new_").ensure_raw_tables()
    assert Warehouse(spark, str(tmp_path)).raw(EVENTS).schema == EVENTS.schema
    assert spark.table("new_staging.stg_users").isEmpty()
    warehouse.ensure_raw_tables()
    assert_same_rows(warehouse.raw(USERS), TINY_TABLES[USERS])


# These invalid records are synthetic test data.
INVALID_INPUT_CASES = {
    "missing file": (
        {table: TINY_TABLES[table] for table in RAW_TABLES[1:]},
        MissingInput,
    ),
    "repeated key": (extend_tiny_tables(EVENTS, make_event(1)), ConstraintViolation),
    "missing value": (
        extend_tiny_tables(USERS, "3,2025-01-01T00:00:00Z,,email,Polo"),
        ConstraintViolation,
    ),
    "bad instant": (
        extend_tiny_tables(USERS, "3,last week,CA,email,Polo"),
        MalformedInput,
    ),
    "oversized score": (
        extend_tiny_tables(TAGS, "10,5,primary,nlp,100,1"),
        MalformedInput,
    ),
    "extra field": (extend_tiny_tables(TAGS, "10,5,primary,nlp,1,1,1"), MalformedInput),
    "unclosed quote": (
        extend_tiny_tables(CATEGORIES, '7,a,team,4,"cut', "8,b,team,4,"),
        MalformedInput,
    ),
    "stray quotes": (
        extend_tiny_tables(CATEGORIES, '7,a,team,4,"cut', '8,b,team,4,"cut'),
        MalformedInput,
    ),
}


@pytest.mark.parametrize("fault", INVALID_INPUT_CASES)
def test_invalid_input_leaves_tables_unchanged(spark, warehouse, tmp_path, fault):
    tables, expected_error = INVALID_INPUT_CASES[fault]
    folder = write_csv_files(tmp_path / "csv", tables)
    with pytest.raises(expected_error):
        run.run_warehouse(spark, folder, warehouse.root, retry_delay_seconds=0)
    assert (
        Warehouse(spark, warehouse.root).snapshot.version == warehouse.snapshot.version
    )


def test_rejected_load_leaves_no_pending_changes(spark, warehouse, tmp_path):
    folder = write_csv_files(
        tmp_path / "csv", extend_tiny_tables(EVENTS, make_event(1))
    )
    with pytest.raises(
        ConstraintViolation, match="user_content_events.event_id unique"
    ):
        warehouse.load(read_csv_tables(spark, folder))
    assert_same_rows(warehouse.raw(EVENTS), TINY_TABLES[EVENTS])


def test_run_restarts_after_crash_and_keeps_marts_when_checks_fail(
    spark, tmp_path, monkeypatch, capsys
):
    folder = write_csv_files(
        tmp_path / "csv", extend_tiny_tables(EVENTS, make_event(6, item=404))
    )
    command = ["run", folder, str(tmp_path / "warehouse")]
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Warehouse, "build", stop)
        cli.main(command)

    assert cli.main(command) == 1
    assert f"{FACT_TABLE}.content_id relationships: 1" in capsys.readouterr().err
    warehouse = Warehouse(spark, command[2])
    assert (
        warehouse.raw(EVENTS).count(),
        warehouse.table("marts", FACT_TABLE).count(),
    ) == (6, 5)


@pytest.mark.parametrize("failures, commits", [(1, 1), (2, 0)])
def test_failed_step_is_retried_once(spark, tmp_path, failures, commits):
    attempts = []

    def run_flaky_step():
        attempts.append(True)
        if len(attempts) <= failures:
            raise ConnectionError

    with pytest.raises(ConnectionError) if not commits else nullcontext():
        run.publish_step(
            Warehouse(spark, str(tmp_path)), run_flaky_step, retry_delay_seconds=0
        )
    assert len(attempts) == 2
    assert Warehouse(spark, str(tmp_path)).snapshot.version == commits


def test_run_retries_table_creation_commits_and_views(spark, tmp_path, monkeypatch):
    failed_methods = []

    def fail_once(target_class, method_name: str, on_call: int) -> None:
        original_method = getattr(target_class, method_name)
        call_counter = count(1)

        def flaky_wrapper(*args):
            original_method(*args)
            if next(call_counter) == on_call:
                failed_methods.append(method_name)
                raise ConnectionError

        monkeypatch.setattr(target_class, method_name, flaky_wrapper)

    fail_once(Warehouse, "ensure_raw_tables", 1)
    fail_once(Snapshot, "commit", 2)
    fail_once(Warehouse, "create_session_views", 1)
    folder = write_csv_files(tmp_path / "csv", TINY_TABLES)
    root = str(tmp_path / "warehouse")
    run.run_warehouse(spark, folder, root, retry_delay_seconds=0)
    assert failed_methods == ["ensure_raw_tables", "commit", "create_session_views"]
    assert_same_rows(Warehouse(spark, root).raw(EVENTS), TINY_TABLES[EVENTS])


def test_fact_full_refresh_drops_stale_rows_and_preserves_other_marts(spark, warehouse):
    date_dim_folders = warehouse.snapshot.folders("marts/date_dim")
    warehouse.load(
        create_raw_dataframes(spark, TINY_TABLES | {EVENTS: TINY_TABLES[EVENTS][:1]})
    )
    warehouse.build([FACT_TABLE])
    assert to_sorted_rows(
        warehouse.table("marts", FACT_TABLE).select("time_spent_seconds")
    ) == [(30,)]
    assert warehouse.snapshot.folders("marts/date_dim") == date_dim_folders


def test_fact_incremental_merge_adds_newer_events_and_keeps_stale_rows(
    spark, warehouse
):
    warehouse.load(
        create_raw_dataframes(
            spark,
            TINY_TABLES | {EVENTS: [make_event(9, parse_utc("2026-01-01"), seconds=7)]},
        )
    )
    warehouse.merge_fact()
    merged_df = warehouse.table("marts", FACT_TABLE).filter("user_id = 1")
    assert to_sorted_rows(
        merged_df.select("content_id", "date_id", "time_spent_seconds")
    ) == [
        (10, 20260101, 7),
        (11, 20251229, 10),
    ]


def test_drift_audit_detects_data_lost_by_incremental_merge(spark, warehouse):
    assert warehouse.drift().isEmpty()
    late_event = make_event(8, parse_utc("2020-01-01"), item=12)
    new_event = make_event(9, parse_utc("2026-01-01"), seconds=7)
    warehouse.load(
        create_raw_dataframes(spark, extend_tiny_tables(EVENTS, late_event, new_event))
    )
    warehouse.merge_fact()
    drift = warehouse.drift().select(
        "drift_kind", "full_seconds", "incremental_seconds"
    )
    assert to_sorted_rows(drift) == [("different", 57, 7), ("missing", 10, None)]


def test_unknown_model_is_rejected(warehouse):
    with pytest.raises(ValueError, match="weather_dim"):
        warehouse.build(["weather_dim"])


def test_published_marts_stay_readable_after_failed_checks_and_crashes(
    spark, tmp_path, monkeypatch
):
    invalid_delivery, valid_delivery = (
        extend_tiny_tables(EVENTS, make_event(6, item=item)) for item in (404, 12)
    )
    landing_df = raw(
        spark,
        LANDING_RECORDS,
        make_landing_records(TINY_TABLES, invalid_delivery, valid_delivery),
    )
    root = str(tmp_path)
    original_parse = deliveries.parse_all_tables
    parsed_deliveries = []

    def track_and_parse(records):
        parsed_deliveries.append(collect_distinct_values(records, "delivery_no"))
        return original_parse(records)

    monkeypatch.setattr(deliveries, "parse_all_tables", track_and_parse)
    original_check = Warehouse.check
    published_row_counts = []

    def check_and_crash_on_third_call(warehouse):
        report = original_check(warehouse)
        published = Warehouse(spark, root).snapshot
        published_row_counts.append(
            f"marts/{FACT_TABLE}" in published
            and published.read(f"marts/{FACT_TABLE}").count()
        )
        return stop() if len(published_row_counts) == 3 else report

    monkeypatch.setattr(Warehouse, "check", check_and_crash_on_third_call)
    with pytest.raises(SimulatedCrash):
        deliveries.publish_deliveries(Warehouse(spark, root), landing_df)
    publish_log = deliveries.publish_deliveries(Warehouse(spark, root), landing_df)

    assert parsed_deliveries == [[1, 2, 3], [3]]
    assert published_row_counts == [False, 4, 4, 4]
    assert to_sorted_rows(publish_log) == [
        (1, True, 0, True, 1, 4),
        (2, True, 2, False, 1, 4),
        (3, True, 0, True, 3, 5),
    ]
