"""Tests for CLI commands not covered by the warehouse tests."""

from grandstand.cli import main
from grandstand.models.fact import FACT_TABLE
from grandstand.plans.warehouse import Warehouse
from grandstand.registry import QUERIES
from grandstand.sources.csv_files import read_csv_tables
from grandstand.sources.schemas import EVENT_FEED, EVENTS, LANDING_RECORDS, USERS
from grandstand.sources.snapshot import Snapshot
from grandstand.streaming.visits import Visits
from tests.sites import TINY_TABLES, make_landing_records
from tests.support import assert_same_rows, make_event, make_message, write_tables


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


def test_query_writes_its_result(spark, tiny_site, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(["query", "daily_interactions", tiny_site, "--output", output_path]) == 0
    )
    daily_rows = spark.read.parquet(output_path).orderBy("date_id").collect()
    assert [row.interactions for row in daily_rows] == [1, 1, 0, 2]


def test_partial_build_succeeds_but_check_fails_on_missing_models(
    spark, tiny_site, tmp_path, capsys
):
    common_args = [str(tmp_path), "--raw", tiny_site]
    assert main(["build", *common_args, "--model", "geo_dim"]) == 0
    assert main(["merge-fact", *common_args]) == 0
    assert Warehouse(spark, str(tmp_path)).table("marts", FACT_TABLE).count() == 4
    assert main(["check", *common_args]) == 1
    assert "MissingInput" in capsys.readouterr().err


def test_loaded_delivery_can_be_exported(spark, tmp_path, capsys):
    input_dir = write_tables(
        tmp_path / "site", {LANDING_RECORDS: make_landing_records(TINY_TABLES)}
    )
    assert main(["load", input_dir, str(tmp_path / "warehouse")]) == 0
    assert main(["export", str(tmp_path / "warehouse"), str(tmp_path / "csv")]) == 0
    export_dir = capsys.readouterr().out.splitlines()[-1]
    assert_same_rows(read_csv_tables(spark, export_dir)[USERS], TINY_TABLES[USERS])


def test_maintain_records_the_applied_batches(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "site",
        TINY_TABLES | {EVENT_FEED: [make_message(1, 4, make_event(9))]},
    )
    assert (
        main(["maintain", "late-event-fact", input_dir, str(tmp_path / "state")]) == 0
    )
    assert Snapshot(spark, str(tmp_path / "state")).marks == {
        "applied_batches": [[4, 4]]
    }


def test_stream_processes_available_input(spark, tiny_site, tmp_path):
    source_path = f"{tiny_site}/raw_{EVENTS.name}.parquet"
    assert main(["stream", "visits", tiny_site, source_path, str(tmp_path)]) == 0
    assert Visits(spark, str(tmp_path)).result().count() == 2
