"""Load, build, check, maintain and query the engagement warehouse."""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from grandstand.analytics.semantic import MetricRequest, run_metric_request
from grandstand.errors import DataError
from grandstand.files import Files
from grandstand.models.feed import get_accepted_events
from grandstand.models.marts import MARTS, STAGING_VIEWS
from grandstand.models.star import Star
from grandstand.plans import deliveries, incremental
from grandstand.plans.run import build_models, summarize_models, run_warehouse
from grandstand.plans.warehouse import Warehouse
from grandstand.quality.gate import require_checks_passed
from grandstand.registry import QUERIES, REPORTS
from grandstand.scratch import materialize
from grandstand.session import build_session
from grandstand.sources import schemas
from grandstand.sources.compaction import TARGET_FILE_BYTES
from grandstand.sources.csv_files import export_csv_tables
from grandstand.sources.event_store import compact_events
from grandstand.sources.parquet import read_raw_tables, read_table
from grandstand.sources.snapshot import Snapshot
from grandstand.streaming import completions, feed, profiles, runner, totals, visits

# Jobs that start from the raw events and then apply the accepted events of each feed batch.
FEED_JOBS = {
    "high-water-fact": incremental.HighWaterFact,
    "late-event-fact": incremental.LateEventFact,
    "daily-content-mart": incremental.DailyContentMart,
}

# For each streaming job, the table that it consumes and how it is set up.
STREAM_JOBS = {
    "ingest": (
        schemas.EVENT_FEED,
        lambda spark, root, star: feed.EventIngest(root, star.events),
    ),
    "fact": (schemas.EVENT_FEED, lambda spark, root, star: feed.FeedFact(spark, root)),
    "lateness": (
        schemas.EVENT_FEED,
        lambda spark, root, star: feed.LatenessMonitor(spark, root),
    ),
    "user-history": (
        schemas.USER_CHANGES,
        lambda spark, root, star: profiles.UserHistory(root, star.users),
    ),
    "platform-hourly": (
        schemas.EVENTS,
        lambda spark, root, star: totals.PlatformHourly(root, star.sessions),
    ),
    "trending": (
        schemas.EVENTS,
        lambda spark, root, star: totals.TrendingContent(spark, root),
    ),
    "visits": (schemas.EVENTS, lambda spark, root, star: visits.Visits(spark, root)),
    "open-to-complete": (
        schemas.EVENTS,
        lambda spark, root, star: completions.OpenToComplete(spark, root),
    ),
}

ARGUMENT_HELP = {
    "csv_folder": "folder with the six files <table>.csv",
    "tables": "folder with the input tables as Parquet",
    "warehouse": "folder of the warehouse",
    "state": "folder in which the job keeps its tables and progress",
    "inbox": "folder in which new Parquet files arrive",
    "destination": "folder that receives the export",
    "request": "JSON file with measures and, if wanted, dimensions, filters, grain and days",
}


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load six CSV files, rebuild all models and check them."""
    _show(
        run_warehouse(
            spark, args.csv_folder, args.warehouse, catalog_prefix=args.catalog_prefix
        )
    )


def build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild all models or the chosen ones."""
    warehouse = _open_warehouse(spark, args)
    build_models(warehouse, args.model)
    _show(summarize_models(warehouse))


def merge_fact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the raw events beyond the high-water mark into the fact."""
    warehouse = _open_warehouse(spark, args)
    warehouse.merge_fact()
    warehouse.publish()


def check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run all declared checks, and fail if any does."""
    outcomes = _open_warehouse(spark, args).check()
    _show(outcomes.orderBy("passed", "table_name", "column_name"))
    require_checks_passed(outcomes)


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load each sound landed delivery into the raw tables."""
    _show(
        deliveries.load_deliveries(
            _open_warehouse(spark, args), _read_landing_records(spark, args)
        )
    )


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build each landed delivery aside, and publish it if it passes all checks."""
    _show(
        deliveries.publish_deliveries(
            _open_warehouse(spark, args), _read_landing_records(spark, args)
        )
    )


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the raw tables as CSV and print the folder."""
    warehouse = _open_warehouse(spark, args)
    tables = {table: warehouse.raw(table) for table in schemas.RAW_TABLES}
    print(export_csv_tables(spark, tables, args.destination))


def maintain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the outstanding batches of the feed or of the content updates to a stored table."""
    star = Star.from_folder(spark, args.tables)
    if args.job in FEED_JOBS:
        job = FEED_JOBS[args.job](args.state, star.events)
        messages = read_table(spark, args.tables, schemas.EVENT_FEED)
        job.catch_up(materialize(get_accepted_events(messages, star.events)))
    else:
        job = incremental.ContentDimension(args.state, star.content)
        job.catch_up(star.staged(schemas.CONTENT_UPDATES))


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job until it has caught up, or for good with --every."""
    table, make_job = STREAM_JOBS[args.job]
    job = make_job(spark, args.state, Star.from_folder(spark, args.tables))
    runner.start(
        job, runner.read_stream(spark, args.inbox, table), args.every
    ).awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query, and show its first rows or write all of them."""
    _write_or_show(QUERIES[args.name](spark, args.tables), args.output)


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made report on the stored marts."""
    _write_or_show(
        REPORTS[args.name](spark, _open_warehouse(spark, args).star()), args.output
    )


def metrics(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer a dashboard request from the stored marts."""
    request = MetricRequest.from_json(
        Files(spark, args.request).read_text(args.request)
    )
    _write_or_show(
        run_metric_request(_open_warehouse(spark, args).star(), request), args.output
    )


def drift(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the interactions in which the stored fact differs from a full refresh."""
    _write_or_show(_open_warehouse(spark, args).drift(), args.output)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the days of the stored events that would fit fewer files."""
    days = compact_events(spark, args.warehouse, args.file_mb << 20)
    _open_warehouse(spark, args).publish()
    _show(days.orderBy("event_date"))


def unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the folders that earlier processes left and that no reader needs."""
    for folder in Snapshot(spark, args.warehouse).unused_folders():
        print(folder)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        _show(result)


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    raw = read_raw_tables(spark, args.raw) if getattr(args, "raw", None) else None
    return Warehouse(
        spark, args.warehouse, external_raw=raw, catalog_prefix=args.catalog_prefix
    )


def _read_landing_records(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_table(spark, args.tables, schemas.LANDING_RECORDS)


def _show(rows: DataFrame) -> None:
    rows.show(100, truncate=48)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="grandstand", description=__doc__)
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    parser.add_argument(
        "--catalog-prefix",
        default="",
        help="put before the databases raw, staging and marts",
    )
    parser.add_argument(
        "--no-catalog",
        dest="catalog_prefix",
        action="store_const",
        const=None,
        help="do not enter the warehouse in the Spark catalog",
    )
    commands = parser.add_subparsers(required=True, dest="command")

    def command(
        action: Callable, *positionals: str, **choices
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            action.__name__.replace("_", "-"), help=action.__doc__
        )
        sub.set_defaults(action=action)
        for name, options in choices.items():
            sub.add_argument(
                name, choices=options, metavar=name, help=", ".join(options)
            )
        for name in positionals:
            sub.add_argument(name, help=ARGUMENT_HELP[name])
        return sub

    command(run, "csv_folder", "warehouse")
    for action in (build, merge_fact, check):
        sub = command(action, "warehouse")
        sub.add_argument(
            "--raw", help="use the raw tables in this Parquet folder, unloaded"
        )
        if action is build:
            sub.add_argument(
                "--model", action="append", choices=[*STAGING_VIEWS, *MARTS]
            )
    command(load, "tables", "warehouse")
    command(publish, "tables", "warehouse")
    command(export, "warehouse", "destination")
    command(maintain, "tables", "state", job=[*FEED_JOBS, "content-dim"])
    streaming = command(stream, "tables", "inbox", "state", job=STREAM_JOBS)
    streaming.add_argument(
        "--every", help='time between micro-batches, such as "1 minute"'
    )
    for reading in (
        command(query, "tables", name=QUERIES),
        command(report, "warehouse", name=REPORTS),
        command(metrics, "request", "warehouse"),
        command(drift, "warehouse"),
    ):
        reading.add_argument("--output", help="new Parquet folder")
    command(compact, "warehouse").add_argument(
        "--file-mb",
        type=int,
        default=TARGET_FILE_BYTES >> 20,
        help="target size of a file",
    )
    command(unused, "warehouse")
    commands.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if the data was refused or failed a check."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in QUERIES.items():
            print(f"{name}: {function.__doc__.splitlines()[0]}")
        return 0
    try:
        args.action(build_session(args.master), args)
    except DataError as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0
