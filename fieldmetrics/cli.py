"""Command-line interface: one subcommand per job, plus ``report`` to run a single report."""

import argparse
import datetime as dt
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import fields
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fieldmetrics import view_options
from fieldmetrics.functions.dates import Period
from fieldmetrics.jobs import (
    dashboard_views,
    restatement,
    sales_exports,
    sensor_archive,
    temperature_charts,
)
from fieldmetrics.jobs.csv_load import run_csv_load
from fieldmetrics.jobs.dashboard_refresh import run_dashboard_refresh
from fieldmetrics.jobs.database_extract import run_database_extract
from fieldmetrics.jobs.incremental_load import backfill_sales_fact
from fieldmetrics.jobs.sales_corrections import run_sales_corrections
from fieldmetrics.jobs.sales_report import run_sales_report
from fieldmetrics.jobs.temperature_report import (
    run_folder_merge,
    run_temperature_report,
)
from fieldmetrics.plans.dashboard import queries as dashboard_queries
from fieldmetrics.plans.dashboard.panels import Thresholds
from fieldmetrics.plans.sales import queries as sales_queries
from fieldmetrics.plans.sensors import queries as sensor_queries
from fieldmetrics.plans.sensors.series import MAIN_SITES
from fieldmetrics.session import build_session
from fieldmetrics.sources.csv_files import write_csv
from fieldmetrics.sources.csv_folders import CsvFolders
from fieldmetrics.sources.database import Database, DatabaseTable
from fieldmetrics.sources.datasets import write_dataset
from fieldmetrics.sources.tables import Location, SalesTables, stream_table
from fieldmetrics.streaming.sales import LongDayAlertFeed, ScorecardFeed
from fieldmetrics.streaming.sensors import LoggerFileFeed, SensorHourlyFeed

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

_REPORT_MODULES = (
    sales_queries,
    dashboard_queries,
    sensor_queries,
    sales_exports,
    restatement,
    sensor_archive,
    dashboard_views,
    temperature_charts,
)
_WRITERS = {"parquet": write_dataset, "csv": write_csv}
_SALES_FEEDS = {"scorecard": ScorecardFeed, "long-days": LongDayAlertFeed}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    options = _build_parser().parse_args(argv)
    options.run(build_session(), options).show(truncate=60)


def reports() -> dict[str, Callable[..., DataFrame]]:
    """Return the report functions that run on a table directory, keyed by name."""
    return {
        name: function
        for module in _REPORT_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fieldmetrics")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, run: Command, *paths: str, with_dates: bool = False
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for path in paths:
            command.add_argument(f"--{path}", required=True, metavar="PATH")
        if with_dates:
            command.add_argument(
                "--start",
                type=dt.date.fromisoformat,
                default=sales_queries.HALF_YEAR.start,
            )
            command.add_argument(
                "--end", type=dt.date.fromisoformat, default=sales_queries.HALF_YEAR.end
            )
        return command

    sales = add_command("sales-report", _sales_report, "output", with_dates=True)
    corrections = add_command(
        "sales-corrections", _sales_corrections, "output", with_dates=True
    )
    corrections.add_argument(
        "--recheck-all",
        action="store_true",
        help="also find changes outside the orders",
    )
    for command in (sales, corrections):
        input_group = command.add_mutually_exclusive_group(required=True)
        input_group.add_argument(
            "--tables", metavar="PATH", help="a folder of Parquet tables"
        )
        input_group.add_argument(
            "--sources",
            metavar="PATH",
            help="a JSON file that says where each table is",
        )
    report = add_command("report", _report, "tables", with_dates=True)
    for command in (sales, corrections, report):
        command.add_argument(
            "--run-date",
            type=dt.date.fromisoformat,
            help="default: the day after --end",
        )
    view_options.add_arguments(report)
    report.add_argument("name", choices=sorted(reports()), metavar="name")
    report.formatter_class = argparse.RawDescriptionHelpFormatter
    report.epilog = "\n".join(
        f"{name:30}{function.__doc__}" for name, function in reports().items()
    )
    report.add_argument("--output", metavar="PATH")
    report.add_argument("--format", choices=_WRITERS, default="parquet")

    dashboard = add_command("dashboard", _dashboard, "export", "output")
    dashboard.add_argument(
        "--no-line-breaks",
        dest="line_breaks",
        action="store_false",
        help="no value holds a line break, which saves the passes that find such values",
    )
    for panel in fields(Thresholds):
        flag = f"--{panel.name.replace('_', '-')}-threshold"
        dashboard.add_argument(flag, dest=panel.name, type=int, default=panel.default)

    temperature = add_command(
        "temperature-report", _temperature_report, "input", "output"
    )
    temperature.add_argument(
        "--main-sites", nargs="+", default=MAIN_SITES, metavar="SITE"
    )
    folder_merge = add_command("merge-folders", _merge_folders, "input", "output")
    for command in (temperature, folder_merge):
        command.add_argument(
            "--time-pattern",
            help="for times that aren't ISO, such as 'dd/MM/yyyy HH:mm'",
        )

    add_command("load-csv", _load_csv, "input", "output")
    add_command(
        "database-extract", _database_extract, "sources", "output", with_dates=True
    )
    add_command("backfill", _backfill, "tables", "output", with_dates=True)

    sales_feed = add_command(
        "sales-feed", _sales_feed, "inbox", "tables", "output", with_dates=True
    )
    sales_feed.add_argument("feed", choices=_SALES_FEEDS)
    file_feed = add_command("logger-feed", _logger_feed, "inbox", "output")
    hourly_feed = add_command("hourly-feed", _hourly_feed, "inbox", "output")
    for command in (sales_feed, file_feed, hourly_feed):
        command.add_argument(
            "--every", metavar="INTERVAL", help="keep running, such as '1 minute'"
        )
    for command in (temperature, folder_merge, file_feed):
        command.add_argument(
            "--strip-mark", action="store_true", help="drop a file's byte-order mark"
        )
        command.add_argument(
            "--exclude",
            nargs="+",
            default=(),
            metavar="NAME",
            help="folders not to read",
        )
    return parser


def _sales_report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Publish the daily sales reports, their bundle and the message."""
    return run_sales_report(
        _read_sales_tables(spark, options),
        _period(options),
        _resolve_run_date(options),
        options.output,
    )


def _sales_corrections(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Sync the stored extract with an orders snapshot, log the changes and generate reports."""
    tables = _read_sales_tables(spark, options)
    period = _period(options)
    return run_sales_corrections(
        tables, period, _resolve_run_date(options), options.output, options.recheck_all
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one report on a directory of Parquet tables."""
    report = reports()[options.name]
    candidates = {
        "period": _period(options),
        "run_date": _resolve_run_date(options),
        "output_dir": options.output,
    }
    parameters = inspect.signature(report).parameters
    common_kwargs = {
        name: candidates[name] for name in parameters if name in candidates
    }
    view_kwargs = view_options.get_report_params(options)
    if unsupported := view_kwargs.keys() - parameters.keys():
        raise SystemExit(
            f"{options.name} has no use for {', '.join(sorted(unsupported))}"
        )
    result_df = report(spark, options.tables, **common_kwargs, **view_kwargs)
    if options.output and "output_dir" not in common_kwargs:
        return _WRITERS[options.format](result_df, f"{options.output}/{options.name}")
    return result_df


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Refresh the dashboard's datasets from its CSV export."""
    thresholds = Thresholds(
        *[getattr(options, panel.name) for panel in fields(Thresholds)]
    )
    return run_dashboard_refresh(
        spark, options.export, options.output, thresholds, options.line_breaks
    )


def _temperature_report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge the per-site logger files and publish the temperature report."""
    read_options = options.time_pattern, options.strip_mark, options.exclude
    return run_temperature_report(
        spark, options.input, options.output, options.main_sites, *read_options
    )


def _merge_folders(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge the per-site logger files into one typed table."""
    read_options = options.time_pattern, options.strip_mark, options.exclude
    return run_folder_merge(spark, options.input, options.output, *read_options)


def _load_csv(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load a CSV export into a typed table, inferring its schema."""
    return run_csv_load(spark, options.input, options.output).columns()


def _database_extract(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Extract sales and crew data from the two databases configured in a JSON file."""
    sources = _load_source_locations(options.sources)
    return run_database_extract(
        spark,
        sources["sale_orders"],
        sources["trip_plans"],
        _period(options),
        options.output,
    )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Backfill the stored sales extract month by month, resuming where an earlier run stopped."""
    return backfill_sales_fact(spark, options.tables, options.output, _period(options))


def _sales_feed(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Stream sale orders from an inbox directory to update the scorecard or long-day alerts."""
    load_tables = partial(SalesTables.read, spark, options.tables)
    sink = _SALES_FEEDS[options.feed](
        spark, load_tables, _period(options), options.output
    )
    return sink.run(stream_table(spark, "sale_orders", options.inbox), options.every)


def _logger_feed(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Ingest logger files as they arrive in the site directories."""
    source = CsvFolders(
        spark, options.inbox, strip_mark=options.strip_mark, excluded=options.exclude
    )
    return LoggerFileFeed(spark, options.output, source.read_arrivals).run(
        source.arrivals(), options.every
    )


def _hourly_feed(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Stream sensor readings from an inbox directory to update hourly temperatures."""
    sink = SensorHourlyFeed(spark, options.output)
    return sink.run(
        stream_table(spark, "sensor_readings", options.inbox), options.every
    )


def _read_sales_tables(spark: SparkSession, options: argparse.Namespace) -> SalesTables:
    if options.sources:
        return SalesTables.load(
            spark, _load_source_locations(options.sources), _period(options)
        )
    return SalesTables.read(spark, options.tables)


def _period(options: argparse.Namespace) -> Period:
    return Period(options.start, options.end)


def _resolve_run_date(options: argparse.Namespace) -> dt.date:
    return options.run_date or options.end + dt.timedelta(days=1)


def _load_source_locations(sources_file: str) -> dict[str, Location]:
    """Load table locations and connection details from a file, keeping passwords out of the process list."""

    def build_table(
        table: str, split_by: str | None = None, **connection_options
    ) -> DatabaseTable:
        return Database(**connection_options).table(table, split_by)

    sources = json.loads(Path(sources_file).read_text())
    return {
        name: spec if isinstance(spec, str) else build_table(**spec)
        for name, spec in sources.items()
    }
