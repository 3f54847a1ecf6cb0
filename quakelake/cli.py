"""Command-line interface with one subcommand per job, for use from a scheduler or shell."""

import datetime as dt
import importlib
import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake import plans
from quakelake.functions.places import AREA_RULES, AreaRule
from quakelake.jobs.land import land_feed
from quakelake.jobs.load import (
    Folders,
    load_archive,
    load_daily,
    load_history,
    load_with_quarantine,
)
from quakelake.jobs.merge import CurrentEvents
from quakelake.jobs.publish import run_reports, write_catalog
from quakelake.jobs.repair import load_with_area_rule, roll_back_replays
from quakelake.jobs.schedule import catch_up, run_daily
from quakelake.operators.quality import check_table
from quakelake.sources.fetch import ArchiveSource, FeedSource, ReplaySource, WebSource
from quakelake.sources.files import empty_dataframe, write_and_reload
from quakelake.sources.inputs import FEED_REQUESTS, FEED_RESPONSES, QUAKE_BATCH
from quakelake.sources.json_lines import write_json_lines
from quakelake.sources.landing import DAILY_FEED, MONTHLY_FEED, Landing, Run
from quakelake.sources.silver import silver_events
from quakelake.sources.warehouse import ConnectorTable, WarehouseTable, open_table


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return its exit code. Job failures propagate as exceptions."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quakelake").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"quakelake {args.command}").getOrCreate()
    return args.run(spark, args) or 0


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in query functions, keyed by name."""
    queries = {}
    for topic in plans.TOPICS:
        module = importlib.import_module(f"{plans.__name__}.{topic}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


def _land(spark: SparkSession, args: Namespace) -> int:
    """Fetch one feed run into the landing zone. Exits with 1 if any request landed no data."""
    requests = _build_requests(spark, args, args.feed)
    source = _build_source(spark, args, ArchiveSource)
    return _exit_code(
        land_feed(requests, source, args.feed, args.run_date, args.lake.landing)
    )


def _load_history(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the table with a landed or archived run of the past-month feed."""
    load_history(spark, args.run_date, *_load_settings(spark, args))


def _load_daily(spark: SparkSession, args: Namespace) -> None:
    """Append a landed or archived run of the past-day feed to the table."""
    load_daily(spark, [args.run_date], *_load_settings(spark, args))


def _load_archive(spark: SparkSession, args: Namespace) -> int:
    """Append each run in a plain-file archive once. Exits with 1 if a file is rejected."""
    return _exit_code(load_archive(spark, *_load_settings(spark, args)).rejected)


def _set_area_rule(spark: SparkSession, args: Namespace) -> int:
    """Apply one area rule to all rows and validate the table. Exits with 1 if a check fails."""
    runs = (
        spark.read.parquet(args.runs)
        if args.runs
        else empty_dataframe(spark, QUAKE_BATCH.schema)
    )
    checks = load_with_area_rule(
        runs, _table(spark, args), args.load_time, _get_area_rule(args)
    )
    return _exit_code(checks.filter(~F.col("passed")))


def _roll_back(spark: SparkSession, args: Namespace) -> None:
    """Roll back loads that duplicate an earlier load, moving their rows out of the table."""
    roll_back_replays(_table(spark, args), args.aside).dropna(subset="replay_of").show()


def _run_daily(spark: SparkSession, args: Namespace) -> int:
    """Land and load the past-day feed idempotently. Exits with 1 if any request landed no data."""
    report = run_daily(
        _build_requests(spark, args, DAILY_FEED),
        _build_source(spark, args, ReplaySource),
        [args.run_date],
        args.lake,
        _table(spark, args),
        retries=args.retries,
        retry_delay_s=args.retry_delay,
        area_rule=_get_area_rule(args),
    )
    report.summary.show()
    return _exit_code(report.failed)


def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Backfill past-day runs from the silver layer for dates with no load in the table."""
    runs = silver_events(spark, args.lake.silver).read([(DAILY_FEED,)])
    catch_up(
        runs.filter(F.col("run_date") >= args.since),
        _table(spark, args),
        _get_area_rule(args),
    )


def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Flatten a landed run's features into events, quarantining invalid features individually."""
    runs = [Run(args.feed, args.run_date)]
    load_with_quarantine(spark, runs, args.lake.landing, args.events, args.broken)


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert a past-day run from the silver layer into a table of current events."""
    silver = silver_events(spark, args.lake.silver)
    run = Run(DAILY_FEED, args.run_date)
    CurrentEvents(spark, args.current).upsert_runs(silver.read([run]), args.load_time)


def _sync(spark: SparkSession, args: Namespace) -> None:
    """Apply a landed past-month run to a table of current events, including deletions."""
    dates = [args.previous_run_date, args.run_date]
    documents = Landing(spark, args.lake.landing).documents(
        [Run(MONTHLY_FEED, d) for d in dates]
    )
    CurrentEvents(spark, args.current).sync_snapshots(documents, dates, args.load_time)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Run the nine standard reports."""
    for name, report in run_reports(spark, _table(spark, args), args.as_of).items():
        _write_or_show(name, report, args.output and f"{args.output}/{name}")


def _check(spark: SparkSession, args: Namespace) -> int:
    """Validate the table's row count, types and required columns. Exits with 1 if a check fails."""
    checks = check_table(_table(spark, args).read(), row_count=args.rows)
    return _exit_code(checks.filter(~F.col("passed")))


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Write the current record for each event, partitioned by event month."""
    write_catalog(_table(spark, args).read(), _validate_output_folder(args))


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write the table as JSON Lines."""
    write_json_lines(_table(spark, args).read(), _validate_output_folder(args))


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on the input tables in a data folder."""
    _write_or_show(
        args.name, discover_queries()[args.name](spark, args.data), args.output
    )


def _build_requests(spark: SparkSession, args: Namespace, feed: str) -> DataFrame:
    if args.requests:
        return spark.read.schema(FEED_REQUESTS.schema).parquet(args.requests)
    rows = [(feed, args.run_date, url) for url in dict.fromkeys(args.url)]
    requests = spark.createDataFrame(rows, "feed string, run_date date, url string")
    return requests.select(F.xxhash64(*requests.columns).alias("request_id"), "*")


def _build_source(
    spark: SparkSession, args: Namespace, recorded_source_cls: type[FeedSource]
) -> FeedSource:
    if args.responses:
        return recorded_source_cls(
            spark.read.schema(FEED_RESPONSES.schema).parquet(args.responses)
        )
    return WebSource()


def _table(spark: SparkSession, args: Namespace) -> WarehouseTable:
    if args.table_format:
        options = dict(option.split("=", 1) for option in args.table_option)
        return ConnectorTable(
            spark, None, args.table_format, options, args.table_ledger
        )
    return open_table(spark, args.table)


def _get_area_rule(args: Namespace) -> AreaRule:
    return AREA_RULES[args.area_rule]


def _load_settings(spark: SparkSession, args: Namespace) -> tuple:
    folders = replace(args.lake, archive=args.archive)
    return folders, _table(spark, args), args.load_time, _get_area_rule(args)


def _validate_output_folder(args: Namespace) -> str:
    """Return the output folder. It must not contain the table: Spark clears it before reading."""
    if args.table and PurePosixPath(args.table).is_relative_to(args.folder):
        raise ValueError(
            f"Replacing {args.folder} would destroy the table {args.table}"
        )
    return args.folder


def _write_or_show(name: str, result: DataFrame, folder: str | None) -> None:
    if folder:
        write_and_reload(result, folder)
    else:
        print(name)
        result.show(truncate=False)


def _exit_code(failures: DataFrame) -> int:
    if failures.isEmpty():
        return 0
    failures.show(truncate=False)
    return 1


def _add_date_option(parser: ArgumentParser, flag: str, help_text: str) -> None:
    today = dt.datetime.now(dt.UTC).date()
    description = f"{help_text}; default: today in UTC"
    parser.add_argument(
        flag, type=dt.date.fromisoformat, default=today, help=description
    )


def _run_options(parser: ArgumentParser) -> None:
    lake_help = "folder of the landing and silver layers"
    parser.add_argument("--lake", type=Folders.under, required=True, help=lake_help)
    _add_date_option(parser, "--run-date", "names the run")


def _fetch_options(parser: ArgumentParser) -> None:
    url_group = parser.add_mutually_exclusive_group(required=True)
    url_group.add_argument("--url", nargs="+", help="addresses to fetch")
    url_group.add_argument(
        "--requests", help="Parquet table of request_id, feed, run_date and url"
    )
    parser.add_argument(
        "--responses", help="Parquet table of recorded answers, instead of the web"
    )


def _table_options(parser: ArgumentParser) -> None:
    table_group = parser.add_mutually_exclusive_group(required=True)
    table_group.add_argument("--table", help="a folder, or the name of a catalog table")
    table_group.add_argument(
        "--table-format", help="the Spark connector that holds the table"
    )
    parser.add_argument(
        "--table-option", action="append", default=[], metavar="KEY=VALUE"
    )
    parser.add_argument(
        "--table-ledger", help="folder that lists a connector's finished loads"
    )


def _area_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--area-rule", choices=AREA_RULES, default="of", help="default: of"
    )


def _archive_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--archive", help="read plain files in FEED/YYYYMMDD folders below this"
    )


def _stamp_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--load-time", type=dt.datetime.fromisoformat, help="default: now"
    )


def _current_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--current", required=True, help="folder of the table of current events"
    )


def _output_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="Parquet folder to replace; default: print the first rows"
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="quakelake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *option_groups: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add_command("land", _land, _run_options, _fetch_options).add_argument(
        "--feed", default=DAILY_FEED
    )
    load_options = (_table_options, _stamp_option, _area_option)
    add_command(
        "load-history", _load_history, _run_options, _archive_option, *load_options
    )
    add_command("load-daily", _load_daily, _run_options, _archive_option, *load_options)

    archive_parser = add_command("load-archive", _load_archive, *load_options)
    archive_parser.add_argument(
        "archive", help="folder of plain files in FEED/YYYYMMDD folders"
    )
    archive_parser.add_argument("--lake", type=Folders.under, required=True)

    area_rule_parser = add_command("set-area-rule", _set_area_rule, *load_options)
    area_rule_parser.add_argument(
        "--runs", help="Parquet table of flat events to append in the same step"
    )
    rollback_parser = add_command("roll-back-replays", _roll_back, _table_options)
    rollback_parser.add_argument(
        "--aside", required=True, help="folder for the removed rows"
    )

    daily_options = (_run_options, _fetch_options, _table_options, _area_option)
    daily_parser = add_command("run-daily", _run_daily, *daily_options)
    daily_parser.add_argument("--retries", type=int, default=1)
    daily_parser.add_argument(
        "--retry-delay", type=float, default=0.0, metavar="SECONDS"
    )

    catch_up_parser = add_command("catch-up", _catch_up, _table_options, _area_option)
    catch_up_parser.add_argument("--lake", type=Folders.under, required=True)
    catch_up_parser.add_argument(
        "--since", type=dt.date.fromisoformat, required=True, help="first run date"
    )

    quarantine_parser = add_command("quarantine", _quarantine, _run_options)
    quarantine_parser.add_argument("--feed", default=DAILY_FEED)
    quarantine_parser.add_argument(
        "--events", required=True, help="folder for the flat events"
    )
    quarantine_parser.add_argument(
        "--broken", required=True, help="folder for the broken features"
    )

    add_command("upsert", _upsert, _run_options, _current_option, _stamp_option)
    sync_parser = add_command(
        "sync", _sync, _run_options, _current_option, _stamp_option
    )
    sync_parser.add_argument(
        "--previous-run-date", type=dt.date.fromisoformat, required=True
    )

    report_parser = add_command("report", _report, _table_options, _output_option)
    _add_date_option(report_parser, "--as-of", "the last date of last week")

    check_parser = add_command("check", _check, _table_options)
    check_parser.add_argument("--rows", type=int, help="the expected row count")

    add_command("compact", _compact, _table_options).add_argument(
        "folder", help="folder to replace"
    )
    add_command("export", _export, _table_options).add_argument(
        "folder", help="folder to replace"
    )

    query_parser = add_command("query", _query, _output_option)
    query_parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="%(choices)s"
    )
    query_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    return parser
