"""Command-line interface for ``python -m giftwright``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields, replace
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from giftwright.jobs import BATCH_JOBS, BATCH_JOBS_BY_SUBJECT, STREAMING_JOBS, summary
from giftwright.plans.incremental import last_export_date
from giftwright.plans.models import Models
from giftwright.plans.refresh import refresh
from giftwright.session import build_session
from giftwright.settings import SegmentRule, Settings
from giftwright.sources.schemas import SourceError
from giftwright.sources.warehouse import Warehouse
from giftwright.streaming.runtime import read_landing_stream


class UsageError(ValueError):
    """Raised when an option is out of range or not supported by the selected job."""


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        _print_jobs()
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("giftwright").setLevel(logging.INFO)
    try:
        arguments.action(build_session(), arguments)
    except (SourceError, UsageError) as error:
        parser.exit(2, f"error: {error}\n")
    except AnalysisException as error:
        parser.exit(2, f"error: {error.getMessage()}\n")


def _print_jobs() -> None:
    for subject, jobs in BATCH_JOBS_BY_SUBJECT.items():
        print(subject)
        for job in jobs:
            print(f"  run {job.__name__}: {summary(job)}")
    print("Streams")
    for name, (_, start_stream) in STREAMING_JOBS.items():
        print(f"  stream {name}: {summary(start_stream)}")


def _refresh(spark: SparkSession, arguments: argparse.Namespace) -> None:
    settings = _resolve_settings(arguments, Settings())
    refresh(
        spark,
        arguments.source,
        arguments.destination,
        settings,
        resume=arguments.resume,
    )


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = BATCH_JOBS[arguments.job]
    job_params = inspect.signature(job).parameters
    for name in ("load_dates", "as_of_dates"):
        if getattr(arguments, name) and name not in job_params:
            raise UsageError(f"{arguments.job} takes no {name.replace('_', ' ')}")
    settings = _resolve_settings(
        arguments, Models.open(spark, arguments.source).settings
    )
    options = {
        "destination": arguments.destination,
        "settings": settings,
        "load_dates": arguments.load_dates,
        "as_of_dates": arguments.as_of_dates,
    }
    if "load_dates" in job_params and not arguments.load_dates:
        options["load_dates"] = [
            last_export_date(Models.open(spark, arguments.source, settings))
        ]
    job_kwargs = {
        name: value for name, value in options.items() if value and name in job_params
    }
    result = job(spark, arguments.source, **job_kwargs)
    if arguments.destination and "destination" not in job_params:
        result = Warehouse(spark, arguments.destination).replace(arguments.job, result)
    result.show(arguments.rows, truncate=False)


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    feed, start_stream = STREAMING_JOBS[arguments.job]
    settings = _resolve_settings(
        arguments, Models.open(spark, arguments.source).settings
    )
    start_stream(
        read_landing_stream(spark, arguments.landing, feed),
        Models.open(spark, arguments.source, settings),
        Warehouse(spark, arguments.destination),
        arguments.interval,
    ).awaitTermination()


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    Warehouse(spark, arguments.warehouse).create_views()
    spark.sql(arguments.statement).show(arguments.rows, truncate=False)


def _list_unused(spark: SparkSession, arguments: argparse.Namespace) -> None:
    for folder in Warehouse(spark, arguments.warehouse).unused_folders():
        print(folder)


def _resolve_settings(arguments: argparse.Namespace, defaults: Settings) -> Settings:
    """Return the default settings with command-line overrides applied."""

    def get_overrides(config_class: type) -> dict[str, object]:
        values = {
            field.name: getattr(arguments, field.name, None)
            for field in fields(config_class)
        }
        return {name: value for name, value in values.items() if value is not None}

    rule = replace(defaults.rule, **get_overrides(SegmentRule))
    try:
        return replace(defaults, **get_overrides(Settings), rule=rule)
    except ValueError as error:
        raise UsageError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    settings = argparse.ArgumentParser(add_help=False)
    option = settings.add_argument_group("settings").add_argument
    option("--as-of", type=date.fromisoformat, help="date from which ages are counted")
    option(
        "--snapshot-at",
        type=datetime.fromisoformat,
        help="placeholder time of pending stages",
    )
    option(
        "--maturity-days",
        type=int,
        help="days before a gift counts toward acceptance rates",
    )
    option(
        "--value-window-days", type=int, help="length of a sender's early-value window"
    )
    option(
        "--min-gifts", type=int, help="fewest gifts for a company to be mass outreach"
    )
    option("--bulk-median", type=int, help="median batch size that marks mass outreach")
    option(
        "--max-rate-percent",
        type=float,
        help="acceptance rate that marks mass outreach",
    )
    display = argparse.ArgumentParser(add_help=False)
    display.add_argument("--rows", type=int, default=20, help="rows to print")

    parser = argparse.ArgumentParser(
        prog="giftwright", description="Gift-lifecycle analytics."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")

    command = commands.add_parser(
        "refresh", parents=[settings], help="build the ten core tables"
    )
    command.add_argument("source", help="folder of raw exports")
    command.add_argument("destination", help="warehouse folder")
    command.add_argument(
        "--resume", action="store_true", help="keep what an earlier run finished"
    )
    command.set_defaults(action=_refresh)

    command = commands.add_parser(
        "run", parents=[settings, display], help="run one batch job"
    )
    command.add_argument("job", choices=BATCH_JOBS, metavar="job")
    command.add_argument(
        "source", help="folder of raw exports, or a refreshed warehouse"
    )
    command.add_argument("--destination", help="warehouse in which to store the result")
    dates = {"nargs": "+", "type": date.fromisoformat}
    command.add_argument(
        "--load-dates",
        **dates,
        help="days on which updates are loaded; by default the feed's last",
    )
    command.add_argument(
        "--as-of-dates", **dates, help="days to backfill; by default month ends"
    )
    command.set_defaults(action=_run)

    command = commands.add_parser(
        "stream", parents=[settings], help="run one streaming job"
    )
    command.add_argument("job", choices=STREAMING_JOBS)
    command.add_argument("landing", help="folder in which export files arrive")
    command.add_argument(
        "source", help="raw exports or warehouse with the static tables"
    )
    command.add_argument("destination", help="the job's own warehouse folder")
    command.add_argument(
        "--interval", help="such as '5 minutes'; by default catch up and stop"
    )
    command.set_defaults(action=_stream)

    command = commands.add_parser(
        "query", parents=[display], help="run Spark SQL on a warehouse"
    )
    command.add_argument("warehouse")
    command.add_argument("statement")
    command.set_defaults(action=_query)

    command = commands.add_parser(
        "unused", help="list the folders that no table uses any more"
    )
    command.add_argument("warehouse")
    command.set_defaults(action=_list_unused)
    return parser
