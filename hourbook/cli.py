"""Command-line interface for running jobs. Keyword-only job parameters become CLI options."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence
from dataclasses import fields
from datetime import date, datetime, timedelta, timezone
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.functions.times import as_utc, parse_date
from hourbook.jobs import Job, discover_jobs
from hourbook.operators.lookups import EventRequest
from hourbook.operators.sync_windows import RADIUS_DAYS
from hourbook.session import build_session
from hourbook.sources.tables import MissingTableError
from hourbook.streaming.runner import DEFAULT_INTERVAL_MINUTES, TriggerConfig

# Escape quotes by doubling them and preserve whitespace, as spreadsheets expect.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _parse_date_arg(text: str) -> date:
    try:
        return parse_date(text)
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from error


_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    date: {"type": _parse_date_arg, "metavar": "YYYY-MM-DD"},
    date | str: {"type": _parse_date_arg, "metavar": "YYYY-MM-DD"},
    Sequence[date]: {"type": _parse_date_arg, "metavar": "YYYY-MM-DD", "nargs": "+"},
    datetime: {"type": datetime.fromisoformat, "metavar": "UTC_TIME"},
    datetime | None: {"type": datetime.fromisoformat, "metavar": "UTC_TIME"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then write its result to ``--output`` or show its first rows."""
    parser = build_parser(as_utc(datetime.now(timezone.utc)))
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hourbook").setLevel(args.log_level)
    try:
        result_df = args.job(
            build_session(args.master), args.data_dir, **get_job_kwargs(args)
        )
    except (ValueError, MissingTableError) as error:
        parser.error(str(error))
    if args.output:
        _write_result(result_df, args.output, args.format)
    else:
        result_df.show(args.rows, truncate=60)


def build_parser(now: datetime) -> ArgumentParser:
    """Build a parser with one subcommand per job, deriving date defaults from ``now``."""
    today = now.date()
    radius = timedelta(days=RADIUS_DAYS)
    date_defaults = {
        "now": now,
        "learn_before": now,
        "today": today,
        "since": as_utc(today),
        "year": today.year,
        "centre_dates": [today],
        "first_day": today - radius,
        "last_day": today + radius,
    }
    parser = ArgumentParser(
        prog="hourbook", description="Calendar sync and timesheets on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(discover_jobs().items()):
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="a folder of tables, or a store")
        for parameter in _get_keyword_only_params(job):
            _add_options(subparser, parameter, date_defaults)
        _add_common_options(subparser)
    return parser


def get_job_kwargs(args: Namespace) -> dict[str, Any]:
    """Convert parsed CLI options to the job's keyword arguments."""

    def resolve_value(name: str) -> Any:
        match name:
            case "pace":
                return TriggerConfig(
                    None if args.once else args.interval_minutes, args.files_per_batch
                )
            case "requests":
                return {
                    "search": EventRequest(
                        args.category, args.start, args.end, args.mailbox
                    )
                }
            case "options":
                return dict(option.split("=", 1) for option in args.option)
        return getattr(args, name)

    return {
        parameter.name: resolve_value(parameter.name)
        for parameter in _get_keyword_only_params(args.job)
    }


def _write_result(df: DataFrame, output_dir: str, file_format: str) -> None:
    if file_format != "csv":
        df.write.save(output_dir, file_format)
        return
    json_columns = {
        name: F.to_json(name) for name, dtype in df.dtypes if dtype.startswith("array")
    }
    df.withColumns(json_columns).write.csv(output_dir, **_CSV_OPTIONS)


def _get_keyword_only_params(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_options(
    parser: ArgumentParser, parameter: inspect.Parameter, date_defaults: dict[str, Any]
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    match parameter.name:
        case "store_dir":
            parser.add_argument(
                flag, required=True, help="the store to change; it may be new"
            )
        case "pace":
            parser.add_argument(
                "--once", action="store_true", help="stop when caught up"
            )
            parser.add_argument(
                "--interval-minutes", type=float, default=DEFAULT_INTERVAL_MINUTES
            )
            parser.add_argument("--files-per-batch", type=int)
        case "requests":
            for field in fields(EventRequest):
                parser.add_argument(
                    f"--{field.name}", **_ARGPARSE_KWARGS_BY_TYPE[field.type]
                )
        case "options":
            parser.add_argument(
                "--option", action="append", default=[], metavar="KEY=VALUE"
            )
        case name if name not in date_defaults and isinstance(parameter.default, date):
            parser.add_argument(
                flag, required=True, **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation]
            )
        case name:
            default = date_defaults.get(name, parameter.default)
            parser.add_argument(
                flag,
                default=default,
                help="default: %(default)s",
                **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
            )


def _add_common_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("for every job")
    group.add_argument("--output", help="a new folder for the result")
    group.add_argument(
        "--format", default="parquet", choices=("parquet", "csv", "json")
    )
    group.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )
    group.add_argument("--master", help="Spark master; by default that of spark-submit")
    group.add_argument(
        "--log-level", default="INFO", choices=("DEBUG", "INFO", "WARNING")
    )
