"""CLI argument parsing and logging. Failures exit with a non-zero status so schedulers can detect them."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meterlake.commands import COMMANDS
from meterlake.jobs.gold import MARTS
from meterlake.jobs.recode import CODECS
from meterlake.plans.catalog import named_queries
from meterlake.session import build_session
from meterlake.sources.job_log import (
    END_MESSAGE,
    LOG_FORMAT,
    ROWS_MESSAGE,
    START_MESSAGE,
)
from meterlake.sources.versioned import GRAINS

log = logging.getLogger("meterlake")

OPTIONS = {
    "trips": {"help": "Parquet file or folder of raw trips"},
    "archive": {"help": "Parquet file or folder of raw trips in an older layout"},
    "zones": {"help": "the zone lookup, a CSV file with a header"},
    "dictionary": {"help": "Parquet code dictionary (default: the standard codes)"},
    "landing": {"help": "folder in which Parquet files arrive"},
    "source": {"help": "file or folder to read"},
    "target": {"help": "folder to write"},
    "data_dir": {"help": "folder of raw tables, each named TABLE.parquet"},
    "root": {"help": "folder of the job's datasets and its run record"},
    "bronze_root": {"help": "folder of the Bronze layer"},
    "silver_root": {"help": "folder of the Silver layer"},
    "gold_root": {"help": "folder of the Gold layer"},
    "ingest_date": {"help": "YYYY-MM-DD (default: today)", "type": date.fromisoformat},
    "effective": {
        "help": "YYYY-MM-DD from which the edition holds",
        "type": date.fromisoformat,
    },
    "keep_history": {
        "help": "replace this ingestion date only",
        "action": "store_true",
    },
    "incremental": {
        "help": "process only the ingestion dates that Silver lacks",
        "action": "store_true",
    },
    "file_count": {
        "help": "spread the trips evenly over this many files, at the cost of a shuffle",
        "type": int,
    },
    "file_month": {
        "help": "for files without that column: YYYY-MM, or 'path' for the month in each file's path"
    },
    "fold": {
        "help": "also rewrite the corrected periods, so that readers need no ledger",
        "action": "store_true",
    },
    "airport_labels": {
        "help": "service zones that mark airports (default: %(default)s)",
        "nargs": "+",
    },
    "max_files": {
        "help": "most files per folder (default: as many as its size calls for)",
        "type": int,
    },
    "mart": {
        "help": "marts to build (default: the four core marts)",
        "nargs": "+",
        "choices": list(MARTS),
    },
    "rows": {"help": "number of rows", "type": int},
    "columns": {
        "help": "numeric columns to profile (default: the trip measures)",
        "nargs": "+",
    },
    "codec": {"help": "codec of the copy (default: snappy)", "choices": CODECS},
    "grain": {
        "help": "stretch of pickups that is stored and rewritten together (default: month)",
        "choices": GRAINS,
    },
    "database": {"help": "catalog database of the tables"},
    "every": {
        "help": "keep watching at this interval, such as '1 minute' (default: take what is there and stop)"
    },
    "name": {
        "help": "one of: %(choices)s",
        "metavar": "NAME",
        "choices": sorted(named_queries()),
    },
}


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the subcommand and its options. Command parameters without a default become required options."""
    parser = argparse.ArgumentParser(
        prog="meterlake", description="Build, maintain and query a lake of taxi trips."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        _, *parameters = inspect.signature(function).parameters.values()
        for param in parameters:
            flag = "--" + param.name.replace("_", "-")
            default = param.default
            subparser.add_argument(
                flag,
                default=default,
                required=default is param.empty,
                **OPTIONS[param.name],
            )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_parse_setting,
            help="a Spark setting, as KEY=VALUE",
        )
        subparser.add_argument("--log-file", help="local file to append the log to")
        subparser.add_argument(
            "--show",
            type=int,
            default=50,
            help="rows of a resulting table to print (default: 50)",
        )
    return parser.parse_args(argv)


def run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command to completion, logging and re-raising any exception."""
    options = {name: value for name, value in vars(args).items() if name in OPTIONS}
    with _configure_logging(args.log_file):
        log.info(START_MESSAGE)
        try:
            result = COMMANDS[args.command](spark, **options)
            if isinstance(result, DataFrame):
                result.show(args.show, truncate=False)
            elif isinstance(result, StreamingQuery):
                result.awaitTermination()
            else:
                log.info("%s%d", ROWS_MESSAGE, result)
        except Exception as error:
            log.error("Command %s failed: %s", args.command, error)
            raise
        log.info(END_MESSAGE)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own SparkSession."""
    args = parse_args(argv)
    with build_session(f"meterlake {args.command}", dict(args.conf)) as spark:
        run_command(spark, args)


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


@contextmanager
def _configure_logging(log_file: str | None) -> Iterator[None]:
    handlers: list[logging.Handler] = [logging.StreamHandler()]
    if log_file:
        Path(log_file).parent.mkdir(parents=True, exist_ok=True)
        handlers.append(logging.FileHandler(log_file, encoding="utf-8"))
    log.setLevel(logging.INFO)
    for handler in handlers:
        handler.setFormatter(logging.Formatter(LOG_FORMAT))
        log.addHandler(handler)
    try:
        yield
    finally:
        for handler in handlers:
            log.removeHandler(handler)
            handler.close()
