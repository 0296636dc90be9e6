"""The job definition and shared CLI options."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import SparkSession

from martwright.sources.database import Database
from martwright.sources.feeds import LOOKBACK, SAFETY_LAG, Feeds, Source

# JDBC options can also be set in the Spark config under this prefix, which keeps passwords off the command line.
JDBC_CONF_PREFIX = "spark.martwright.jdbc."

Option = Callable[[ArgumentParser], object]


class Job(NamedTuple):
    """A CLI subcommand. `run` returns True if a check failed, and its docstring is used as the help text."""

    name: str
    run: Callable[[SparkSession, Namespace], bool | None]
    options: Sequence[Option]


def option(name: str, **kwargs: object) -> Option:
    return lambda parser: parser.add_argument(name, **kwargs)


def folder(name: str, help_text: str, required: bool = True) -> Option:
    return option(name, required=required, metavar="FOLDER", help=help_text)


def span(
    name: str, unit: str, help_text: str, default: timedelta | None = None
) -> Option:
    """Define a duration option, given as a number of days, minutes or seconds."""

    def parse_duration(value: str) -> timedelta:
        return timedelta(**{unit: float(value)})

    return option(
        name, type=parse_duration, default=default, metavar=unit.upper(), help=help_text
    )


def key_value_option(name: str, metavar: str, help_text: str) -> Option:
    """Define a repeatable option that takes a KEY=VALUE pair."""

    def parse_key_value(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    return option(
        name,
        type=parse_key_value,
        action="append",
        default=[],
        metavar=metavar,
        help=help_text,
    )


WAREHOUSE_OPTION = folder("--warehouse", "the warehouse")
FEEDS_OPTION = folder("--feeds", "the change feeds")
OUTPUT_OPTION = folder("--output", "where to write the result")
RUN_TIME_OPTION = option(
    "--at",
    type=datetime.fromisoformat,
    metavar="TIME",
    help="the moment of the run; by default, now",
)
SOURCE_OPTIONS = (
    option("--source", required=True, help="a folder of change feeds, or a JDBC URL"),
    key_value_option("--jdbc-option", "NAME=VALUE", "an option of Spark's JDBC reader"),
    option(
        "--connections",
        type=int,
        default=Database.connections,
        help="JDBC connections per table",
    ),
)
EXTRACT_WINDOW_OPTIONS = (
    span(
        "--lookback", "minutes", "how far behind the watermark to read again", LOOKBACK
    ),
    span("--safety-lag", "seconds", "how far short of the present to stop", SAFETY_LAG),
)


def build_source(spark: SparkSession, args: Namespace) -> Source:
    """Build a change feed or JDBC source from the parsed `SOURCE_OPTIONS`."""
    if not args.source.startswith("jdbc:"):
        return Feeds(spark, args.source)
    conf = spark.conf.getAll
    jdbc_defaults = {
        key.removeprefix(JDBC_CONF_PREFIX): conf[key]
        for key in conf
        if key.startswith(JDBC_CONF_PREFIX)
    }
    return Database(
        spark, args.source, jdbc_defaults | dict(args.jdbc_option), args.connections
    )
