"""Downstream jobs that produce reports, exports, forecasts and samples from the published marts or the feeds."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from martwright.cli.options import (
    FEEDS_OPTION,
    OUTPUT_OPTION,
    WAREHOUSE_OPTION,
    Job,
    key_value_option,
    folder,
    option,
)
from martwright.forecast.late_delivery import TRAINING_CUTOFF, late_delivery_model
from martwright.models.star import Star, open_star
from martwright.plans.export import DEFAULT_AUDIENCE, export_marts
from martwright.plans.sample import DEFAULT_SAMPLE_SIZE, SEED, write_sample
from martwright.reports.access import RegionalStar, restrict_to_user, grants
from martwright.reports.catalog import (
    DASHBOARDS,
    REPORTS,
    register_views,
    resolve_reports,
)
from martwright.reports.sellers import seller_detail
from martwright.reports.semantic import MEASURES, evaluate
from martwright.reports.slicers import SlicedStar
from martwright.session import map_concurrently
from martwright.sources.feeds import Feeds

log = logging.getLogger(__name__)


def _open_authorized_star(spark: SparkSession, args: Namespace) -> Star:
    star = open_star(spark, args.warehouse)
    if args.user is not None:
        return restrict_to_user(
            args.user, star, grants(spark, args.grants or args.warehouse)
        )
    return star if args.role is None else RegionalStar(star, [args.role])


def run_report(spark: SparkSession, args: Namespace) -> None:
    """Write the selected reports, or all reports of a dashboard, as Parquet in a directory named after each report."""
    star, reports = _open_authorized_star(spark, args), resolve_reports(*args.reports)
    if args.year is not None or args.customer_state is not None:
        star = SlicedStar(star, args.year, args.customer_state)
    if seller_detail.__name__ in reports:
        reports[seller_detail.__name__] = partial(seller_detail, seller_id=args.seller)
    map_concurrently(
        spark,
        reports,
        lambda name: reports[name](spark, star).write.parquet(f"{args.output}/{name}"),
    )


def run_measure(spark: SparkSession, args: Namespace) -> None:
    """Evaluate measures on the published marts and write the result as Parquet."""
    filters = {field: values.split(",") for field, values in args.where}
    evaluate(
        _open_authorized_star(spark, args), args.measures, args.by, filters
    ).write.parquet(args.output)


def run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL query on the published marts and write the result as Parquet."""
    register_views(_open_authorized_star(spark, args))
    spark.sql(args.query).write.parquet(args.output)


def run_export(spark: SparkSession, args: Namespace) -> None:
    """Export the published marts as CSV."""
    principal = args.role if args.user is None else args.user
    audience = DEFAULT_AUDIENCE if principal is None else principal.lower()
    export_marts(
        spark, _open_authorized_star(spark, args), args.output, audience=audience
    )


def run_forecast(spark: SparkSession, args: Namespace) -> None:
    """Train and save the late delivery model, then evaluate it on a holdout set of later orders."""
    late_delivery_model(spark, args.warehouse, args.trained_until, args.output)


def run_sample(spark: SparkSession, args: Namespace) -> None:
    """Write a small sample of the feeds that preserves referential integrity."""
    for name, row_count in write_sample(
        Feeds(spark, args.feeds), Feeds(spark, args.output), args.others, args.seed
    ).items():
        log.info("sampled %d rows of %s", row_count, name)


def _role_or_user(parser: ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--role", metavar="STATE", help="show only the sellers of this state"
    )
    group.add_argument(
        "--user", metavar="EMAIL", help="show only the sellers that this user may see"
    )


ACCESS_OPTIONS = (
    _role_or_user,
    folder(
        "--grants",
        "where the access list lies; by default, the warehouse",
        required=False,
    ),
)
REPORT_NAMES = (*DASHBOARDS, *REPORTS)
REPORT = (
    option(
        "reports",
        nargs="+",
        choices=REPORT_NAMES,
        metavar="REPORT",
        help=", ".join(REPORT_NAMES),
    ),
    option("--year", type=int, help="show only this year"),
    option(
        "--customer-state",
        metavar="STATE",
        help="show only the orders of customers in this state",
    ),
    option(
        "--seller",
        metavar="ID",
        help="the seller of seller_detail; by default, the one with most late orders",
    ),
)
MEASURE = (
    option(
        "measures",
        nargs="+",
        choices=MEASURES,
        metavar="MEASURE",
        help=", ".join(MEASURES),
    ),
    option(
        "--by",
        action="append",
        default=[],
        metavar="MART.COLUMN",
        help="a field to group by",
    ),
    key_value_option(
        "--where", "MART.COLUMN=VALUE,...", "a field, and the values of it to keep"
    ),
)
TRAINING_CUTOFF_OPTION = option(
    "--trained-until",
    type=datetime.fromisoformat,
    default=TRAINING_CUTOFF,
    metavar="TIME",
)
SAMPLE_OPTIONS = (
    option(
        "--others",
        type=int,
        default=DEFAULT_SAMPLE_SIZE,
        help="people to keep besides those who moved",
    ),
    option("--seed", type=int, default=SEED),
)

JOBS = (
    Job(
        "report",
        run_report,
        [WAREHOUSE_OPTION, OUTPUT_OPTION, *REPORT, *ACCESS_OPTIONS],
    ),
    Job(
        "measure",
        run_measure,
        [WAREHOUSE_OPTION, OUTPUT_OPTION, *MEASURE, *ACCESS_OPTIONS],
    ),
    Job(
        "sql",
        run_sql,
        [WAREHOUSE_OPTION, OUTPUT_OPTION, option("query"), *ACCESS_OPTIONS],
    ),
    Job("export", run_export, [WAREHOUSE_OPTION, OUTPUT_OPTION, *ACCESS_OPTIONS]),
    Job(
        "forecast",
        run_forecast,
        [WAREHOUSE_OPTION, OUTPUT_OPTION, TRAINING_CUTOFF_OPTION],
    ),
    Job("sample", run_sample, [FEEDS_OPTION, OUTPUT_OPTION, *SAMPLE_OPTIONS]),
)
