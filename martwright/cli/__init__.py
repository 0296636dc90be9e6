"""CLI entry point for `python -m martwright` or spark-submit. Exits with code 1 if a test or check fails."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from martwright.cli import consumers, storefront, upkeep
from martwright.session import build_session, job_scratch

JOBS = (*upkeep.JOBS, *consumers.JOBS, *storefront.JOBS)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="martwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.name, help=job.run.__doc__, description=job.run.__doc__
        )
        subparser.set_defaults(run=job.run)
        for add_option in job.options:
            add_option(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and return its exit code. Intermediate tables are cleaned up when the job ends."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with job_scratch(spark):
        return 1 if args.run(spark, args) else 0
