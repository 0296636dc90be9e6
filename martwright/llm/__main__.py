"""Run a corpus job with `python -m martwright.llm JOB SOURCE OUTPUT`, or by passing this file to spark-submit."""

from __future__ import annotations

import sys
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from martwright.llm import queries, warc
from martwright.session import build_session, job_scratch

REPORTS = (
    queries.exact_duplicate_groups,
    queries.near_duplicate_groups,
    queries.repeated_passage_removal,
    queries.document_languages,
    queries.document_quality,
    queries.document_secrets,
    queries.benchmark_contamination,
    queries.source_mix,
    queries.document_shards,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Write a report as Parquet or normalise WARC archives. Return exit code 1 if any archive is corrupt."""
    parser = ArgumentParser(prog="martwright.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in (*REPORTS, warc.normalise_archives):
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0].replace("%", "%%")
        )
        subparser.add_argument(
            "source",
            help="the folder of tables" if job in REPORTS else "the folder of archives",
        )
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session()
    with job_scratch(spark):
        if args.job in REPORTS:
            args.job(spark, args.source).write.parquet(args.output)
            return 0
        corrupt_archives = warc.normalise_archives(
            spark, args.source, args.output
        ).dropna(subset="error")
        corrupt_archives.select("source", "error").show(truncate=False)
        return int(not corrupt_archives.isEmpty())


if __name__ == "__main__":
    sys.exit(main())
