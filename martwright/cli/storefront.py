"""Jobs that ingest a storefront's static export into the warehouse."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from martwright.cli.options import OUTPUT_OPTION, WAREHOUSE_OPTION, Job, folder, span
from martwright.storefront.backfill import TICK, backfill_in_ticks
from martwright.storefront.changes import storefront_feeds
from martwright.storefront.csv_folder import stage_csv_folder, staging_report
from martwright.storefront.export import Export
from martwright.storefront.records import csv_ingest


def run_stage(spark: SparkSession, args: Namespace) -> None:
    """Stage a storefront's CSV files as export tables and report record counts."""
    export = Export(spark, args.export)
    stage_csv_folder(args.csv, export)
    staging_report(export).show(truncate=False)


def run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Load an export's CSV records into typed tables and quarantine malformed records."""
    csv_ingest(spark, args.export, args.warehouse).show(truncate=False)


def run_feeds(spark: SparkSession, args: Namespace) -> None:
    """Reconstruct an export's history as change feeds for the other jobs to consume."""
    storefront_feeds(spark, args.export, args.output).show(truncate=False)


def run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a backfill of an export's orders, one interval at a time."""
    backfill_in_ticks(spark, args.export, args.step, args.warehouse)


EXPORT_OPTION = folder("--export", "the export's tables")

JOBS = (
    Job(
        "stage",
        run_stage,
        [folder("--csv", "the storefront's CSV files"), EXPORT_OPTION],
    ),
    Job("ingest", run_ingest, [EXPORT_OPTION, WAREHOUSE_OPTION]),
    Job("feeds", run_feeds, [EXPORT_OPTION, OUTPUT_OPTION]),
    Job(
        "backfill",
        run_backfill,
        [
            EXPORT_OPTION,
            WAREHOUSE_OPTION,
            span("--step", "days", "the length of a period", TICK),
        ],
    ),
)
