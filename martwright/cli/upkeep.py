"""Jobs that load, validate and maintain the warehouse."""

from __future__ import annotations

import json
import logging
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martwright.cli.options import (
    RUN_TIME_OPTION,
    FEEDS_OPTION,
    OUTPUT_OPTION,
    SOURCE_OPTIONS,
    WAREHOUSE_OPTION,
    EXTRACT_WINDOW_OPTIONS,
    Job,
    folder,
    option,
    build_source,
    span,
)
from martwright.models.inputs import FeedInputs, RawInputs
from martwright.models.star import StoredStar
from martwright.plans import load
from martwright.plans.build import build_marts, publish, update_marts
from martwright.plans.history import read_job_history
from martwright.plans.load import Load, require_load
from martwright.plans.refresh import RefreshResult, refresh
from martwright.plans.snapshot import snapshot_raw_customers
from martwright.quality.checks import ERROR, WARN, failed_tests
from martwright.quality.freshness import raw_freshness
from martwright.quality.reconcile import CheckResult, read_latest_report, reconcile
from martwright.quality.suites import SUITES, run_suite
from martwright.replays.proof import STEP, refresh_in_steps, verify_marts
from martwright.sources.feeds import Feeds, utc_now
from martwright.sources.warehouse import Warehouse
from martwright.streaming.addresses import maintain_addresses
from martwright.streaming.feeds import read_feed
from martwright.streaming.orders import log_versions, upsert_orders
from martwright.streaming.revenue import maintain_revenue

log = logging.getLogger(__name__)

# Large enough to show every table, mart or check.
MAX_DISPLAY_ROWS = 100


def _report_load(result: Load) -> None:
    extracted = sum(result.extracted.values())
    applied = sum(result.applied.values())
    log.info(
        "load %d reached %s: %d rows extracted, %d applied",
        result.load_no,
        result.watermark_to,
        extracted,
        applied,
    )


def _report_tests(errors: Sequence[str], warnings: Sequence[str]) -> bool:
    for level, test_names in ((logging.WARNING, warnings), (logging.ERROR, errors)):
        for name in test_names:
            log.log(level, "test failed: %s", name)
    return bool(errors)


def _report_checks(checks: Sequence[CheckResult]) -> bool:
    failed_checks = [check for check in checks if not check.ok]
    for check in failed_checks:
        log.error("reconciliation failed: %s", check)
    return bool(failed_checks)


def _report_refresh(result: RefreshResult) -> bool:
    _report_load(result.load)
    return _report_tests(result.test_errors, result.test_warnings) or _report_checks(
        result.failed_checks
    )


def run_refresh(spark: SparkSession, args: Namespace) -> bool:
    """Load, snapshot, model, test and reconcile; publish the marts if the tests pass."""
    warehouse = Warehouse(spark, args.warehouse)
    source = build_source(spark, args)
    return _report_refresh(
        refresh(warehouse, source, args.at, args.lookback, args.safety_lag)
    )


def run_load(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load source changes into the raw tables."""
    window = {"lookback": args.lookback, "safety_lag": args.safety_lag}
    commit = load.run_load(
        Warehouse(spark, args.warehouse), build_source(spark, args), args.at, **window
    )
    _report_load(require_load(commit))


def run_snapshot(spark: SparkSession, args: Namespace) -> None:
    """Snapshot address changes from the raw customers table into the address history."""
    with Warehouse(spark, args.warehouse).run() as run:
        log.info("wrote %d address versions", snapshot_raw_customers(run))


def run_model(spark: SparkSession, args: Namespace) -> None:
    """Update the ten marts from the raw tables, or build them directly from the feeds."""
    with Warehouse(spark, args.warehouse).run() as run:
        if args.feeds:
            build_marts(run, Feeds(spark, args.feeds))
        else:
            update_marts(run, full=args.full)


def run_test(spark: SparkSession, args: Namespace) -> bool:
    """Run data tests on the latest marts, published or not. Warnings do not fail the job."""
    commit = Warehouse(spark, args.warehouse).latest()
    inputs = FeedInputs(Feeds(spark, args.feeds)) if args.feeds else RawInputs(commit)
    failures = failed_tests(
        run_suite(SUITES[args.suite], inputs, StoredStar(commit.read))
    )
    return _report_tests(failures[ERROR], failures[WARN])


def run_publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the latest marts to downstream consumers."""
    with Warehouse(spark, args.warehouse).run() as run:
        publish(run)


def run_reconcile(spark: SparkSession, args: Namespace) -> bool:
    """Reconcile raw tables against the source and fact tables against raw tables, and log the report."""
    with Warehouse(spark, args.warehouse).run() as run:
        return _report_checks(
            reconcile(run, build_source(spark, args), args.at, marts=not args.raw_only)
        )


def run_status(spark: SparkSession, args: Namespace) -> None:
    """Show the latest load and the failed checks from the latest reconciliation."""
    warehouse = Warehouse(spark, args.warehouse)
    print(json.dumps(require_load(warehouse.latest()).to_entry(), indent=2))
    read_latest_report(warehouse).filter("NOT ok").show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def run_history(spark: SparkSession, args: Namespace) -> None:
    """Show the latest loads and reconciliations, newest first."""
    read_job_history(Warehouse(spark, args.warehouse)).orderBy(
        "entry_no", ascending=False
    ).show(MAX_DISPLAY_ROWS, truncate=False)


def run_freshness(spark: SparkSession, args: Namespace) -> None:
    """Show the time since each raw table last received a row."""
    raw_freshness(Warehouse(spark, args.warehouse).latest(), args.at or utc_now()).show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def run_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact each table by merging in its changes, then list the unreferenced directories."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.compact()
    for path in warehouse.unused_folders():
        print(path)


def run_verify(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the marts from the raw tables and fail if they differ from the incrementally maintained marts."""
    verify_marts(Warehouse(spark, args.warehouse)).show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def run_replay(spark: SparkSession, args: Namespace) -> bool:
    """Replay the full feed history as incremental refreshes, then verify the marts."""
    results = refresh_in_steps(
        Warehouse(spark, args.warehouse), Feeds(spark, args.feeds), args.step
    )
    failures = [_report_refresh(result) for result in results]
    run_verify(spark, args)
    return any(failures)


def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming query that updates a table as new feed files arrive."""
    warehouse = Warehouse(spark, args.output)
    feeds = Feeds(spark, args.feeds)

    def read_stream(name: str) -> DataFrame:
        return read_feed(spark, feeds.path(name), name, args.files_per_batch)

    query_factories = {
        "orders": lambda: upsert_orders(read_stream("orders"), warehouse, args.every),
        "versions": lambda: log_versions(
            read_stream("orders"), args.output, every=args.every
        ),
        "addresses": lambda: maintain_addresses(
            read_stream("customers"), warehouse, args.every
        ),
        "revenue": lambda: maintain_revenue(
            read_stream("orders"), read_stream("order_items"), warehouse, args.every
        ),
    }
    query_factories[args.table]().awaitTermination()


FEEDS_OVERRIDE_OPTION = folder(
    "--feeds", "read these feeds instead of the raw tables", required=False
)
FULL_REFRESH_OPTION = option(
    "--full", action="store_true", help="rebuild every mart instead of merging"
)
RAW_ONLY_OPTION = option(
    "--raw-only", action="store_true", help="leave out the checks of the facts"
)
STREAM_OPTIONS = (
    option("table", choices=("orders", "versions", "addresses", "revenue")),
    span(
        "--every",
        "seconds",
        "keep running at this interval instead of stopping when the files are done",
    ),
    option("--files-per-batch", type=int),
)

JOBS = (
    Job(
        "refresh",
        run_refresh,
        [WAREHOUSE_OPTION, *SOURCE_OPTIONS, RUN_TIME_OPTION, *EXTRACT_WINDOW_OPTIONS],
    ),
    Job(
        "load",
        run_load,
        [WAREHOUSE_OPTION, *SOURCE_OPTIONS, RUN_TIME_OPTION, *EXTRACT_WINDOW_OPTIONS],
    ),
    Job("snapshot", run_snapshot, [WAREHOUSE_OPTION]),
    Job(
        "model",
        run_model,
        [WAREHOUSE_OPTION, FEEDS_OVERRIDE_OPTION, FULL_REFRESH_OPTION],
    ),
    Job(
        "test",
        run_test,
        [
            WAREHOUSE_OPTION,
            FEEDS_OVERRIDE_OPTION,
            option("--suite", choices=SUITES, default="all"),
        ],
    ),
    Job("publish", run_publish, [WAREHOUSE_OPTION]),
    Job(
        "reconcile",
        run_reconcile,
        [WAREHOUSE_OPTION, *SOURCE_OPTIONS, RUN_TIME_OPTION, RAW_ONLY_OPTION],
    ),
    Job("status", run_status, [WAREHOUSE_OPTION]),
    Job("history", run_history, [WAREHOUSE_OPTION]),
    Job("freshness", run_freshness, [WAREHOUSE_OPTION, RUN_TIME_OPTION]),
    Job("compact", run_compact, [WAREHOUSE_OPTION]),
    Job("verify", run_verify, [WAREHOUSE_OPTION]),
    Job(
        "replay",
        run_replay,
        [
            WAREHOUSE_OPTION,
            FEEDS_OPTION,
            span("--step", "days", "the time between refreshes", STEP),
        ],
    ),
    Job("stream", run_stream, [FEEDS_OPTION, OUTPUT_OPTION, *STREAM_OPTIONS]),
)
