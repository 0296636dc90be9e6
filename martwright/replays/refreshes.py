"""Replays of the scheduled refresh and its reconciliation step."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from martwright.functions.numbers import total
from martwright.functions.times import timestamp_ntz_literal
from martwright.models.star import FACT_DATE_KEYS
from martwright.operators.frames import alias_columns, union_by_name
from martwright.operators.versions import latest_per_key
from martwright.plans.build import build_marts
from martwright.plans.history import read_job_history
from martwright.plans.load import land, run_load
from martwright.plans.refresh import refresh
from martwright.quality.reconcile import (
    read_latest_report,
    log_report,
    run_mart_checks,
    reconcile,
)
from martwright.replays.loads import run_dying_load
from martwright.replays.schedule import (
    AUDITED_START_TIMES,
    BATCH_CUTOFFS,
    REFRESH_START_TIMES,
)
from martwright.sources.feeds import Feeds, LoadWindow
from martwright.sources.tables import TABLES
from martwright.sources.warehouse import Warehouse


def warehouse_refresh(
    spark: SparkSession,
    folder: str,
    start_times: Sequence[datetime] = REFRESH_START_TIMES,
    root: str | None = None,
) -> DataFrame:
    """Run an end-to-end refresh at each of `start_times` and return each run's status and `fct_orders` totals."""
    warehouse = Warehouse(spark, root)
    feeds = Feeds(spark, folder)

    def refresh_and_summarize(run_no: int, start_time: datetime) -> DataFrame:
        result = refresh(warehouse, feeds, start_time)
        return warehouse.read("fct_orders").agg(
            *alias_columns(
                run_no=run_no,
                orders=count("*"),
                revenue=total("gross_revenue"),
                test_errors=len(result.test_errors),
                test_warnings=len(result.test_warnings),
                failed_checks=lit(
                    None if result.failed_checks is None else len(result.failed_checks)
                ).cast("int"),
                status=result.status,
            )
        )

    return union_by_name(
        [
            refresh_and_summarize(run_no, start_time)
            for run_no, start_time in enumerate(start_times, start=1)
        ]
    )


def reconcile_source_raw(
    spark: SparkSession,
    folder: str,
    watermark: datetime = BATCH_CUTOFFS[-1],
    root: str | None = None,
) -> DataFrame:
    """Load the rows updated and committed by `watermark`, then reconcile them against the current source.

    This exposes late-arriving rows that were expected at the watermark but had not yet been committed.
    """
    warehouse = Warehouse(spark, root)
    feeds = Feeds(spark, folder)

    def read_snapshot(name: str, window: LoadWindow) -> DataFrame:
        versions = feeds.versions(name, window.cutoff).filter(
            col("updated_at") <= timestamp_ntz_literal(window.cutoff)
        )
        return latest_per_key(versions, TABLES[name].key, "updated_at")

    with warehouse.run() as run:
        land(
            run,
            LoadWindow(started_at=watermark, lower=datetime.min, cutoff=watermark),
            read_snapshot,
        )
        reconcile(run, feeds, marts=False)
    return read_latest_report(warehouse)


def reconcile_raw_marts(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Build the four fact tables and reconcile their row counts and amounts against the latest source rows."""
    warehouse = Warehouse(spark, root)
    feeds = Feeds(spark, folder)
    with warehouse.run() as run:
        build_marts(run, feeds, FACT_DATE_KEYS)
        log_report(run, run_mart_checks(feeds.current, run.read), watermark=None)
    return read_latest_report(warehouse).drop("table_name", "examples")


def run_history(
    spark: SparkSession,
    folder: str,
    start_times: Sequence[datetime] = AUDITED_START_TIMES,
    failing_start_times: Collection[datetime] = AUDITED_START_TIMES[1:2],
    root: str | None = None,
) -> DataFrame:
    """Run a load and then a reconciliation at each of `start_times`, and return the resulting job history.

    Loads at `failing_start_times` fail before committing and are not retried. They leave no history entry
    and do not block later jobs.
    """
    warehouse = Warehouse(spark, root)
    feeds = Feeds(spark, folder)
    for start_time in start_times:
        if start_time in failing_start_times:
            run_dying_load(warehouse, folder, start_time)
        else:
            run_load(warehouse, feeds, start_time)
        with warehouse.run() as run:
            reconcile(run, feeds, seen_at=start_time, marts=False)
    return read_job_history(warehouse).drop("finished_at")
