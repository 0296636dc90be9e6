"""End-to-end refresh tests against a plain Python reference replay that computes marts and data tests in DuckDB."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from martwright.models.rules import CALENDAR_YEARS_SETTING
from martwright.models.star import open_star
from martwright.plans.refresh import refresh
from martwright.replays.refreshes import warehouse_refresh
from martwright.replays.schedule import REFRESH_START_TIMES
from martwright.reports.sales import revenue_by_month
from martwright.reports.trends import revenue_to_date
from martwright.sources.feeds import Feeds
from martwright.sources.tables import TABLES
from martwright.sql_twins import load_sql_equivalents
from tests.comparing import rows, run_sql
from tests.worlds import SyntheticDataset, at, read_table, make_valid_dataset

MONEY_COLUMNS = {
    "order_items": ("price", "freight_value"),
    "order_payments": ("payment_value",),
}


def count_failed_source_checks(
    table_name: str, source: dict, raw: dict, watermark: datetime
) -> int:
    def sum_amounts(table: dict):
        amounts = (
            [row[column] for column in MONEY_COLUMNS.get(table_name, ())]
            for row in table.values()
        )
        return sum(
            sum(row_amounts) for row_amounts in amounts if None not in row_amounts
        )

    expected = {
        key: row for key, row in source.items() if row["created_at"] <= watermark
    }
    stale_keys = [
        key
        for key, row in raw.items()
        if row["updated_at"] != source[key]["updated_at"] <= watermark
    ]
    return (
        bool(expected.keys() - raw.keys())
        + bool(stale_keys)
        + (sum_amounts(expected) != sum_amounts(raw))
    )


def replay_refresh_runs(source_dir: str, scratch_dir: Path) -> Iterator[tuple]:
    raw, addresses, lower_bound, queries = (
        {name: {} for name in TABLES},
        {},
        at("1970-01-01"),
        load_sql_equivalents(),
    )
    for run_no, start in enumerate(REFRESH_START_TIMES, start=1):
        watermark, failed_checks, dataset = (
            start - timedelta(seconds=2),
            0,
            SyntheticDataset(),
        )
        for name, table in TABLES.items():
            feed = sorted(
                read_table(source_dir, f"src_{name}"), key=lambda row: row["updated_at"]
            )
            committed = {
                tuple(map(row.get, table.key)): row
                for row in feed
                if row["committed_at"] <= start
            }
            raw[name] |= {
                key: row
                for key, row in committed.items()
                if lower_bound < row["updated_at"] <= watermark
            }
            failed_checks += count_failed_source_checks(
                name, committed, raw[name], watermark
            )
            dataset.tables[f"src_{name}"] = list(raw[name].values())
        for row in raw["customers"].values():
            addresses[row["customer_unique_id"], row["updated_at"]] = row
        dataset.tables["src_customers"] = list(addresses.values())
        loaded_dir, lower_bound = dataset.write(
            scratch_dir / str(run_no)
        ), watermark - timedelta(minutes=10)

        suites = ("staging_tests", "mart_tests", "business_rule_tests")
        statuses = Counter(
            test[-1]
            for suite in suites
            for test in run_sql(loaded_dir, queries[suite])[1]
        )
        failed_checks += sum(
            not check[-1]
            for check in run_sql(loaded_dir, queries["reconcile_raw_marts"])[1]
        )
        totals = {
            mart: metrics
            for mart, *metrics in run_sql(loaded_dir, queries["build_star_schema"])[1]
        }
        outcome = (
            (None, "test_failed")
            if statuses["error"]
            else (failed_checks, "reconcile_failed" if failed_checks else "ok")
        )
        yield run_no, *totals["fct_orders"], statuses["error"], statuses[
            "warn"
        ], *outcome


def test_marts_are_published_only_when_error_level_tests_pass(
    spark, warehouse, tmp_path
):
    dataset = make_valid_dataset()
    dataset.sale("undated", "ana", "2017-01-30", order_status="delivered")
    dataset.sale("negative", "bo", "2017-02-10", price="-5.00")
    feeds = Feeds(spark, dataset.write(tmp_path / "feeds"))

    warning_result = refresh(warehouse, feeds, at("2017-02-01"))
    assert (warning_result.status, warning_result.test_warnings) == (
        "ok",
        ["fct_orders delivered_has_date"],
    )

    failed_result = refresh(warehouse, feeds, at("2017-03-01"))
    assert (failed_result.status, failed_result.failed_checks) == ("test_failed", None)
    assert "stg_order_items non_negative price" in failed_result.test_errors
    assert warehouse.read("fct_orders").count() == 4
    assert open_star(spark, warehouse.root)["fct_orders"].count() == 3


def test_extending_date_dimension_allows_later_orders(
    spark, warehouse, configure, tmp_path
):
    dataset = make_valid_dataset()
    dataset.sale("recent", "ana", "2024-05-17", "8.00")
    feeds = Feeds(spark, dataset.write(tmp_path / "feeds"))
    assert (
        "fct_orders relationships purchase_date_key"
        in refresh(warehouse, feeds, at("2024-06-01")).test_errors
    )

    configure(CALENDAR_YEARS_SETTING, "2017-2024")
    assert refresh(warehouse, feeds, at("2024-06-02")).status == "ok"
    assert rows(revenue_by_month(spark, warehouse.root))[-1] == (date(2024, 5, 1), 8, 1)
    assert (date(2024, 5, 1), 43.5) in rows(
        revenue_to_date(spark, warehouse.root), "month", "running_total"
    )
