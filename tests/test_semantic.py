"""Tests for reports on a stored warehouse, and for the semantic model against the predefined reports' SQL."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest
from martwright.models.star import FACT_DATE_KEYS, Star, open_star
from martwright.plans.build import build_star_schema
from martwright.reports import reviews, sales, sellers, trends
from martwright.reports.semantic import MEASURES, evaluate, semantic_model_query
from martwright.reports.slicers import SlicedStar
from martwright.sql_twins import load_sql_equivalents
from tests.comparing import assert_same_rows, rows, run_sql

MONTH = "dim_date.month_start"
YEAR = "dim_date.year"
STATE = "dim_customer.state"
SELLER_ID_COLUMN = "mart_seller_monthly.seller_id"


@pytest.fixture(scope="module")
def root(spark, marketplace, tmp_path_factory) -> str:
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    build_star_schema(spark, marketplace, warehouse_dir)
    return warehouse_dir


@pytest.fixture(scope="module")
def star(spark, root) -> Star:
    return open_star(spark, root)


@pytest.fixture(scope="module")
def sql(marketplace):
    """Return a query runner that expands each `{name}` to that job's SQL equivalent and returns the result rows."""
    subqueries = {
        name: f"({statement})" for name, statement in load_sql_equivalents().items()
    }
    return lambda query: run_sql(marketplace, query.format_map(subqueries))[1]


@pytest.mark.parametrize(
    "report, columns",
    [
        (trends.revenue_growth, ["revenue_pm", "revenue_py", "yoy", "last_order_at"]),
        (reviews.review_response_by_month, ["reviews_sent", "response_rate"]),
    ],
)
def test_sliced_reports_override_slicers_consistently_with_measures(
    spark, star, report, columns
):
    expected_df = evaluate(star, columns, [MONTH], {YEAR: [2018], STATE: ["RJ"]})
    assert_same_rows(
        rows(report(spark, SlicedStar(star, 2018, "RJ")), "month", *columns),
        rows(expected_df),
    )


def test_year_filter_does_not_reclassify_repeat_customers_as_new(spark, star):
    ((overall_rate,),) = rows(evaluate(star, ["repeat_rate"], filters={YEAR: [2018]}))
    rates_df = sales.repeat_customer_rate(spark, SlicedStar(star, 2018))
    assert dict(rows(rates_df, "period", "repeat_rate"))["all"] == overall_rate


def test_monthly_trends_are_unchanged_by_filter_selecting_all_days(star):
    measures = [
        "revenue_pm",
        "mom",
        "revenue_py",
        "yoy",
        "revenue_ytd",
        "running_total",
        "moving_avg_3m",
    ]
    day_filtered_df = evaluate(
        star, measures, [MONTH], {"dim_date.date": lambda day: day.isNotNull()}
    )
    assert_same_rows(rows(day_filtered_df), rows(evaluate(star, measures, [MONTH])))


def test_evaluate_supports_all_measures_in_one_query(star):
    yearly_rows = evaluate(star, MEASURES, [YEAR], {YEAR: [2017, 2018]}).collect()
    assert len(yearly_rows) == 2 and sum(
        row.revenue_share for row in yearly_rows
    ) == pytest.approx(1)
    assert all(row.item_revenue == row.revenue for row in yearly_rows)


def test_evaluate_rejects_invalid_measures_filters_and_groupings(star):
    with pytest.raises(LookupError, match="profit"):
        evaluate(star, ["profit"])
    with pytest.raises(LookupError, match="dim_seller.nope"):
        evaluate(star, ["revenue"], filters={"dim_seller.nope": ["SP"]})
    with pytest.raises(ValueError, match="dim_product.category"):
        evaluate(star, ["revenue"], ["dim_product.category"])


@pytest.mark.parametrize("fact", FACT_DATE_KEYS)
def test_fact_files_are_sorted_by_date_key(star, fact):
    for file in star[fact].inputFiles():
        date_keys = pq.read_table(file)[FACT_DATE_KEYS[fact]].drop_null().to_pylist()
        assert date_keys and date_keys == sorted(date_keys)


def test_date_dimension_filter_is_pushed_down_to_fact_scan(star, capsys):
    evaluate(
        star, ["revenue"], filters={"dim_date.year_month": ["2017-03", "2017-05"]}
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "GreaterThanOrEqual(purchase_date_key,20170301), LessThanOrEqual(purchase_date_key,20170531)"
        in plan
    )
