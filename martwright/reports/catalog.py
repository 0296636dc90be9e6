"""Registry of predefined reports, and temporary views of the marts for ad hoc queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martwright.models.star import MARTS, Star
from martwright.reports import (
    access,
    cohorts,
    consistency,
    delivery,
    payments,
    reviews,
    sales,
    sellers,
    trends,
)

Report = Callable[[SparkSession, str], DataFrame]

DASHBOARDS: dict[str, tuple[Report, ...]] = {
    "sales": (
        sales.revenue_cards,
        sales.revenue_by_month,
        sales.revenue_by_customer_state,
        sales.sales_measures_by_month,
        sales.top_categories,
        sales.overview_by_slicer,
        sales.top_categories_by_slicer,
        trends.revenue_growth,
        trends.revenue_to_date,
        trends.sales_trend_by_state,
        consistency.reconcile_consumers,
    ),
    "payments": (
        payments.payment_mix,
        payments.payment_measures,
        payments.payment_gap_by_month,
    ),
    "customers": (
        sales.repeat_customer_rate,
        cohorts.cohort_retention_table,
        cohorts.cohort_retention_matrix,
        cohorts.retention_curve,
    ),
    "delivery": (
        delivery.delivery_cards,
        delivery.delivery_measures,
        delivery.late_rate_by_month,
        delivery.late_rate_by_state,
        delivery.approx_median_delivery,
        reviews.score_by_delay,
        reviews.review_score_by_punctuality,
        reviews.review_response_by_month,
    ),
    "sellers": (
        sellers.seller_scorecard,
        sellers.seller_ranking,
        sellers.top_sellers,
        sellers.seller_detail,
        sellers.seller_month_trend,
        sellers.seller_state_month_pivot,
        sellers.late_rate_by_seller_state,
        access.seller_region_roles,
    ),
}
REPORTS = {
    report.__name__: report for reports in DASHBOARDS.values() for report in reports
}


def resolve_reports(*names: str) -> dict[str, Report]:
    """Look up reports by name, expanding each dashboard name to all of its reports."""
    return {
        report.__name__: report
        for name in names
        for report in DASHBOARDS.get(name) or [REPORTS[name]]
    }


def register_views(star: Star) -> None:
    """Register each mart as a temporary view of the same name for use with `spark.sql`."""
    for mart in MARTS:
        star[mart].createOrReplaceTempView(mart)
