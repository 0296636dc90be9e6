"""Delivery time and late delivery rate reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_percentile, col, count, lit

from martwright.functions.numbers import exact_ratio, null_to_zero, percent
from martwright.functions.times import month_of
from martwright.models.rules import in_calendar
from martwright.models.star import open_star
from martwright.operators.frames import (
    explode_rows,
    labels,
    alias_columns,
    union_by_name,
)
from martwright.operators.quantiles import median_of_counts
from martwright.reports import measures
from martwright.reports.periods import ALL, aggregate_by_period, calendar_month
from martwright.session import materialize

MIN_DELIVERIES = 100


def _read_delivered_orders(
    spark: SparkSession, folder: str, *columns: str
) -> DataFrame:
    return (
        open_star(spark, folder).orders("is_delivered", *columns).filter("is_delivered")
    )


def delivery_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the late delivery percentage and the exact median delivery time in days."""
    by_duration = _read_delivered_orders(
        spark, folder, "is_late", "delivery_days"
    ).groupBy("delivery_days")
    counts = materialize(
        by_duration.agg(*alias_columns(orders=count("*"), late=measures.late_orders())),
        "durations",
    )
    delivered_count = F.sum("orders")
    cards = counts.agg(
        *alias_columns(
            delivered_orders=null_to_zero(delivered_count),
            late_pct=percent(F.sum("late"), delivered_count),
        )
    )
    return cards.withColumn(
        "median_delivery_days", median_of_counts(counts, "delivery_days", "orders")
    )


def approx_median_delivery(
    spark: SparkSession, folder: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median delivery time by month and overall in one pass, with relative rank error at most `rank_error`."""
    orders = _read_delivered_orders(
        spark, folder, "purchased_at", "delivery_days"
    ).dropna(subset=["purchased_at"])
    median = approx_percentile(
        col("delivery_days").cast("double"), 0.5, round(1 / rank_error)
    )
    month = calendar_month(spark, "purchased_at")
    return aggregate_by_period(
        orders, month, orders=measures.delivered_orders(), median_delivery_days=median
    )


def late_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the late delivery percentage and average delivery time by purchase month."""
    delivered = _read_delivered_orders(
        spark, folder, "purchased_at", "is_late", "delivery_days"
    )
    orders = delivered.filter(in_calendar(spark, "purchased_at"))
    return orders.groupBy(month_of("purchased_at").alias("month")).agg(
        *alias_columns(
            delivered_orders=measures.delivered_orders(),
            late_pct=measures.late_pct(),
            avg_delivery_days=exact_ratio(
                F.sum("delivery_days"), count("delivery_days"), "decimal(12,1)"
            ),
        )
    )


def late_rate_by_state(
    spark: SparkSession, folder: str, min_deliveries: int = MIN_DELIVERIES
) -> DataFrame:
    """Return the late delivery percentage by customer state at purchase, for states with at least `min_deliveries`."""
    by_state = (
        _read_delivered_orders(spark, folder, "is_late", "state", "has_address")
        .filter("has_address")
        .groupBy("state")
    )
    rates = by_state.agg(
        *alias_columns(
            delivered_orders=measures.delivered_orders(), late_pct=measures.late_pct()
        )
    )
    return rates.filter(col("delivered_orders") >= min_deliveries)


def delivery_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Return on-time rate, delivery time and days late by purchase month, by customer state and overall."""
    star = open_star(spark, folder)
    orders = star.orders(
        "purchased_at",
        "is_delivered",
        "is_late",
        "delivery_days",
        "delay_days",
        "state",
    )
    axes = {
        "month": calendar_month(spark, "purchased_at"),
        "state": col("state"),
        ALL: ALL,
    }
    exploded = orders.select(
        "*",
        explode_rows({"axis": axis, "label": label} for axis, label in axes.items()),
    )
    agg_exprs = alias_columns(
        delivered_orders=measures.delivered_orders(),
        late_orders=measures.late_orders(),
        on_time_rate=measures.on_time_rate(),
        avg_delivery_days=measures.avg_delivery_days(),
        avg_days_late=measures.avg_days_late(),
    )
    total_placeholder = labels(spark, "axis", [ALL]).withColumn("label", lit(ALL))
    return (
        union_by_name([exploded.dropna(subset=["label"]), total_placeholder])
        .groupBy("axis", "label")
        .agg(*agg_exprs)
    )
