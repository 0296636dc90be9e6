"""Payment reports. Payments are included regardless of order status unless noted otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, count_if, when

from martwright.functions.numbers import total, sum_or_null
from martwright.models.rules import is_valid_sale
from martwright.models.star import open_star
from martwright.operators.frames import alias_columns
from martwright.reports import measures
from martwright.reports.periods import aggregate_by_period, calendar_month


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return payment count and value by payment type."""
    by_type = open_star(spark, folder)["fct_payments"].groupBy("payment_type")
    return by_type.agg(
        *alias_columns(payments=count("*"), value=sum_or_null("payment_value"))
    )


def payment_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Return payment value, voucher share and average card installments by purchase month and overall."""
    star = open_star(spark, folder)
    # The date dimension is safe to broadcast: it has one row per day regardless of data volume.
    dim_date = broadcast(
        star["dim_date"].select(
            col("date_key").alias("purchase_date_key"), "year_month"
        )
    )
    return aggregate_by_period(
        star["fct_payments"].join(dim_date, "purchase_date_key", "left"),
        col("year_month"),
        payment_value=measures.payment_value(),
        voucher_share=measures.voucher_share(),
        avg_card_installments=measures.avg_card_installments(),
    )


def payment_gap_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile payments with revenue: count and sum overpayments and underpayments on valid orders."""
    orders = open_star(spark, folder).orders(
        "order_status", "purchased_at", "gross_revenue", "payment_value"
    )
    gap = col("payment_value") - col("gross_revenue")
    return aggregate_by_period(
        orders.filter(is_valid_sale()),
        calendar_month(spark, "purchased_at"),
        revenue=measures.revenue(),
        paid=measures.payment_value(),
        overpaid_orders=count_if(gap > 0),
        overpaid=total(when(gap > 0, gap)),
        underpaid_orders=count_if(gap < 0),
        underpaid=total(when(gap < 0, -gap)),
    )
