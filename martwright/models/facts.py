"""The four fact tables. Full builds and incremental merges call the same functions, on all rows or a subset."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    greatest,
    isnotnull,
    lit,
    size,
)

from martwright.functions.keys import surrogate_key
from martwright.functions.numbers import null_to_zero, sum_or_null
from martwright.functions.times import date_key, day_of, elapsed, month_of
from martwright.operators.frames import alias_columns
from martwright.operators.history import point_in_time_join
from martwright.operators.ordered import (
    SlicedWindowFunction,
    running_min,
    nulls_last,
    running_total,
    scan,
)
from martwright.operators.skew import HotKeys, lookup_join
from martwright.sources.tables import CUSTOMER_UNIQUE_ID

ITEM_TOTAL_COLUMNS = (
    "item_count",
    "seller_count",
    "items_value",
    "freight_value",
    "gross_revenue",
)
SEQUENCE_COLUMNS = ("customer_order_number", "is_first_order", "cohort_month")
ORDER_COLUMNS = (
    "order_id",
    "customer_sk",
    CUSTOMER_UNIQUE_ID,
    "purchase_date_key",
    "order_status",
    "purchased_at",
    "approved_at",
    "delivered_carrier_at",
    "delivered_customer_at",
    "estimated_delivery_date",
    *ITEM_TOTAL_COLUMNS,
    "payment_value",
    "is_delivered",
    "delivery_days",
    "delay_days",
    "is_late",
    *SEQUENCE_COLUMNS,
    "load_no",
)


def with_delivery_metrics(orders: DataFrame) -> DataFrame:
    """Add the purchase date key and delivery metrics, which depend only on the order's own row."""
    delay_days = datediff(day_of("delivered_customer_at"), "estimated_delivery_date")
    return orders.withColumns(
        {
            "purchase_date_key": date_key("purchased_at"),
            "is_delivered": (col("order_status") == "delivered")
            & isnotnull("delivered_customer_at"),
            "delivery_days": elapsed(
                "purchased_at", "delivered_customer_at", timedelta(days=1), places=2
            ),
            "delay_days": delay_days,
            "is_late": coalesce(delay_days > 0, lit(False)),
        }
    )


def _with_totals(
    orders: DataFrame, lines: DataFrame, **aggregations: object
) -> DataFrame:
    # Aggregate before the join, so that orders with very many lines do not skew it.
    order_totals = lines.groupBy("order_id").agg(
        *alias_columns(**aggregations, _line_load=F.max("load_no"))
    )
    column_updates = {name: null_to_zero(name) for name in aggregations} | {
        "load_no": greatest("load_no", "_line_load")
    }
    return (
        orders.join(order_totals, "order_id", "left")
        .withColumns(column_updates)
        .drop("_line_load")
    )


def with_item_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    return _with_totals(
        orders,
        items,
        item_count=count("*"),
        # A distinct count would shuffle the items twice.
        seller_count=size(collect_set("seller_id")).cast("long"),
        items_value=sum_or_null("price"),
        freight_value=sum_or_null("freight_value"),
        gross_revenue=sum_or_null("item_revenue"),
    )


def with_payment_total(orders: DataFrame, payments: DataFrame) -> DataFrame:
    return _with_totals(orders, payments, payment_value=sum_or_null("payment_value"))


def with_order_measures(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Add the order fact columns that do not depend on the customer's other orders or addresses."""
    return with_payment_total(
        with_item_totals(with_delivery_metrics(orders.drop("customer_id")), items),
        payments,
    )


def _sequence_scans(weight: str | None = None) -> dict[str, SlicedWindowFunction]:
    return {
        "customer_order_number": running_total(
            weight or isnotnull("order_id").cast("int")
        ),
        # Null purchase times sort last, so the running minimum is always the customer's first purchase month.
        "cohort_month": running_min(month_of("purchased_at")),
    }


def _with_first_order_flag(numbered_orders: DataFrame) -> DataFrame:
    return numbered_orders.withColumn(
        "is_first_order", col("customer_order_number") == 1
    )


def with_order_sequence(
    orders: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add the per-customer order number, first-order flag and cohort month, counting orders of any status."""
    return _with_first_order_flag(
        scan(
            orders,
            CUSTOMER_UNIQUE_ID,
            [*nulls_last("purchased_at"), "order_id"],
            _sequence_scans(),
            hot_keys,
        )
    )


def with_customer_key_and_sequence(
    orders: DataFrame,
    dim_customer: DataFrame,
    hot_keys: HotKeys | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Add the order sequence columns and the customer surrogate key as of purchase time, in a single sort.

    `weight` optionally names a column holding the number of orders each row represents.
    """
    versions = dim_customer.select(
        CUSTOMER_UNIQUE_ID, "valid_from", "valid_to", "customer_sk"
    )
    scans = _sequence_scans(weight)
    numbered_orders = point_in_time_join(
        orders,
        versions,
        CUSTOMER_UNIQUE_ID,
        "purchased_at",
        hot=hot_keys,
        then_by=["order_id"],
        scans=scans,
    )
    return _with_first_order_flag(numbered_orders)


def orders(
    order_measures: DataFrame, dim_customer: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return one row per order. `order_measures` must contain the full order history of each customer in it."""
    return with_customer_key_and_sequence(
        order_measures, dim_customer, hot_keys
    ).select(*ORDER_COLUMNS)


def with_item_surrogate_keys(items: DataFrame) -> DataFrame:
    return items.withColumns(
        {
            "product_sk": surrogate_key("product_id"),
            "seller_sk": surrogate_key("seller_id"),
        }
    )


def _join_order_headers(lines: DataFrame, staged_orders: DataFrame) -> DataFrame:
    order_headers = staged_orders.select(
        "order_id",
        "order_status",
        *alias_columns(
            purchase_date_key=date_key("purchased_at"), _order_load=col("load_no")
        ),
    )
    return lookup_join(lines, order_headers, "order_id")


def order_items(items: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """Return one row per item with a matching order, including that order's status and purchase date key."""
    return with_item_surrogate_keys(_join_order_headers(items, staged_orders)).select(
        "order_id",
        "order_item_id",
        "product_sk",
        "seller_sk",
        "purchase_date_key",
        "order_status",
        "shipping_limit_at",
        "price",
        "freight_value",
        "item_revenue",
        greatest("load_no", "_order_load").alias("load_no"),
    )


def build_fct_payments(
    staged_payments: DataFrame, staged_orders: DataFrame
) -> DataFrame:
    """Return one row per payment with a matching order, including that order's purchase date key."""
    return _join_order_headers(staged_payments, staged_orders).select(
        "order_id",
        "payment_sequential",
        "purchase_date_key",
        "payment_type",
        "installments",
        "payment_value",
        "load_no",
    )


def build_fct_reviews(staged_reviews: DataFrame) -> DataFrame:
    """Return one row per review request and order, including unanswered requests."""
    return staged_reviews.select(
        "review_id",
        "order_id",
        date_key("sent_at").alias("sent_date_key"),
        "score",
        isnotnull("answered_at").alias("is_answered"),
        isnotnull("comment_message").alias("has_comment"),
        "sent_at",
        "answered_at",
        elapsed("sent_at", "answered_at", timedelta(hours=1), places=1).alias(
            "response_hours"
        ),
        "load_no",
    )
