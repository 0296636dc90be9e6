"""Summary marts: monthly seller metrics and customer cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    when,
)

from martwright.functions.numbers import exact_ratio, sum_or_null
from martwright.functions.times import month_index, month_of
from martwright.models.rules import is_delivered_late, is_valid_sale
from martwright.operators.frames import alias_columns
from martwright.operators.skew import HotKeys, lookup_join
from martwright.sources.tables import CUSTOMER_UNIQUE_ID


def build_seller_monthly(
    items: DataFrame,
    orders: DataFrame,
    dim_seller: DataFrame,
    reviews: DataFrame,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Aggregate valid orders to one row per known seller and purchase month.

    An order with multiple sellers counts once for each. The review score is the mean of the per-order means.
    If `hot` is an empty set, each table is shuffled once. Otherwise items are pre-aggregated in a separate shuffle.
    """
    order_scores = reviews.groupBy("order_id").agg(
        exact_ratio(F.sum("score"), count("score"), "decimal(18,13)").alias("score")
    )
    sales = (
        orders.filter(is_valid_sale())
        .join(order_scores, "order_id", "left")
        .select(
            "order_id",
            "is_delivered",
            "score",
            *alias_columns(month=month_of("purchased_at"), late=is_delivered_late()),
        )
    )
    no_skew = hot == HotKeys()
    items = items.repartition("order_id") if no_skew else items
    seller_orders = items.groupBy("order_id", "seller_sk").agg(
        *alias_columns(items=count("*"), revenue=F.sum("item_revenue"))
    )
    monthly_metrics = (
        (
            seller_orders.join(sales, "order_id")
            if no_skew
            else lookup_join(seller_orders, sales, "order_id")
        )
        .groupBy("seller_sk", "month")
        .agg(
            *alias_columns(
                orders=count("*"),
                items=F.sum("items"),
                revenue=sum_or_null("revenue"),
                delivered_orders=count_if("is_delivered"),
                late_orders=count_if("late"),
                # Round to 12 places first so repeating decimals that average to an exact half still round up.
                avg_review_score=F.round(avg("score"), 12).cast("decimal(7,2)"),
            )
        )
    )
    sellers = dim_seller.selectExpr(
        "seller_sk", "seller_id", "state AS seller_state", "city AS seller_city"
    )
    return sellers.join(monthly_metrics, "seller_sk").drop("seller_sk")


def build_customer_cohorts(orders: DataFrame) -> DataFrame:
    """Compute retention for each monthly cohort, by calendar months since the customer's first valid order.

    Partial aggregation keeps only distinct months in each task, so customers with many orders do not cause skew.
    """
    activity = (
        orders.filter(is_valid_sale())
        .select(CUSTOMER_UNIQUE_ID, month_of("purchased_at").alias("month"))
        .dropna()
    )
    cohort_counts = (
        activity.groupBy(CUSTOMER_UNIQUE_ID)
        .agg(collect_set("month").alias("months"))
        .select(
            array_min("months").alias("cohort_month"), explode("months").alias("month")
        )
        .groupBy(
            "cohort_month",
            (month_index("month") - month_index("cohort_month")).alias(
                "months_since_first"
            ),
        )
        .agg(count("*").alias("active_customers"))
    )
    first_month_count = when(col("months_since_first") == 0, col("active_customers"))
    cohorts = cohort_counts.withColumn(
        "cohort_size", F.max(first_month_count).over(Window.partitionBy("cohort_month"))
    )
    return cohorts.withColumn(
        "retention_rate", exact_ratio("active_customers", "cohort_size", "decimal(5,4)")
    )
