"""Revenue, order and customer reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    asc,
    bool_or,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    isnotnull,
    min_by,
    struct,
    when,
)

from martwright.functions.numbers import (
    TOTAL_DECIMAL_TYPE,
    exact_ratio,
    null_to_zero,
    percent,
    safe_divide,
    total,
)
from martwright.functions.times import month_of
from martwright.models.rules import in_calendar, is_valid_sale
from martwright.models.star import open_star
from martwright.operators.frames import labels, alias_columns, union_by_name
from martwright.operators.ordered import nulls_last
from martwright.operators.ranking import top_n_per_group
from martwright.operators.skew import lookup_join
from martwright.reports import measures
from martwright.reports.periods import (
    ALL,
    explode_with_all,
    aggregate_by_period,
    calendar_month,
    calendar_year,
)
from martwright.session import materialize
from martwright.sources.tables import CUSTOMER_UNIQUE_ID

TOP_N = 10


def revenue_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard's headline KPIs.

    In this report, average order value excludes orders without items, and the repeat share counts
    buyers with a valid order other than their first order.
    """
    star = open_star(spark, folder)
    orders = star.orders(
        "order_id",
        CUSTOMER_UNIQUE_ID,
        "order_status",
        "purchased_at",
        "item_count",
        "gross_revenue",
    )
    first_is_valid = min_by(
        null_to_zero(is_valid_sale().cast("int")),
        struct(*nulls_last("purchased_at"), "order_id"),
    )
    customer_totals = orders.groupBy(CUSTOMER_UNIQUE_ID).agg(
        *alias_columns(
            revenue=measures.revenue(),
            orders=measures.orders(),
            with_items=count_if(is_valid_sale() & (col("item_count") > 0)),
            reorders=measures.orders() - first_is_valid,
            attempts=F.count("*"),
        )
    )
    has_customer_id = isnotnull(CUSTOMER_UNIQUE_ID)
    buyers = count_if(has_customer_id & (col("orders") > 0))
    repeat_buyers = count_if(has_customer_id & (col("reorders") > 0))
    return customer_totals.agg(
        *alias_columns(
            revenue=total("revenue"),
            orders=null_to_zero(F.sum("orders")),
            average_order_value=exact_ratio(
                F.sum("revenue"), F.sum("with_items"), TOTAL_DECIMAL_TYPE
            ),
            repeat_share_pct=percent(repeat_buyers, buyers),
            repeat_customers=count_if(has_customer_id & (col("attempts") > 1)),
        )
    )


def revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and valid order count by purchase month."""
    orders = open_star(spark, folder).orders(
        "order_status", "purchased_at", "gross_revenue"
    )
    sales = orders.filter(is_valid_sale() & in_calendar(spark, "purchased_at"))
    by_month = sales.groupBy(month_of("purchased_at").alias("month"))
    return by_month.agg(
        *alias_columns(revenue=measures.revenue(), orders=measures.orders())
    )


def revenue_by_customer_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and revenue share by customer state at purchase."""
    orders = open_star(spark, folder).orders(
        "order_status", "gross_revenue", "state", "has_address"
    )
    state_totals = (
        orders.filter(is_valid_sale() & col("has_address"))
        .groupBy("state")
        .agg(measures.revenue().alias("revenue"))
    )
    state_totals = materialize(state_totals, "states")
    return state_totals.withColumn(
        "revenue_share",
        safe_divide("revenue", state_totals.agg(F.sum("revenue")).scalar()),
    )


def sales_measures_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the core sales measures by purchase month and overall."""
    orders = open_star(spark, folder).orders(
        CUSTOMER_UNIQUE_ID,
        "order_status",
        "purchased_at",
        "item_count",
        "freight_value",
        "gross_revenue",
        "is_first_order",
    )
    return aggregate_by_period(
        orders.filter(is_valid_sale()),
        calendar_month(spark, "purchased_at"),
        revenue=measures.revenue(),
        orders=measures.orders(),
        average_order_value=measures.average_order_value(),
        items_sold=null_to_zero(F.sum("item_count")),
        freight_share=measures.freight_share(),
        customers=measures.customers(),
        new_customers=measures.new_customers(),
    )


def repeat_customer_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of each month's customers with more than one lifetime order, regardless of status."""
    star = open_star(spark, folder)
    orders = (
        star.all_years()
        .orders(CUSTOMER_UNIQUE_ID, "purchased_at")
        .dropna(subset=[CUSTOMER_UNIQUE_ID])
    )
    in_selected_year = star.in_year("purchased_at")
    # Each customer's set is bounded by the number of months in the calendar, regardless of order count.
    months = collect_set(when(in_selected_year, calendar_month(spark, "purchased_at")))
    periods = when(bool_or(in_selected_year), array_append(months, ALL))
    customers = orders.groupBy(CUSTOMER_UNIQUE_ID).agg(
        *alias_columns(repeats=F.count("*") > 1, periods=periods)
    )
    customer_periods = union_by_name(
        [
            customers.select(explode("periods").alias("period"), "repeats"),
            labels(spark, "period", [ALL]),
        ]
    )
    counts = customer_periods.groupBy("period").agg(
        *alias_columns(
            customers=F.count("repeats"), repeat_customers=count_if("repeats")
        )
    )
    return counts.withColumn(
        "repeat_rate", safe_divide("repeat_customers", "customers")
    )


def top_categories(spark: SparkSession, folder: str, count: int = TOP_N) -> DataFrame:
    """Return the top `count` product categories by revenue."""
    star = open_star(spark, folder)
    revenue = total("revenue").alias("revenue")
    sold_items = (
        star["fct_order_items"]
        .filter(is_valid_sale())
        .withColumnRenamed("item_revenue", "revenue")
    )
    product_totals = sold_items.groupBy("product_sk").agg(revenue)
    category_totals = (
        product_totals.join(star["dim_product"], "product_sk")
        .groupBy("category")
        .agg(revenue)
    )
    return top_n_per_group(category_totals, count, [desc("revenue"), asc("category")])


def _explode_slicer_combinations(df: DataFrame) -> DataFrame:
    """Explode each row into its matching year and state slicer combinations, including 'all' (at most four)."""
    return df.withColumn("year", explode_with_all("year")).withColumn(
        "state", explode_with_all("state")
    )


def overview_by_slicer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the overview page's KPIs for each year and customer state slicer combination."""
    star = open_star(spark, folder)
    orders = star.orders(
        "order_id",
        CUSTOMER_UNIQUE_ID,
        "order_status",
        "purchased_at",
        "gross_revenue",
        "is_delivered",
        "is_late",
        "state",
    )
    scores = (
        star["fct_reviews"]
        .groupBy("order_id")
        .agg(*alias_columns(points=F.sum("score"), scores=F.count("score")))
    )
    orders_with_scores = orders.join(scores, "order_id", "left").withColumn(
        "year", calendar_year(spark, "purchased_at")
    )
    agg_exprs = alias_columns(
        revenue=measures.revenue(),
        orders=measures.orders(),
        average_order_value=measures.average_order_value(),
        customers=measures.customers(),
        on_time_rate=measures.on_time_rate(),
        avg_review_score=safe_divide(F.sum("points"), F.sum("scores")),
    )
    return (
        _explode_slicer_combinations(orders_with_scores)
        .groupBy("year", "state")
        .agg(*agg_exprs)
    )


def top_categories_by_slicer(
    spark: SparkSession, folder: str, count: int = TOP_N
) -> DataFrame:
    """Return the top categories for each year and customer state slicer combination. Items are filtered via orders."""
    star = open_star(spark, folder)
    orders = star.orders("order_id", "order_status", "purchased_at", "state").filter(
        is_valid_sale()
    )
    sold_items = lookup_join(
        star.items(),
        orders.withColumn("year", calendar_year(spark, "purchased_at")),
        "order_id",
    )
    group_cols = ["year", "state", "category"]
    revenue = total("item_revenue").alias("item_revenue")
    category_totals = (
        lookup_join(sold_items, star["dim_product"], "product_sk")
        .groupBy(group_cols)
        .agg(revenue)
    )
    slicer_totals = (
        _explode_slicer_combinations(category_totals).groupBy(group_cols).agg(revenue)
    )
    return top_n_per_group(
        slicer_totals,
        count,
        [desc("item_revenue"), asc("category")],
        within=["year", "state"],
    )
