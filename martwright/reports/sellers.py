"""Reports for the seller pages and workbook, built from the seller mart."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    asc,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    lit,
    month,
    when,
    year,
)

from martwright.functions.numbers import (
    TOTAL_DECIMAL_TYPE,
    mean,
    null_to_zero,
    sum_or_null,
)
from martwright.functions.times import month_label
from martwright.models.star import open_star
from martwright.operators.frames import alias_columns, union_by_name
from martwright.operators.ranking import top_n_per_group, with_rank
from martwright.reports import measures
from martwright.reports.periods import explode_with_all, calendar_year
from martwright.session import materialize

TOP_N = 10
# Thresholds for flagging sellers with a high late rate or a low review score.
LATE_RATE_LIMIT = Decimal("0.1")
SCORE_LIMIT = Decimal("3.5")


def _read_seller_months(spark: SparkSession, folder: str) -> DataFrame:
    return open_star(spark, folder)["mart_seller_monthly"]


def seller_totals(
    months: DataFrame, /, within: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Aggregate monthly rows per seller. The review score is the unweighted average of the monthly scores."""
    score = col("avg_review_score")
    return months.groupBy(*within, "seller_id", "seller_state", "seller_city").agg(
        *alias_columns(
            **extra_aggs,
            revenue=measures.seller_revenue(),
            orders=F.sum("orders"),
            delivered_orders=F.sum("delivered_orders"),
            late_orders=F.sum("late_orders"),
            late_rate=measures.seller_late_rate(),
            avg_review_score=mean(score),
            # Avoid division so that rounding never flags a seller exactly at a threshold.
            late_flag=F.sum("late_orders")
            > F.sum("delivered_orders") * LATE_RATE_LIMIT,
            score_flag=coalesce(
                F.sum(score) < F.count(score) * SCORE_LIMIT, lit(False)
            ),
        )
    )


def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return each seller's totals, revenue rank overall and within their state, and warning flags."""
    totals = materialize(seller_totals(_read_seller_months(spark, folder)), "sellers")
    ranked = with_rank(
        totals, "revenue", {"revenue_rank": [], "state_rank": ["seller_state"]}
    )
    flag_cols = ["late_flag", "score_flag"]
    return ranked.select(
        *(name for name in ranked.columns if name not in flag_cols), *flag_cols
    )


def top_sellers(spark: SparkSession, folder: str, count: int = TOP_N) -> DataFrame:
    """Return the top `count` sellers by revenue, with their order count and review score."""
    totals = seller_totals(_read_seller_months(spark, folder)).select(
        "seller_id", "revenue", "orders", "avg_review_score"
    )
    return top_n_per_group(totals, count, [desc("revenue"), asc("seller_id")])


def seller_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all sellers by revenue, for each year and overall."""
    exploded = _read_seller_months(spark, folder).withColumn(
        "period", explode_with_all(calendar_year(spark, "month"))
    )
    totals = exploded.groupBy("period", "seller_id", "seller_state").agg(
        *alias_columns(
            revenue=measures.seller_revenue(), late_rate=measures.seller_late_rate()
        )
    )
    ranked = with_rank(
        materialize(totals, "sellers"), "revenue", {"revenue_rank": ["period"]}
    )
    return ranked.select(
        "period", "seller_id", "seller_state", "revenue", "revenue_rank", "late_rate"
    )


def seller_detail(
    spark: SparkSession, folder: str, seller_id: str | None = None
) -> DataFrame:
    """Return one seller's monthly metrics, with their totals and overall revenue rank.

    If `seller_id` is omitted, use the seller with the most late orders.
    """
    output_cols = [
        "seller_id",
        "month",
        "orders",
        "revenue",
        "late_orders",
        "avg_review_score",
    ]
    seller_months = materialize(
        _read_seller_months(spark, folder).select(*output_cols, "delivered_orders"),
        "sellers",
    )
    totals = seller_months.groupBy("seller_id").agg(
        measures.seller_revenue().alias("total_revenue"),
        measures.seller_late_rate().alias("late_rate"),
        F.sum("late_orders").alias("late"),
    )
    candidates = (
        totals if seller_id is None else totals.filter(col("seller_id") == seller_id)
    )
    seller_row = candidates.orderBy(desc("late"), "seller_id").first() or dict.fromkeys(
        totals.columns
    )

    revenue = lit(seller_row["total_revenue"]).cast(TOTAL_DECIMAL_TYPE)
    rank = totals.agg(count_if(col("total_revenue") > revenue) + 1).scalar()
    summary_cols = alias_columns(
        total_revenue=revenue,
        revenue_rank=rank,
        late_rate=lit(seller_row["late_rate"]).cast("double"),
    )
    return seller_months.filter(
        col("seller_id") == lit(seller_row["seller_id"])
    ).select(*output_cols, *summary_cols)


def seller_month_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each seller's metrics for every month in which any seller had sales, filling gaps with zeros."""
    seller_months = (
        _read_seller_months(spark, folder)
        .dropna(subset=["month"])
        .withColumn("revenue", null_to_zero("revenue"))
    )
    metrics = seller_months.select(
        "seller_id",
        month_label("month").alias("year_month"),
        "revenue",
        "orders",
        "late_orders",
    )
    active_months = materialize(metrics, "sellers")
    month_set = collect_set("year_month")
    sellers = (
        active_months.groupBy("seller_id")
        .agg(month_set.alias("own"))
        .withColumn("any", active_months.agg(month_set).scalar())
    )
    zero_cols = alias_columns(
        revenue=lit(0).cast(TOTAL_DECIMAL_TYPE), orders=0, late_orders=0
    )
    missing_months = sellers.select(
        "seller_id", explode(array_except("any", "own")).alias("year_month"), *zero_cols
    )
    return union_by_name([active_months, missing_months])


def seller_state_month_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue by seller state and year, pivoted to one column per month."""
    month_cols = {
        f"m{n:02d}": sum_or_null(when(month("month") == n, col("revenue")))
        for n in range(1, 13)
    }
    by_state_year = (
        _read_seller_months(spark, folder)
        .dropna(subset=["month"])
        .groupBy("seller_state", year("month").alias("year"))
    )
    return by_state_year.agg(
        *alias_columns(**month_cols, total=measures.seller_revenue())
    )


def late_rate_by_seller_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the late delivery rate by seller state. An order counts once for each of its sellers."""
    agg_exprs = alias_columns(
        delivered_orders=F.sum("delivered_orders"),
        late_orders=F.sum("late_orders"),
        late_rate=measures.seller_late_rate(),
    )
    return _read_seller_months(spark, folder).groupBy("seller_state").agg(*agg_exprs)
