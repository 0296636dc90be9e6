"""Revenue trends: period-over-period growth and cumulative metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array_compact,
    col,
    collect_list,
    collect_set,
    dayofmonth,
    explode,
    last_day,
    lit,
    make_interval,
    map_from_entries,
    sequence,
    size,
    struct,
    transform,
    when,
    year,
)

from martwright.functions.numbers import TOTAL_DECIMAL_TYPE, growth_rate, safe_divide
from martwright.functions.times import day_of, month_index, month_of
from martwright.models.rules import calendar_range, in_calendar
from martwright.models.star import open_star
from martwright.operators.frames import alias_columns
from martwright.reports import measures

# Months with complete sales data. Growth against the earlier launch months would be meaningless.
ANALYSIS_START = date(2017, 1, 1)
ANALYSIS_END = date(2018, 8, 31)

TREND_COLUMNS = ("order_status", "purchased_at", "gross_revenue")
ACCUMULATED = ("revenue_ytd", "running_total", "moving_avg_3m")


def revenue_series(
    orders_df: DataFrame, group_cols: Sequence[str] = (), daily: bool = False
) -> DataFrame:
    """Return one row per group and calendar month (or day) with `period`, revenue and trend metrics.

    Revenue is null for periods without valid orders. Orders are pre-aggregated by period, so map
    and window sizes are bounded by the calendar length rather than the order count.
    """
    spark = orders_df.sparkSession
    period = col("period")
    revenue = col("revenue")
    purchase_period = when(
        in_calendar(spark, "purchased_at"),
        (day_of if daily else month_of)("purchased_at"),
    )
    periods_df = orders_df.groupBy(*group_cols, purchase_period.alias("period")).agg(
        *alias_columns(
            revenue=when(measures.orders() > 0, measures.revenue()),
            last_order_at=F.max("purchased_at"),
        )
    )
    revenue_map = map_from_entries(
        collect_list(when(period.isNotNull(), struct(period, revenue)))
    )
    groups_df = periods_df.groupBy(*group_cols).agg(
        *alias_columns(revenues=revenue_map, last_order_at=F.max("last_order_at"))
    )

    def get_prior_revenue(months: int) -> Column:
        """Look up revenue for the same day `months` earlier. A month-end also includes the rest of that month."""
        prior_date = add_months(period, -months)
        days = sequence(
            prior_date,
            when(period == last_day(period), last_day(prior_date)).otherwise(
                prior_date
            ),
        )
        amounts = array_compact(transform(days, lambda day: col("revenues")[day]))
        total = aggregate(
            amounts,
            lit(0).cast(TOTAL_DECIMAL_TYPE),
            lambda acc, x: (acc + x).cast(TOTAL_DECIMAL_TYPE),
        )
        return when(
            (dayofmonth(prior_date) == dayofmonth(period)) & (size(amounts) > 0), total
        )

    step = make_interval(days=lit(1)) if daily else make_interval(months=lit(1))
    calendar = sequence(*map(lit, calendar_range(spark)), step)
    series_df = groups_df.withColumn("period", explode(calendar)).select(
        *group_cols,
        "period",
        "last_order_at",
        *alias_columns(
            revenue=col("revenues")[period],
            revenue_pm=get_prior_revenue(1),
            revenue_py=get_prior_revenue(12),
        ),
    )

    cumulative_window = Window.partitionBy(*group_cols).orderBy(period)
    ytd_window = Window.partitionBy(*group_cols, year(period)).orderBy(period)
    rolling_3m_window = (
        Window.partitionBy(*group_cols).orderBy(month_index(period)).rangeBetween(-2, 0)
    )
    active_months = size(
        collect_set(when(revenue.isNotNull(), month_index(period))).over(
            rolling_3m_window
        )
    )
    return series_df.withColumns(
        {
            "revenue_ytd": F.sum(revenue).over(ytd_window).cast(TOTAL_DECIMAL_TYPE),
            "running_total": F.sum(revenue)
            .over(cumulative_window)
            .cast(TOTAL_DECIMAL_TYPE),
            "moving_avg_3m": safe_divide(
                F.sum(revenue).over(rolling_3m_window), active_months
            ),
        }
    )


def with_growth(
    series_df: DataFrame, analysis_start: date = ANALYSIS_START
) -> DataFrame:
    """Add `mom` and `yoy` growth rates, and set misleading metrics to null.

    This covers comparisons with periods before `analysis_start` and values carried forward past the last order.
    """
    not_after_last_order = col("period") <= day_of("last_order_at")

    def is_comparable(months: int) -> Column:
        return add_months("period", -months) >= lit(analysis_start)

    prior_year_revenue = when(
        not_after_last_order & is_comparable(12), col("revenue_py")
    )
    return series_df.withColumns(
        {
            "mom": when(is_comparable(1), growth_rate("revenue", "revenue_pm")),
            "revenue_py": prior_year_revenue,
            "yoy": growth_rate("revenue", prior_year_revenue),
            **{name: when(not_after_last_order, col(name)) for name in ACCUMULATED},
        }
    )


def _monthly(
    spark: SparkSession, folder: str, group_cols: Sequence[str], analysis_start: date
) -> DataFrame:
    star = open_star(spark, folder)
    series_df = revenue_series(
        star.all_years().orders(*TREND_COLUMNS, *group_cols), group_cols
    )
    if star.unsliced() is not star and not group_cols:
        last_order_df = (
            star.unsliced().orders("purchased_at").agg(F.max("purchased_at"))
        )
        series_df = series_df.withColumn("last_order_at", last_order_df.scalar())
    return (
        with_growth(series_df, analysis_start)
        .filter(star.in_year("period"))
        .withColumnRenamed("period", "month")
    )


def revenue_growth(
    spark: SparkSession, folder: str, analysis_start: date = ANALYSIS_START
) -> DataFrame:
    """Return monthly revenue with month-over-month and year-over-year growth."""
    monthly_df = _monthly(spark, folder, [], analysis_start)
    return monthly_df.select(
        "month", "revenue", "revenue_pm", "mom", "revenue_py", "yoy", "last_order_at"
    )


def revenue_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue with its year-to-date total, running total and three-month moving average."""
    monthly_df = _monthly(spark, folder, [], ANALYSIS_START)
    return monthly_df.select("month", "revenue", *ACCUMULATED)


def sales_trend_by_state(
    spark: SparkSession,
    folder: str,
    first: date = ANALYSIS_START,
    last: date = ANALYSIS_END,
) -> DataFrame:
    """Return trend page metrics by customer state for months with sales between `first` and `last`."""
    monthly_df = _monthly(spark, folder, ["state"], first).filter(
        col("month").between(first, last)
    )
    sales_df = monthly_df.dropna(subset=["state", "revenue"])
    return sales_df.select(
        "state", "month", "revenue", "revenue_py", "yoy", "revenue_ytd"
    )
