"""Reports on review scores by delivery performance and on review response rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from martwright.functions.numbers import exact_ratio, safe_divide
from martwright.functions.times import month_of
from martwright.models.rules import in_calendar
from martwright.models.star import open_star
from martwright.operators.frames import alias_columns, union_by_name
from martwright.operators.skew import lookup_join
from martwright.reports import measures
from martwright.reports.periods import aggregate_by_period, calendar_month

# Inclusive upper bound of each bucket, in days. Longer and null delays fall into the last bucket.
DELAY_BUCKETS = {"1. 10+ days early": -10, "2. on time": 0, "3. 1-7 days late": 7}
LAST_DELAY_BUCKET = "4. 8+ days late"


def _read_scored_reviews(
    spark: SparkSession, folder: str, *order_columns: str
) -> DataFrame:
    """Read reviews with a non-null score and inner join them to orders to add `order_columns`."""
    star = open_star(spark, folder)
    return lookup_join(
        star["fct_reviews"].dropna(subset=["score"]),
        star.orders("order_id", *order_columns),
        "order_id",
    )


def score_by_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average review score by delivery delay bucket."""
    bucket_exprs = (
        when(col("delay_days") <= upper_bound, name)
        for name, upper_bound in DELAY_BUCKETS.items()
    )
    return (
        _read_scored_reviews(spark, folder, "is_delivered", "delay_days")
        .filter("is_delivered")
        .groupBy(coalesce(*bucket_exprs, lit(LAST_DELAY_BUCKET)).alias("delay_bucket"))
        .agg(
            *alias_columns(
                avg_score=exact_ratio(F.sum("score"), count("score"), "decimal(7,2)"),
                reviews=count("score"),
            )
        )
    )


def review_score_by_punctuality(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average review score for all, late and on-time orders, by purchase month and overall."""
    return aggregate_by_period(
        _read_scored_reviews(spark, folder, "purchased_at", "is_delivered", "is_late"),
        calendar_month(spark, "purchased_at"),
        reviews=count("score"),
        avg_score=measures.avg_score(),
        avg_score_late=measures.avg_score_late(),
        avg_score_on_time=measures.avg_score_on_time(),
    )


def review_response_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return review request counts by month sent and the response rate by purchase month."""
    star = open_star(spark, folder)
    # When counting by sent date, filter on the review's own date and ignore the order filters.
    sent_reviews = star.unsliced()["fct_reviews"].filter(star.in_year("sent_at"))
    order_reviews = lookup_join(
        star.unsliced()["fct_reviews"],
        star.orders("order_id", "purchased_at"),
        "order_id",
    )
    combined = union_by_name(
        reviews.select(
            "is_answered",
            *alias_columns(month=month_of(time_col), bought=reviews is order_reviews),
        )
        for reviews, time_col in (
            (sent_reviews, "sent_at"),
            (order_reviews, "purchased_at"),
        )
    )
    uses_purchase_date = col("bought")
    agg_exprs = alias_columns(
        reviews_sent=count_if(~uses_purchase_date),
        reviews_of_purchases=count_if(uses_purchase_date),
        response_rate=safe_divide(
            count_if(uses_purchase_date & col("is_answered")),
            count_if(uses_purchase_date),
        ),
    )
    return combined.filter(in_calendar(spark, "month")).groupBy("month").agg(*agg_exprs)
