"""Point-in-time state of orders and reviews, reconstructed from their final records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, greatest, when

from martwright.functions.times import timestamp_ntz_literal, clamp_to_lower_bounds
from martwright.operators.frames import alias_columns
from martwright.operators.skew import lookup_join
from martwright.storefront.conform import STAGE_TIMES, typed_orders, typed_reviews
from martwright.storefront.export import Export

STAGES = dict(
    zip(("created", "approved", "shipped", "delivered"), STAGE_TIMES, strict=True)
)
REACH_TIMES = tuple(f"reach_{stage}" for stage in STAGES)
AS_OF = datetime(2018, 9, 1)


def with_reach_times(orders_df: DataFrame) -> DataFrame:
    """Add the time each stage was reached: its recorded timestamp, clamped so it never precedes an earlier stage."""
    reach_cols = {
        name: clamp_to_lower_bounds(STAGE_TIMES[index], *STAGE_TIMES[:index])
        for index, name in enumerate(REACH_TIMES)
    }
    return orders_df.withColumns(
        {**reach_cols, "last_event_at": greatest(*STAGE_TIMES)}
    )


def order_state(at: Column) -> list[Column]:
    """Return the order status and stage timestamps as of `at`. Requires the columns from `with_reach_times`.

    The final status, such as 'canceled', has no timestamp of its own and takes effect at the last event.
    """
    is_reached = {stage: col(f"reach_{stage}") <= at for stage in STAGES}
    last_stage = coalesce(
        *(when(is_reached[stage], stage) for stage in reversed(STAGES))
    )
    status = when(col("last_event_at") <= at, col("final_status")).otherwise(last_stage)
    return alias_columns(
        order_status=status,
        **{
            time_col: when(is_reached[stage], col(time_col))
            for stage, time_col in STAGES.items()
        },
    )


def with_visibility(reviews_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Add `visible_at`, which is never before the order's purchase, and `answer_shows_at`."""
    return (
        lookup_join(
            reviews_df, orders_df.select("order_id", "purchased_at"), "order_id", "left"
        )
        .withColumn("visible_at", greatest("sent_at", "purchased_at"))
        .withColumn(
            "answer_shows_at", clamp_to_lower_bounds("answered_at", "visible_at")
        )
        .drop("purchased_at")
    )


def review_state(at: Column) -> list[Column]:
    """Return the review columns as of `at`. Requires the columns from `with_visibility`."""

    def mask_until_answered(name: str) -> Column:
        return when(col("answer_shows_at") <= at, col(name)).alias(name)

    answer_cols = map(
        mask_until_answered, ("score", "comment_title", "comment_message")
    )
    return [*answer_cols, col("sent_at"), mask_until_answered("answered_at")]


def order_lifecycle_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Return when each order reached each stage, and whether its recorded timestamps were out of order."""
    is_out_of_order = array(*REACH_TIMES) != array(*STAGE_TIMES)
    orders_df = with_reach_times(typed_orders(Export(spark, folder)))
    return orders_df.select(
        "order_id", *REACH_TIMES, "last_event_at", is_out_of_order.alias("out_of_order")
    )


def order_state_as_of(
    spark: SparkSession, folder: str, at: datetime = AS_OF
) -> DataFrame:
    """Return the orders placed by `at`, in their state at that time."""
    purchased_df = with_reach_times(typed_orders(Export(spark, folder))).filter(
        col("purchased_at") <= timestamp_ntz_literal(at)
    )
    return purchased_df.select(
        "order_id", *order_state(timestamp_ntz_literal(at)), "estimated_delivery_date"
    )


def review_state_as_of(
    spark: SparkSession, folder: str, at: datetime = AS_OF
) -> DataFrame:
    """Return the reviews that existed as of `at`, with later answers set to null."""
    export = Export(spark, folder)
    visible_df = with_visibility(typed_reviews(export), typed_orders(export)).filter(
        col("visible_at") <= timestamp_ntz_literal(at)
    )
    return visible_df.select(
        "review_id", "order_id", "visible_at", *review_state(timestamp_ntz_literal(at))
    )
