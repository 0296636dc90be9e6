"""Parse exported orders and reviews into typed rows. Unparseable values become null and never fail the job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.text import parse_or_null, zero_pad
from martwright.functions.times import day_of, clamp_to_lower_bounds
from martwright.operators.skew import lookup_join
from martwright.operators.versions import drop_exact_duplicates
from martwright.sources.tables import CUSTOMER_UNIQUE_ID, TIME
from martwright.storefront.export import (
    CUSTOMER_FIELDS,
    ORDER_FIELDS,
    ZIP_WIDTH,
    Export,
)
from martwright.storefront.records import load_dataset

STAGE_TIMES = (
    "purchased_at",
    "approved_at",
    "delivered_carrier_at",
    "delivered_customer_at",
)


def typed_orders(export: Export) -> DataFrame:
    """Return one row per order, with its final status and the recorded timestamp of each stage."""
    orders_df = drop_exact_duplicates(
        export.raw_orders().withColumnsRenamed(ORDER_FIELDS), ["order_id"]
    )
    timestamp_cols = {name: parse_or_null(name, TIME) for name in STAGE_TIMES}
    return orders_df.withColumns(
        {
            **timestamp_cols,
            "estimated_delivery_date": day_of(
                parse_or_null("estimated_delivery_date", TIME)
            ),
        }
    )


def orders_with_addresses(export: Export) -> DataFrame:
    """Join typed orders to their customer and delivery address, leaving nulls for unknown customers."""
    customers_df = drop_exact_duplicates(
        export.raw_customers().withColumnsRenamed(CUSTOMER_FIELDS), ["customer_id"]
    )
    padded_df = customers_df.withColumn(
        "zip_code_prefix", zero_pad("zip_code_prefix", ZIP_WIDTH)
    )
    return lookup_join(typed_orders(export), padded_df, "customer_id", "left")


def typed_reviews(export: Export) -> DataFrame:
    """Return the first record per review and order, with `answered_at` clamped to no earlier than `sent_at`."""
    return load_dataset(export.records(), "order_reviews").select(
        "review_id",
        "order_id",
        "record_id",
        "score",
        "comment_title",
        "comment_message",
        "sent_at",
        clamp_to_lower_bounds("answered_at", "sent_at").alias("answered_at"),
    )


def csv_conform_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Conform the exported orders to the warehouse's column names and types, adding customer and address."""
    return orders_with_addresses(Export(spark, folder)).select(
        "order_id",
        "customer_id",
        CUSTOMER_UNIQUE_ID,
        "final_status",
        *STAGE_TIMES,
        "estimated_delivery_date",
        "zip_code_prefix",
        "city",
        "state",
    )


def csv_conform_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exported reviews, with free-text fields unquoted but otherwise unchanged."""
    return typed_reviews(Export(spark, folder))
