"""Customer address history, derived from order delivery addresses."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull

from martwright.functions.numbers import null_to_zero, safe_divide
from martwright.functions.times import day_of, timestamp_ntz_literal, tick_index
from martwright.models.inputs import ADDRESS_COLUMNS
from martwright.operators.frames import alias_columns
from martwright.operators.history import history_from_events
from martwright.session import materialize
from martwright.sources.tables import CUSTOMER_UNIQUE_ID, TIME
from martwright.storefront.conform import orders_with_addresses
from martwright.storefront.export import Export
from martwright.storefront.lifecycle import AS_OF


def get_order_addresses(export: Export) -> DataFrame:
    """Return the delivery address of each order that has a known customer and purchase time."""
    orders_df = orders_with_addresses(export).select(
        CUSTOMER_UNIQUE_ID, "purchased_at", "order_id", *ADDRESS_COLUMNS
    )
    return materialize(
        orders_df.dropna(subset=[CUSTOMER_UNIQUE_ID, "purchased_at"]), "deliveries"
    )


def address_versions(orders_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 history, starting a version at a customer's first order and at each address change."""
    return history_from_events(
        orders_df,
        CUSTOMER_UNIQUE_ID,
        "purchased_at",
        ADDRESS_COLUMNS,
        then_by=["order_id"],
    )


def address_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's address versions with order counts. Reusing an old address starts a new version."""
    return address_versions(
        get_order_addresses(Export(spark, folder))
    ).withColumnRenamed("events", "orders")


def customer_state_as_of(
    spark: SparkSession, folder: str, at: datetime = AS_OF
) -> DataFrame:
    """Return each customer's address as of `at`, and when it took effect."""
    is_effective = (col("valid_from") <= timestamp_ntz_literal(at)) & (
        isnull("valid_to") | (col("valid_to") > timestamp_ntz_literal(at))
    )
    effective_df = address_versions(get_order_addresses(Export(spark, folder))).filter(
        is_effective
    )
    return effective_df.select(
        CUSTOMER_UNIQUE_ID,
        *ADDRESS_COLUMNS,
        col("valid_from").alias("address_updated_at"),
    )


def snapshot_capture_rate(
    spark: SparkSession, folder: str, interval: timedelta = timedelta(days=30)
) -> DataFrame:
    """Compute the share of address changes captured by periodic snapshots, which see only the last per interval."""
    orders_df = get_order_addresses(Export(spark, folder))
    first_day = orders_df.agg(day_of(F.min("purchased_at")).cast(TIME)).scalar()
    customer_moves_df = (
        address_versions(orders_df)
        .withColumn("snapshot", tick_index("valid_from", first_day, interval))
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(
            *alias_columns(
                moves=count("*") - 1, captured=count_distinct("snapshot") - 1
            )
        )
    )
    return customer_moves_df.agg(
        *alias_columns(
            people=count("*"),
            true_moves=null_to_zero(F.sum("moves")),
            captured_moves=null_to_zero(F.sum("captured")),
            people_with_history=count_if(col("captured") > 0),
            capture_rate=safe_divide(F.sum("captured"), F.sum("moves")),
        )
    )
