"""The date, customer, product and seller dimension tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    dayname,
    isnull,
    lit,
    month,
    monthname,
    quarter,
    try_multiply,
    weekday,
    when,
    year,
)

from martwright.functions.keys import surrogate_key
from martwright.functions.times import (
    date_key,
    timestamp_ntz_literal,
    month_label,
    month_of,
)
from martwright.models.inputs import ADDRESS_COLUMNS, Inputs
from martwright.models.rules import calendar_range
from martwright.operators.frames import alias_columns
from martwright.operators.history import point_in_time_join
from martwright.operators.ordered import group_size, row_number, scan
from martwright.operators.skew import HotKeys
from martwright.session import run_concurrently
from martwright.sources.tables import CUSTOMER_UNIQUE_ID

BEGINNING_OF_TIME = datetime(1900, 1, 1)


def build_dim_date(spark: SparkSession) -> DataFrame:
    """Build the date dimension, with one row per day in the calendar range. Weekdays run from 1 (Monday) to 7."""
    start_date, end_date = calendar_range(spark)
    day = date_add(lit(start_date), col("id").cast("int"))
    return spark.range((end_date - start_date).days + 1, numPartitions=1).select(
        alias_columns(
            date_key=date_key(day),
            date=day,
            year=year(day),
            quarter=quarter(day),
            month=month(day),
            month_name=monthname(day),
            year_month=month_label(day),
            month_start=month_of(day),
            day_of_week=weekday(day) + 1,
            day_name=dayname(day),
            is_weekend=weekday(day) >= 5,
        )
    )


def build_dim_customer(
    addresses: DataFrame,
    hot_keys: HotKeys | None = None,
    opens_at: datetime = BEGINNING_OF_TIME,
) -> DataFrame:
    """Build the SCD Type 2 customer dimension, with one row per customer address version.

    The first version is backdated to `opens_at`, so that purchases made before it was recorded still join to it.
    """
    versions = scan(
        addresses,
        CUSTOMER_UNIQUE_ID,
        ["valid_from"],
        {"_number": row_number(), "version_count": group_size()},
        hot_keys,
    )
    return versions.select(
        surrogate_key(CUSTOMER_UNIQUE_ID, "valid_from").alias("customer_sk"),
        CUSTOMER_UNIQUE_ID,
        *ADDRESS_COLUMNS,
        col("valid_from").alias("address_effective_at"),
        when(col("_number") == 1, timestamp_ntz_literal(opens_at))
        .otherwise(col("valid_from"))
        .alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
        "version_count",
    )


def with_address_at_purchase(
    orders: DataFrame, inputs: Inputs, columns: Sequence[str]
) -> DataFrame:
    """Add `columns` from the customer dimension as of each order's purchase time."""
    order_hot_keys, address_hot_keys = run_concurrently(
        inputs.spark,
        lambda: inputs.hot_people("orders"),
        lambda: inputs.hot_people("customers"),
    )
    versions = build_dim_customer(
        inputs.addresses(), address_hot_keys, opens_at=datetime.min
    )
    history = versions.select(CUSTOMER_UNIQUE_ID, "valid_from", "valid_to", *columns)
    return point_in_time_join(
        orders,
        history,
        CUSTOMER_UNIQUE_ID,
        "purchased_at",
        hot=address_hot_keys,
        busy=order_hot_keys - address_hot_keys,
    )


def build_dim_product(staged_products: DataFrame) -> DataFrame:
    area_cm2 = col("length_cm").cast("long") * col("height_cm")
    return staged_products.select(
        surrogate_key("product_id").alias("product_sk"),
        "product_id",
        "category",
        "category_pt",
        "photos_qty",
        "weight_g",
        try_multiply(area_cm2, "width_cm").alias("volume_cm3"),
    )


def build_dim_seller(staged_sellers: DataFrame) -> DataFrame:
    return staged_sellers.select(
        surrogate_key("seller_id").alias("seller_sk"), "seller_id", *ADDRESS_COLUMNS
    )
