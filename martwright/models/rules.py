"""Business rules shared by models, tests and reports."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col

from martwright.functions.columns import ColumnOrName
from martwright.functions.times import day_of

# Accepted values in the source order database.
ORDER_STATUSES = (
    "created",
    "approved",
    "invoiced",
    "processing",
    "shipped",
    "delivered",
    "canceled",
    "unavailable",
)
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")
SCORE_RANGE = (1, 5)
INSTALLMENT_RANGE = (0, 24)

# Orders in these statuses do not count as sales.
VOID_STATUSES = ("canceled", "unavailable")

# Year range of the date dimension, which also bounds every monthly and yearly report.
CALENDAR_YEARS_SETTING = "spark.martwright.calendarYears"
DEFAULT_CALENDAR_YEARS = "2016-2019"


def is_valid_sale() -> Column:
    """Return whether the order counts as a sale. Orders with a null status do not."""
    return ~col("order_status").isin(*VOID_STATUSES)


def is_delivered_late() -> Column:
    return col("is_delivered") & col("is_late")


def item_revenue() -> Column:
    """Return the item price plus freight, or null if either is null."""
    return col("price") + col("freight_value")


def calendar_range(spark: SparkSession) -> tuple[date, date]:
    """Return the first and last dates of the configured calendar."""
    setting = spark.conf.get(CALENDAR_YEARS_SETTING, DEFAULT_CALENDAR_YEARS)
    if not (years := re.fullmatch(r"(\d{4})-(\d{4})", setting)) or years[1] > years[2]:
        raise ValueError(
            f"{CALENDAR_YEARS_SETTING} must be like {DEFAULT_CALENDAR_YEARS}, not {setting}"
        )
    return date(int(years[1]), 1, 1), date(int(years[2]), 12, 31)


def in_calendar(spark: SparkSession, timestamp: ColumnOrName) -> Column:
    return day_of(timestamp).between(*calendar_range(spark))
