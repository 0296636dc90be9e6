"""Sums and ratios. Monetary amounts stay decimal so that totals match to the cent regardless of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

from martwright.functions.columns import ColumnOrName, column

TOTAL_DECIMAL_TYPE = "decimal(22,2)"


def null_to_zero(value: ColumnOrName) -> Column:
    return coalesce(column(value), lit(0))


def sum_or_null(amount: ColumnOrName) -> Column:
    """Return the exact sum of `amount`, or null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL_DECIMAL_TYPE)


def total(amount: ColumnOrName) -> Column:
    """Return the exact sum of `amount`, or 0 if there are no non-null values."""
    return null_to_zero(sum_or_null(amount))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient, or null if `denominator` is 0 or null."""
    return try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def exact_ratio(
    numerator: ColumnOrName, count: ColumnOrName, decimal_type: str
) -> Column:
    """Divide `numerator` by `count` and cast to `decimal_type`, rounding half away from zero.

    Spark's `avg` keeps only four extra decimal places, so double rounding can leave the last digit off by one.
    """
    return try_divide(
        column(numerator).cast(TOTAL_DECIMAL_TYPE), column(count).cast("decimal(19,0)")
    ).cast(decimal_type)


def percent(count: ColumnOrName, total_count: ColumnOrName, places: int = 2) -> Column:
    """Return `count` as a percentage of `total_count`."""
    return exact_ratio(
        column(count) * 100, total_count, f"decimal({3 + places},{places})"
    )


def mean(value: ColumnOrName) -> Column:
    """Return the unrounded mean of the non-null values, computed from their exact sum."""
    return safe_divide(F.sum(value), F.count(value))


def growth_rate(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the change as a fraction of `previous`, treating a null `current` as 0."""
    return safe_divide(null_to_zero(current) - column(previous), previous)
