"""Distributed computation of exact medians."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull, lit

from martwright.operators.ordered import running_total, scan


def median_of_counts(counts: DataFrame, value_column: str, count_column: str) -> Column:
    """Return the median of the non-null values, weighted by the frequencies in `count_column`, as a scalar subquery.

    Spark's `median` collects every distinct value in one task. This uses cumulative counts instead,
    and keeps only the one or two middle values. `counts` is read more than once.
    """
    non_null = counts.filter(isnotnull(value_column)).select(
        value_column, count_column, lit(0).alias("_all")
    )
    total_count = non_null.agg(F.sum(count_column)).scalar()
    running_count = col("_reached")
    cumulative = scan(
        non_null, "_all", [value_column], {"_reached": running_total(count_column)}
    )
    median_rows = cumulative.filter(
        (2 * running_count >= total_count)
        & (2 * (running_count - col(count_column)) <= total_count)
    )
    return median_rows.agg(avg(value_column).cast("double")).scalar()
