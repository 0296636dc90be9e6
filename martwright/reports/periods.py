"""Helpers for aggregating by period, with a grand total labelled 'all'."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, isnull, lit, when, year

from martwright.functions.columns import ColumnOrName
from martwright.functions.times import day_of, month_label
from martwright.models.rules import in_calendar
from martwright.operators.frames import labels, alias_columns, union_by_name

ALL = "all"


def calendar_month(spark: SparkSession, time_col: ColumnOrName) -> Column:
    """Return the month as yyyy-MM, or null outside the calendar range."""
    return when(in_calendar(spark, time_col), month_label(time_col))


def calendar_year(spark: SparkSession, time_col: ColumnOrName) -> Column:
    """Return the year as a string, or null outside the calendar range."""
    return when(in_calendar(spark, time_col), year(day_of(time_col)).cast("string"))


def explode_with_all(label: ColumnOrName) -> Column:
    """Explode each row into one for its label and one for 'all'. A null label yields only the 'all' row."""
    return explode(when(isnull(label), lit([ALL])).otherwise(array(label, lit(ALL))))


def aggregate_by_period(df: DataFrame, period: Column, **measures: Column) -> DataFrame:
    """Aggregate the measures by non-null `period`, plus an 'all' total that is present even for empty input."""
    labelled = union_by_name(
        [
            df.withColumn("period", explode_with_all(period)),
            labels(df.sparkSession, "period", [ALL]),
        ]
    )
    return labelled.groupBy("period").agg(*alias_columns(**measures))
