"""Customer retention reports built from the cohort mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from martwright.functions.numbers import percent
from martwright.functions.times import month_label
from martwright.models.star import open_star
from martwright.operators.frames import alias_columns
from martwright.reports import measures
from martwright.reports.periods import explode_with_all

MONTHS = 12


def _read_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return open_star(spark, folder)["mart_customer_cohorts"].withColumn(
        "cohort", month_label("cohort_month")
    )


def cohort_retention_table(
    spark: SparkSession, folder: str, months: int = MONTHS
) -> DataFrame:
    """Return one row per cohort with its retention percentage for each later month (null if no customer reordered)."""
    retention_pct = percent("active_customers", "cohort_size")
    month_columns = {
        f"m{n}": F.max(when(col("months_since_first") == n, retention_pct))
        for n in range(1, months + 1)
    }
    return (
        _read_cohorts(spark, folder)
        .groupBy("cohort")
        .agg(*alias_columns(customers=F.max("cohort_size"), **month_columns))
    )


def retention_curve(
    spark: SparkSession, folder: str, months: int = MONTHS
) -> DataFrame:
    """Return retention by month since the first order, weighted by cohort size."""
    retention_months = _read_cohorts(spark, folder).filter(
        col("months_since_first").between(1, months)
    )
    totals = retention_months.groupBy(col("months_since_first").alias("month_n")).agg(
        *alias_columns(
            active_customers=F.sum("active_customers"),
            cohort_customers=F.sum("cohort_size"),
        )
    )
    return totals.withColumn(
        "retention_pct", percent("active_customers", "cohort_customers", places=3)
    )


def cohort_retention_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cohort retention matrix, excluding month 0, with row, column and grand totals."""
    return (
        _read_cohorts(spark, folder)
        .filter("months_since_first > 0")
        .withColumn("cohort", explode_with_all("cohort"))
        .withColumn(
            "months_since_first",
            explode_with_all(col("months_since_first").cast("string")),
        )
        .groupBy("cohort", "months_since_first")
        .agg(
            F.sum("active_customers").alias("active_customers"),
            F.sum("cohort_size").alias("cohort_size"),
            measures.retention().alias("retention"),
        )
    )
