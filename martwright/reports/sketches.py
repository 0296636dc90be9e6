"""Approximate distinct buyer counts over any range of months, using stored HyperLogLog sketches to avoid rescanning orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    xxhash64,
)

from martwright.functions.numbers import null_to_zero
from martwright.functions.times import month_label, month_of
from martwright.models.rules import in_calendar, is_valid_sale
from martwright.models.star import open_star
from martwright.operators.frames import labels, alias_columns, union_by_name
from martwright.reports.periods import ALL, calendar_year
from martwright.sources.tables import CUSTOMER_UNIQUE_ID
from martwright.sources.warehouse import Warehouse

SKETCHES = "monthly_buyer_sketches"
# 2 ** 14 buckets give a standard error of 0.8 % in about 8 kB.
SKETCH_BITS = 14


def monthly_sketches(orders: DataFrame) -> DataFrame:
    """Return the monthly order count and HLL sketch of buyers, for valid orders with a non-null customer ID."""
    valid_orders = orders.filter(
        is_valid_sale()
        & in_calendar(orders.sparkSession, "purchased_at")
        & isnotnull(CUSTOMER_UNIQUE_ID)
    )
    # Hash the ID first because the sketch ignores empty strings.
    buyer_sketch = hll_sketch_agg(xxhash64(CUSTOMER_UNIQUE_ID), SKETCH_BITS)
    return valid_orders.groupBy(month_of("purchased_at").alias("month")).agg(
        *alias_columns(orders=count("*"), buyers=buyer_sketch)
    )


def combine(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into order counts and estimated distinct buyers by month, by year and overall."""
    periods = explode(
        array(
            month_label("month"),
            calendar_year(sketches.sparkSession, "month"),
            lit(ALL),
        )
    )
    customer_count = null_to_zero(hll_sketch_estimate(hll_union_agg("buyers")))
    period_sketches = union_by_name(
        [
            sketches.withColumn("period", periods),
            labels(sketches.sparkSession, "period", [ALL]),
        ]
    )
    return period_sketches.groupBy("period").agg(
        *alias_columns(orders=null_to_zero(F.sum("orders")), customers=customer_count)
    )


def approx_distinct_customers(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Write monthly sketches to the warehouse at `root`, then estimate distinct customers by month, by year and overall."""
    warehouse = Warehouse(spark, root)
    orders = open_star(spark, folder).orders(
        CUSTOMER_UNIQUE_ID, "order_status", "purchased_at"
    )
    with warehouse.run() as run:
        run.replace(SKETCHES, monthly_sketches(orders), ["month"])
        run.commit()
    return combine(warehouse.read(SKETCHES))
