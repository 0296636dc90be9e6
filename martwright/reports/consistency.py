"""Check that revenue is consistent across reports that read different marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from martwright.functions.numbers import TOTAL_DECIMAL_TYPE
from martwright.models.star import open_star
from martwright.operators.frames import explode_rows, union_by_name
from martwright.reports import measures


def reconcile_consumers(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile revenue in the item reports and seller workbook against the order fact's headline revenue."""
    star = open_star(spark, folder)
    revenue_totals = union_by_name(
        [
            star.orders("order_status", "gross_revenue").agg(
                measures.revenue().alias("headline")
            ),
            star["fct_order_items"].agg(measures.item_revenue().alias("item_fact")),
            star["mart_seller_monthly"].agg(
                measures.seller_revenue().alias("seller_workbook")
            ),
        ]
    )
    consumers = explode_rows(
        {
            "consumer": name,
            "headline_revenue": col("headline"),
            "consumer_revenue": col(name),
        }
        for name in ("item_fact", "seller_workbook")
    )
    difference = (col("consumer_revenue") - col("headline_revenue")).cast(
        TOTAL_DECIMAL_TYPE
    )
    return (
        revenue_totals.agg(
            *(F.max(name).alias(name) for name in revenue_totals.columns)
        )
        .select(consumers)
        .withColumns(
            {
                "difference": difference,
                "verdict": when(difference == 0, "OK").otherwise("MISMATCH"),
            }
        )
    )
