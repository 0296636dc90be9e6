"""Staging layer: source tables with cleaned text and basic derived columns. Never persisted."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from martwright.functions.text import blank_to_null
from martwright.models.inputs import normalise_address
from martwright.models.rules import item_revenue
from martwright.operators.skew import lookup_join

TableReader = Callable[[str], DataFrame]


def orders(read_table: TableReader) -> DataFrame:
    return read_table("orders")


def order_items(read_table: TableReader) -> DataFrame:
    return read_table("order_items").withColumn("item_revenue", item_revenue())


def payments(read_table: TableReader) -> DataFrame:
    return read_table("order_payments")


def reviews(read_table: TableReader) -> DataFrame:
    cleaned_comments = {
        name: blank_to_null(name) for name in ("comment_title", "comment_message")
    }
    return read_table("order_reviews").withColumns(cleaned_comments)


def products(read_table: TableReader) -> DataFrame:
    """Return products with their English category, falling back to the original name and then 'unknown'."""
    translated = lookup_join(
        read_table("products"),
        read_table("category_translation").drop("load_no"),
        "category_name",
        "left",
    )
    category = coalesce("category_name_english", "category_name", lit("unknown"))
    return (
        translated.withColumn("category", category)
        .withColumnRenamed("category_name", "category_pt")
        .drop("category_name_english")
    )


def sellers(read_table: TableReader) -> DataFrame:
    return normalise_address(read_table("sellers"))


STAGING_MODELS: dict[str, Callable[[TableReader], DataFrame]] = {
    "stg_orders": orders,
    "stg_order_items": order_items,
    "stg_payments": payments,
    "stg_reviews": reviews,
    "stg_products": products,
    "stg_sellers": sellers,
}
