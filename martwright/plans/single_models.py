"""Build individual models directly from the change feeds in `folder`.

Marts are written to the warehouse at `root` and read back. Upstream dependencies are computed on the fly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from martwright.functions.numbers import null_to_zero
from martwright.models.dimensions import with_address_at_purchase
from martwright.models.inputs import FeedInputs
from martwright.models.staging import STAGING_MODELS
from martwright.models.star import DerivedStar, open_star
from martwright.plans.build import replace_mart
from martwright.sources.feeds import Feeds
from martwright.sources.tables import CUSTOMER_UNIQUE_ID
from martwright.sources.warehouse import Warehouse


def build_staging_model(spark: SparkSession, folder: str, model: str) -> DataFrame:
    return STAGING_MODELS[model](FeedInputs(Feeds(spark, folder)).table).drop("load_no")


def build_and_read_mart(
    spark: SparkSession, folder: str, mart: str, root: str | None = None
) -> DataFrame:
    warehouse = Warehouse(spark, root)
    with warehouse.run() as run:
        replace_mart(run, mart, DerivedStar(FeedInputs(Feeds(spark, folder)))[mart])
        run.commit()
    return warehouse.read(mart).drop("load_no")


def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each order."""
    return build_staging_model(spark, folder, "stg_orders")


def stg_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each order item, with the amount charged."""
    return build_staging_model(spark, folder, "stg_order_items")


def stg_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each payment."""
    return build_staging_model(spark, folder, "stg_payments")


def stg_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return reviews with titles and messages trimmed, and blank ones set to null."""
    return build_staging_model(spark, folder, "stg_reviews")


def stg_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return products with their measurements and English category name."""
    return build_staging_model(spark, folder, "stg_products")


def stg_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Return sellers with normalized city and state."""
    return build_staging_model(spark, folder, "stg_sellers")


def dim_date(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Build the date dimension and return it with a daily order count. The count is not persisted."""
    orders_by_date = (
        open_star(spark, folder)
        .orders("purchase_date_key")
        .groupBy(col("purchase_date_key").alias("date_key"))
    )
    dates_with_counts = build_and_read_mart(spark, folder, "dim_date", root).join(
        orders_by_date.agg(count("*").alias("orders")), "date_key", "left"
    )
    return dates_with_counts.withColumn("orders", null_to_zero("orders"))


def dim_customer(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 customer dimension: one row per address version, with its validity interval."""
    return build_and_read_mart(spark, folder, "dim_customer", root)


def dim_product(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Build the product dimension: one row per product, with its English category and package volume."""
    return build_and_read_mart(spark, folder, "dim_product", root)


def dim_seller(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Build the seller dimension: one row per seller, including those with no sales."""
    return build_and_read_mart(spark, folder, "dim_seller", root)


def fct_orders(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Build one fact row per order, with totals, delivery measures, customer order sequence and address at purchase."""
    return build_and_read_mart(spark, folder, "fct_orders", root)


def order_address_at_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order with the customer's address as of the purchase time."""
    inputs = FeedInputs(Feeds(spark, folder))
    orders = inputs.table("orders").select(
        "order_id", CUSTOMER_UNIQUE_ID, "purchased_at"
    )
    return with_address_at_purchase(
        orders,
        inputs,
        ["address_effective_at", "zip_code_prefix", "state", "is_current"],
    )


def mart_seller_monthly(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Aggregate orders, items, revenue, late deliveries and review score by seller and month."""
    return build_and_read_mart(spark, folder, "mart_seller_monthly", root)


def mart_customer_cohorts(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Build monthly acquisition cohorts with the number of returning customers in later months."""
    return build_and_read_mart(spark, folder, "mart_customer_cohorts", root)
