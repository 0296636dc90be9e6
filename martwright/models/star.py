"""The star schema: how each of the ten marts is built, and how reports access them."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from martwright.functions.columns import ColumnOrName
from martwright.models import dimensions, facts, staging, summaries
from martwright.models.inputs import FeedInputs, Inputs
from martwright.operators.skew import salted_lookup_join
from martwright.operators.totals import table_totals
from martwright.session import SharedResultCache, materialize
from martwright.sources.feeds import Feeds
from martwright.sources.tables import CUSTOMER_UNIQUE_ID
from martwright.sources.warehouse import Warehouse

MART_KEYS = {
    "dim_date": ("date_key",),
    "dim_customer": ("customer_sk",),
    "dim_product": ("product_sk",),
    "dim_seller": ("seller_sk",),
    "fct_orders": ("order_id",),
    "fct_order_items": ("order_id", "order_item_id"),
    "fct_payments": ("order_id", "payment_sequential"),
    "fct_reviews": ("review_id", "order_id"),
    "mart_seller_monthly": ("seller_id", "month"),
    "mart_customer_cohorts": ("cohort_month", "months_since_first"),
}
MARTS = tuple(MART_KEYS)
# Each fact table's foreign key to the date dimension.
FACT_DATE_KEYS = {
    "fct_orders": "purchase_date_key",
    "fct_order_items": "purchase_date_key",
    "fct_payments": "purchase_date_key",
    "fct_reviews": "sent_date_key",
}
# Source tables that each mart depends on, directly or through other marts.
MART_SOURCES = {
    "dim_date": (),
    "dim_customer": ("customers",),
    "dim_product": ("products", "category_translation"),
    "dim_seller": ("sellers",),
    "fct_orders": ("orders", "order_items", "order_payments", "customers"),
    "fct_order_items": ("order_items", "orders"),
    "fct_payments": ("order_payments", "orders"),
    "fct_reviews": ("order_reviews",),
    "mart_seller_monthly": ("order_items", "orders", "sellers", "order_reviews"),
    "mart_customer_cohorts": ("orders",),
}
# The monetary column to sum for each mart that has one.
MART_AMOUNT_COLUMNS = {
    "fct_orders": "gross_revenue",
    "fct_order_items": "item_revenue",
    "fct_payments": "payment_value",
    "mart_seller_monthly": "revenue",
}
ITEM_VIEW_COLUMNS = (
    "order_id",
    "order_item_id",
    "product_sk",
    "seller_sk",
    "item_revenue",
)


def published_table_name(mart: str) -> str:
    """Return the name of the warehouse table that holds a mart's latest published version."""
    return f"published_{mart}"


class Star(ABC):
    """Access to marts by name, plus narrow projections of the order and order item facts."""

    @abstractmethod
    def __getitem__(self, mart: str) -> DataFrame: ...

    @abstractmethod
    def orders(self, *columns: str) -> DataFrame:
        """Select columns from the order fact, or `has_address` and `state` for the address at purchase time."""

    @abstractmethod
    def items(self) -> DataFrame:
        """Return item keys and revenue for joining to orders. May include items with no matching order."""

    def in_year(self, timestamp: ColumnOrName) -> Column:
        """Return whether a timestamp passes the year filter; always true if none is set."""
        return lit(True)

    def all_years(self) -> Star:
        """Return the marts without the year filter, for metrics that need other years."""
        return self

    def unsliced(self) -> Star:
        """Return the marts without page filters. The viewer's access restrictions still apply."""
        return self


def derive_mart(mart: str, inputs: Inputs, star: Star) -> DataFrame:
    """Build a mart in full from `inputs` and its upstream marts in `star`.

    The summary marts only need values from the order row itself, so they do not depend on the order fact.
    """
    read_table = inputs.table
    match mart:
        case "dim_date":
            return dimensions.build_dim_date(inputs.spark)
        case "dim_customer":
            return dimensions.build_dim_customer(
                inputs.addresses(), inputs.hot_people("customers")
            )
        case "dim_product":
            return dimensions.build_dim_product(staging.products(read_table))
        case "dim_seller":
            return dimensions.build_dim_seller(staging.sellers(read_table))
        case "fct_orders":
            hot = inputs.hot_people("orders", "customers")
            orders_with_measures = facts.with_order_measures(
                staging.orders(read_table),
                staging.order_items(read_table),
                staging.payments(read_table),
            )
            return facts.orders(orders_with_measures, star["dim_customer"], hot)
        case "fct_order_items":
            return facts.order_items(
                staging.order_items(read_table), staging.orders(read_table)
            )
        case "fct_payments":
            return facts.build_fct_payments(
                staging.payments(read_table), staging.orders(read_table)
            )
        case "fct_reviews":
            return facts.build_fct_reviews(staging.reviews(read_table))
        case "mart_seller_monthly":
            orders = facts.with_delivery_metrics(staging.orders(read_table))
            hot = inputs.hot_orders()
            return summaries.build_seller_monthly(
                star.items(), orders, star["dim_seller"], star["fct_reviews"], hot
            )
        case "mart_customer_cohorts":
            return summaries.build_customer_cohorts(staging.orders(read_table))
    raise LookupError(f"there is no mart {mart}; choose from {', '.join(MARTS)}")


class StoredStar(Star):
    """Persisted marts, loaded by name through `read_mart`."""

    def __init__(self, read_mart: Callable[[str], DataFrame]):
        self._read = read_mart
        self._once = SharedResultCache()

    def __getitem__(self, mart: str) -> DataFrame:
        return self._once(mart, lambda: self._read(mart))

    def orders(self, *columns: str) -> DataFrame:
        orders = self["fct_orders"].withColumn("has_address", isnotnull("customer_sk"))
        if "state" in columns:
            orders = salted_lookup_join(
                orders,
                self["dim_customer"].select("customer_sk", "state"),
                "customer_sk",
                "left",
            )
        return orders.select(*columns)

    def items(self) -> DataFrame:
        return self["fct_order_items"].select(*ITEM_VIEW_COLUMNS)


class DerivedStar(Star):
    """Marts derived on demand, so a report computes only the tables and columns it uses."""

    def __init__(self, inputs: Inputs):
        self._inputs = inputs

    def __getitem__(self, mart: str) -> DataFrame:
        return derive_mart(mart, self._inputs, self)

    def orders(self, *columns: str) -> DataFrame:
        inputs = self._inputs
        required_columns = {*columns, "order_id", CUSTOMER_UNIQUE_ID, "purchased_at"}
        if "customer_sk" in required_columns:
            return StoredStar(self.__getitem__).orders(*columns)
        orders = facts.with_delivery_metrics(staging.orders(inputs.table))
        if required_columns.intersection(facts.ITEM_TOTAL_COLUMNS):
            orders = facts.with_item_totals(orders, staging.order_items(inputs.table))
        if "payment_value" in required_columns:
            orders = facts.with_payment_total(orders, staging.payments(inputs.table))
        if required_columns.intersection(facts.SEQUENCE_COLUMNS):
            orders = facts.with_order_sequence(
                _prune_columns(orders, required_columns), inputs.hot_people("orders")
            )
        if required_columns & {"has_address", "state"}:
            orders = dimensions.with_address_at_purchase(
                _prune_columns(orders, required_columns),
                inputs,
                ["state", "is_current"],
            )
            orders = orders.withColumn("has_address", isnotnull("is_current"))
        return orders.select(*columns)

    def items(self) -> DataFrame:
        return facts.with_item_surrogate_keys(
            staging.order_items(self._inputs.table)
        ).select(*ITEM_VIEW_COLUMNS)


def _prune_columns(df: DataFrame, required_columns: set[str]) -> DataFrame:
    return df.select(*(name for name in df.columns if name in required_columns))


def open_star(spark: SparkSession, source: str | Star) -> Star:
    """Return the published marts if `source` is a warehouse path, otherwise derive marts from its change feeds.

    Every report opens its input here, so `source` may also be a `Star` already filtered for a viewer or page.
    """
    if isinstance(source, Star):
        return source
    warehouse = Warehouse(spark, source)
    if not warehouse.exists():
        return DerivedStar(FeedInputs(Feeds(spark, source)))
    commit = warehouse.latest()
    return StoredStar(lambda mart: commit.read(published_table_name(mart)))


def open_stored_star(spark: SparkSession, path: str) -> Star:
    """Like `open_star`, but materialize feed-derived marts on first use, for jobs that read them repeatedly."""
    if Warehouse(spark, path).exists():
        return open_star(spark, path)
    inputs = FeedInputs(Feeds(spark, path), many_models=True)
    star = StoredStar(lambda mart: materialize(derive_mart(mart, inputs, star), mart))
    return star


def compute_mart_totals(star: Star) -> DataFrame:
    """Return each mart's row count and the sum of its amount column."""
    return table_totals(
        {mart: star[mart] for mart in MARTS}, MART_AMOUNT_COLUMNS
    ).withColumnRenamed("label", "mart")
