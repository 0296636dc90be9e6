"""Reconstruct the change history of the storefront's database from its static export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode

from martwright.models.first_sales import get_first_sales
from martwright.operators.skew import lookup_join
from martwright.session import SharedResultCache, materialize
from martwright.sources.tables import CUSTOMER_UNIQUE_ID, TABLES
from martwright.storefront.addresses import address_versions
from martwright.storefront.conform import orders_with_addresses, typed_reviews
from martwright.storefront.export import TRANSLATION_FIELDS, Export
from martwright.storefront.lifecycle import (
    REACH_TIMES,
    order_state,
    review_state,
    with_reach_times,
    with_visibility,
)
from martwright.storefront.records import load_dataset

# The tables whose rows are updated after insertion.
MUTABLE_TABLES = ("orders", "order_reviews", "customers")


def _explode_change_times(df: DataFrame, *time_columns: str) -> DataFrame:
    """Explode each row into one row per distinct non-null timestamp in `time_columns`, as `updated_at`."""
    return df.withColumn(
        "updated_at", explode(array_distinct(array(*time_columns)))
    ).dropna(subset=["updated_at"])


class Timeline:
    """Assigns a business timestamp to every row of the export.

    Items and payments use their order's purchase time, products and sellers their first sale, and
    translations the earliest purchase overall. Each new address creates a customer version. Rows whose
    timestamp cannot be derived are dropped.
    """

    def __init__(self, export: Export):
        self._export = export
        self._once = SharedResultCache()

    def versions(self, table_name: str) -> DataFrame:
        """Return every row version of a table: the business columns and `updated_at`, when it became visible."""
        return self._versions(table_name).select(
            *TABLES[table_name].columns, "updated_at"
        )

    def feed(self, table_name: str) -> DataFrame:
        """Return the versions as a change feed of the order database, with `committed_at` equal to `updated_at`."""
        table = TABLES[table_name]
        versions = self.versions(table_name)
        if table_name in MUTABLE_TABLES:
            creation_times = versions.groupBy(*table.key).agg(
                F.min("updated_at").alias("created_at")
            )
            versions = lookup_join(versions, creation_times, table.key)
        else:
            versions = versions.withColumn("created_at", col("updated_at"))
        typed_columns = (
            col(column).try_cast(data_type).alias(column)
            for column, data_type in table.stamped_columns.items()
        )
        return versions.select(*typed_columns, col("updated_at").alias("committed_at"))

    def _versions(self, table_name: str) -> DataFrame:
        match table_name:
            case "orders":
                return self._order_versions()
            case "order_items":
                return self._items().withColumnRenamed("purchased_at", "updated_at")
            case "order_payments":
                return self._lines(table_name).withColumnRenamed(
                    "purchased_at", "updated_at"
                )
            case "order_reviews":
                return self._review_versions()
            case "customers":
                return self._customer_versions()
            case "products" | "sellers":
                return self._first_sold(table_name)
            case "category_translation":
                return self._translations()
        raise LookupError(f"the export holds no {table_name}")

    def _orders(self) -> DataFrame:
        def load_placed_orders() -> DataFrame:
            return materialize(
                orders_with_addresses(self._export).dropna(subset=["purchased_at"]),
                "orders",
            )

        return self._once("orders", load_placed_orders)

    def _lines(self, table_name: str) -> DataFrame:
        purchases = self._orders().select("order_id", "purchased_at")
        return lookup_join(
            load_dataset(self._export.records(), table_name), purchases, "order_id"
        )

    def _items(self) -> DataFrame:
        return self._once(
            "items", lambda: materialize(self._lines("order_items"), "items")
        )

    def _order_versions(self) -> DataFrame:
        changes = _explode_change_times(with_reach_times(self._orders()), *REACH_TIMES)
        as_of = col("updated_at")
        return changes.select(
            "order_id",
            "customer_id",
            CUSTOMER_UNIQUE_ID,
            *order_state(as_of),
            "estimated_delivery_date",
            as_of,
        )

    def _review_versions(self) -> DataFrame:
        visible_reviews = with_visibility(
            typed_reviews(self._export), self._orders()
        ).dropna(subset=["visible_at"])
        changes = _explode_change_times(
            visible_reviews, "visible_at", "answer_shows_at"
        )
        as_of = col("updated_at")
        return changes.select("review_id", "order_id", *review_state(as_of), as_of)

    def _customer_versions(self) -> DataFrame:
        # Drop zero-length intervals: when several addresses start in the same second, only the last was ever visible.
        addresses = address_versions(
            self._orders().dropna(subset=[CUSTOMER_UNIQUE_ID])
        ).filter("valid_to IS DISTINCT FROM valid_from")
        return addresses.withColumns(
            dict.fromkeys(("address_updated_at", "updated_at"), col("valid_from"))
        )

    def _first_sold(self, table_name: str) -> DataFrame:
        (key,) = TABLES[table_name].key
        first_sales = (
            get_first_sales(self._items(), {table_name: key})
            .drop("entity")
            .toDF(key, "updated_at")
        )
        return load_dataset(self._export.records(), table_name).join(first_sales, key)

    def _translations(self) -> DataFrame:
        translations = self._export.raw_translations().withColumnsRenamed(
            TRANSLATION_FIELDS
        )
        deduplicated_df = translations.groupBy("category_name").agg(
            F.min("category_name_english").alias("category_name_english")
        )
        timestamped_df = deduplicated_df.withColumn(
            "updated_at", self._orders().agg(F.min("purchased_at")).scalar()
        )
        return timestamped_df.dropna(subset=["category_name", "updated_at"])
