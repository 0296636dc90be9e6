"""Compute the rows to upsert so that a stored fact or dimension matches a full rebuild.

Only buckets that contain changed keys are read, and their rows are filtered to those keys right after
the scan. Shuffle volume therefore scales with the size of the change rather than the size of the warehouse.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, struct, when

from martwright.functions.times import timestamp_ntz_literal
from martwright.models import dimensions, facts, staging
from martwright.models.inputs import SNAPSHOT_TABLE, RawInputs, raw_table
from martwright.models.star import Star
from martwright.operators.frames import alias_columns, union_by_name
from martwright.operators.sieve import BloomFilter
from martwright.operators.skew import HotKeys, lookup_join, salted_lookup_join
from martwright.session import DENSE_CODEC, materialize, run_concurrently
from martwright.sources.tables import CUSTOMER_UNIQUE_ID, TABLES
from martwright.sources.warehouse import Run

# Key columns used to look up rows in stored marts during an incremental update.
LOOKUP_COLUMNS = {
    "fct_orders": ("order_id", CUSTOMER_UNIQUE_ID),
    "fct_payments": ("order_id",),
    "dim_customer": (CUSTOMER_UNIQUE_ID,),
}


def _sequence_time() -> Column:
    """Return the timestamp used to sequence a customer's orders. Orders with no purchase time sort last."""
    return coalesce("purchased_at", timestamp_ntz_literal(datetime.max))


def _order_context() -> Column:
    """Return a struct of the order columns that depend on the customer's other orders and address history."""
    return struct("customer_sk", *facts.SEQUENCE_COLUMNS)


class Increment:
    """Derives incremental mart updates from the raw table changes since `processed_versions`."""

    def __init__(
        self,
        run: Run,
        inputs: RawInputs,
        star: Star,
        processed_versions: Mapping[str, int],
    ):
        self._run = run
        self._inputs = inputs
        self._star = star
        self._seen = processed_versions

    def rows(self, mart: str) -> DataFrame | None:
        """Return the new and changed rows of a mart, or None if it needs a full rebuild.

        A merge cannot delete rows, but aggregates lose rows when orders are canceled. So does an address history derived
        from all versions, when a late-arriving version supersedes others. A new translation affects an entire category.
        """
        match mart:
            case "dim_customer" if (
                SNAPSHOT_TABLE in self._seen
                and self._inputs.stored_as("customers") == SNAPSHOT_TABLE
            ):
                addresses = self._run.rows_of(
                    SNAPSHOT_TABLE,
                    self._changed("customers").select(CUSTOMER_UNIQUE_ID),
                )
                return dimensions.build_dim_customer(
                    addresses, self._inputs.hot_people("customers")
                )
            case "dim_product" if not self._has_changed("category_translation"):
                return dimensions.build_dim_product(
                    staging.products(self._changed_products)
                )
            case "dim_seller":
                return dimensions.build_dim_seller(staging.sellers(self._changed))
            case "fct_orders":
                return self._orders()
            case "fct_order_items":
                items = facts.order_items(
                    staging.order_items(self._affected), self._orders_of("order_items")
                )
                return self._gathered(items, "order_items")
            case "fct_payments":
                return self._gathered(self._payments(), "order_payments")
            case "fct_reviews":
                return facts.build_fct_reviews(staging.reviews(self._changed))
        return None

    def _gathered(self, df: DataFrame, child_table: str) -> DataFrame:
        """Rebalance small change sets, since a selective full table scan would otherwise write one tiny file per task."""
        has_few_changes = all(
            self._run.has_few_changes(table, self._seen[table])
            for table in map(raw_table, (child_table, "orders"))
        )
        return df.hint("rebalance") if has_few_changes else df

    def _has_changed(self, table: str) -> bool:
        return self._run.version(raw_table(table)) != self._seen[raw_table(table)]

    def _changed_products(self, table: str) -> DataFrame:
        return (
            self._changed(table) if table == "products" else self._inputs.table(table)
        )

    def _changed(self, table: str) -> DataFrame:
        stored_table = self._inputs.stored_as(table)
        return self._run.changes(stored_table, since=self._seen.get(stored_table, 0))

    def _changed_or_of(self, table: str, order_ids: DataFrame) -> DataFrame:
        """Return a table's changed rows, plus its unchanged rows that match `order_ids`."""
        stored_table = raw_table(table)
        return union_by_name(
            [
                self._changed(table),
                self._run.unchanged(
                    stored_table, self._seen[stored_table], of=order_ids
                ),
            ]
        )

    def _affected(self, child_table: str) -> DataFrame:
        """Return the items or payments that changed, or whose parent order changed.

        Including order changes keeps denormalized statuses current and picks up rows that arrived before their order.
        """
        return self._changed_or_of(
            child_table, self._changed("orders").select("order_id")
        )

    def _orders_of(self, child_table: str) -> DataFrame:
        """Return the candidate parent orders of the affected items or payments."""
        return self._changed_or_of(
            "orders", self._changed(child_table).select("order_id").distinct()
        )

    def _payments(self) -> DataFrame:
        """Return new and changed payment facts. They inherit only the purchase date, so most order changes have no effect."""
        affected_payments = facts.build_fct_payments(
            staging.payments(self._affected), self._orders_of("order_payments")
        )
        self._run.require_columns("fct_payments", affected_payments)
        existing_payments = self._run.rows_of(
            "fct_payments", self._changed("orders").select("order_id")
        )
        return lookup_join(
            affected_payments, existing_payments, affected_payments.columns, "left_anti"
        )

    def _orders(self) -> DataFrame:
        """Return orders whose row, items or payments changed, plus those whose sequence or customer key changed."""
        changed_ids = self._touched()
        order_measures, customers, hot_keys, _ = run_concurrently(
            self._run.spark,
            lambda: self._measured(changed_ids),
            lambda: materialize(
                self._disturbed_people(changed_ids), "people", codec=DENSE_CODEC
            ),
            lambda: self._inputs.hot_people("orders", "customers"),
            lambda: self._star["dim_customer"],
        )
        addresses = self._run.read(
            "dim_customer",
            BloomFilter(customers.select(CUSTOMER_UNIQUE_ID)).passed,
            near=customers,
        )
        sequenced_orders = facts.with_customer_key_and_sequence(
            self._to_place(order_measures, changed_ids, customers, hot_keys),
            addresses,
            hot_keys,
            weight="_orders",
        )
        is_changed = isnotnull("order_id") & ~_order_context().eqNullSafe(
            col("_stored_place")
        )
        return sequenced_orders.filter(is_changed).select(*facts.ORDER_COLUMNS)

    def _touched(self) -> DataFrame:
        """Return the IDs of orders whose row, items or payments changed, materialized so Spark has size statistics."""
        child_order_ids = union_by_name(
            self._changed(table).select("order_id")
            for table in ("order_items", "order_payments")
        )
        orders = self._changed_or_of("orders", child_order_ids.distinct())
        return materialize(orders.select("order_id"), "touched", codec=DENSE_CODEC)

    def _measured(self, changed_ids: DataFrame) -> DataFrame:
        """Compute order-level measures for `changed_ids`. Only their unchanged source rows need a lookup."""

        def read_raw(table: str) -> DataFrame:
            return self._changed_or_of(table, changed_ids).select(
                *TABLES[table].columns, "load_no"
            )

        order_measures = facts.with_order_measures(
            staging.orders(read_raw),
            staging.order_items(read_raw),
            staging.payments(read_raw),
        )
        self._run.require_columns("fct_orders", order_measures)
        return order_measures

    def _disturbed_people(self, changed_ids: DataFrame) -> DataFrame:
        """Return customers whose orders may need resequencing, with the earliest affected purchase time as `_since`."""
        affected_customers = [
            self._changed("orders").select(
                CUSTOMER_UNIQUE_ID, _sequence_time().alias("_since")
            ),
            self._run.rows_of("fct_orders", changed_ids).select(
                CUSTOMER_UNIQUE_ID, _sequence_time().alias("_since")
            ),
            self._changed("customers").select(
                CUSTOMER_UNIQUE_ID, timestamp_ntz_literal(datetime.min).alias("_since")
            ),
        ]
        return (
            union_by_name(affected_customers)
            .groupBy(CUSTOMER_UNIQUE_ID)
            .agg(F.min("_since").alias("_since"))
        )

    def _to_place(
        self,
        order_measures: DataFrame,
        changed_ids: DataFrame,
        customers: DataFrame,
        hot_keys: HotKeys,
    ) -> DataFrame:
        """Union `order_measures` with the customers' other orders. `_orders` is the number of orders each row represents.

        A backfilled purchase, a reassigned order or a late-arriving address can affect a customer's later orders.
        These are returned with their stored totals and `_stored_place`. All earlier orders are aggregated into
        one row per customer, which avoids sorting a high-volume customer's full history on every load.
        """

        def filter_to_customers(orders: DataFrame) -> DataFrame:
            return salted_lookup_join(
                BloomFilter(customers.select(CUSTOMER_UNIQUE_ID)).passed(orders),
                customers,
                CUSTOMER_UNIQUE_ID,
                hot=hot_keys,
            )

        other_orders = self._run.read(
            "fct_orders", filter_to_customers, near=customers
        ).join(changed_ids, "order_id", "left_anti")
        order_struct = struct(
            *order_measures.drop(CUSTOMER_UNIQUE_ID, "purchased_at").columns,
            _order_context().alias("_stored_place"),
        )
        order_history = other_orders.groupBy(
            CUSTOMER_UNIQUE_ID,
            when(_sequence_time() >= col("_since"), order_struct).alias("_later"),
        ).agg(*alias_columns(purchased_at=F.min("purchased_at"), _orders=count("*")))
        return union_by_name(
            [
                order_measures.withColumn("_orders", lit(1)),
                order_history.select("*", "_later.*").drop("_later"),
            ]
        )
