"""Model inputs: source tables deduplicated by key, and the customer address history."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, upper

from martwright.functions.text import title_case
from martwright.operators.history import history_from_versions
from martwright.operators.skew import HotKeys, fits_one_task, find_hot_keys
from martwright.session import (
    DENSE_CODEC,
    SharedResultCache,
    map_concurrently,
    materialize,
)
from martwright.sources.feeds import Feeds
from martwright.sources.tables import CUSTOMER_UNIQUE_ID, TABLES
from martwright.sources.warehouse import Commit

ADDRESS_COLUMNS = ("zip_code_prefix", "city", "state")
SNAPSHOT_TABLE = "snap_customers"
CUSTOMER_VERSIONS_TABLE = "customer_versions"


def raw_table(name: str) -> str:
    """Return the name of the raw warehouse table for a source table."""
    return f"raw_{name}"


def normalise_address(df: DataFrame) -> DataFrame:
    return df.withColumns({"city": title_case("city"), "state": upper("state")})


def addresses_from_versions(versions: DataFrame, hot: HotKeys) -> DataFrame:
    """Build each customer's address history from all versions of the customer records."""
    history = history_from_versions(
        versions.select(
            CUSTOMER_UNIQUE_ID, *ADDRESS_COLUMNS, "address_updated_at", "updated_at"
        ),
        CUSTOMER_UNIQUE_ID,
        version="updated_at",
        effective_at="address_updated_at",
        hot=hot,
    )
    return normalise_address(history.drop("updated_at"))


class Inputs(ABC):
    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._once = SharedResultCache()

    def table(self, name: str) -> DataFrame:
        """Return one row per key of a source table, with its business columns and the `load_no` that ingested it."""
        return self._once(
            name, lambda: self._rows(name).select(*TABLES[name].columns, "load_no")
        )

    def hot_people(self, *tables: str) -> HotKeys:
        """Return the customer IDs with too many rows for one task in any of the given tables."""

        def find_hot_customers(name: str) -> HotKeys:
            return self._once(
                ("hot", name), lambda: self._hot_keys(name, CUSTOMER_UNIQUE_ID)
            )

        return HotKeys().union(
            *map_concurrently(self.spark, tables, find_hot_customers).values()
        )

    def hot_orders(self) -> HotKeys:
        """Return the order IDs with too many items for one task."""
        return self._once(
            "hot orders", lambda: self._hot_keys("order_items", "order_id")
        )

    @abstractmethod
    def addresses(self) -> DataFrame:
        """Return the SCD Type 2 address history, with city and state normalised."""

    @abstractmethod
    def _rows(self, name: str) -> DataFrame: ...

    @abstractmethod
    def _hot_keys(self, name: str, column: str) -> HotKeys:
        """Detect hot keys from a plain scan whose key distribution approximates the table's."""


class FeedInputs(Inputs):
    """Inputs read from the change feeds, treating all versions as a single load.

    With `many_models`, tables shared by several facts are deduplicated to their latest versions once and materialized.
    """

    def __init__(self, feeds: Feeds, many_models: bool = False):
        super().__init__(feeds.spark)
        self._feeds = feeds
        self._reused = (
            ("orders", "order_items", "order_payments") if many_models else ()
        )

    def addresses(self) -> DataFrame:
        return addresses_from_versions(
            self._feeds.versions("customers"), self.hot_people("customers")
        )

    def _rows(self, name: str) -> DataFrame:
        df = self._feeds.current(name).select(
            *TABLES[name].columns, lit(1).alias("load_no")
        )
        return materialize(df, name, codec=DENSE_CODEC) if name in self._reused else df

    def _hot_keys(self, name: str, column: str) -> HotKeys:
        return find_hot_keys(self._feeds.versions(name), column)


class RawInputs(Inputs):
    """Inputs read from a warehouse's raw tables.

    Addresses come from the periodic snapshot, unless the warehouse keeps every customer version.
    """

    def __init__(self, commit: Commit):
        super().__init__(commit.spark)
        self._commit = commit

    def stored_as(self, name: str) -> str:
        """Return the name of the warehouse table that the models read for a source table."""
        if name != "customers":
            return raw_table(name)
        return (
            CUSTOMER_VERSIONS_TABLE
            if CUSTOMER_VERSIONS_TABLE in self._commit
            else SNAPSHOT_TABLE
        )

    def addresses(self) -> DataFrame:
        if self.stored_as("customers") == SNAPSHOT_TABLE:
            return self._commit.read(SNAPSHOT_TABLE).drop("snapshot_no")
        return addresses_from_versions(
            self._commit.read(CUSTOMER_VERSIONS_TABLE), self.hot_people("customers")
        )

    def _rows(self, name: str) -> DataFrame:
        return self._commit.read(raw_table(name))

    def _hot_keys(self, name: str, column: str) -> HotKeys:
        warehouse_table = self.stored_as(name)
        if fits_one_task(self.spark, self._commit.rows_written(warehouse_table)):
            return HotKeys()
        return find_hot_keys(self._commit.written(warehouse_table), column)
