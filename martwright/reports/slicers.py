"""Year and customer state slicers for the report pages, propagated to the related marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from martwright.functions.columns import ColumnOrName
from martwright.models.star import Star
from martwright.operators.skew import lookup_join, salted_lookup_join


class SlicedStar(Star):
    """A view of the star schema filtered by purchase `year` and customer `state` at purchase.

    Both filters apply to orders and propagate to their items, payments and reviews. Only the year filter applies to
    the date dimension, seller mart and cohort mart. The seller and product dimensions are not filtered.
    """

    def __init__(self, star: Star, year: int | None = None, state: str | None = None):
        self._star = star
        self._year = year
        self._state = state and state.upper()

    def __getitem__(self, mart: str) -> DataFrame:
        df = self._star[mart]
        match mart:
            case "dim_date":
                return df.filter(self.in_year("date"))
            case "mart_seller_monthly":
                return df.filter(self.in_year("month"))
            case "mart_customer_cohorts":
                return df.filter(self.in_year("cohort_month"))
            case "dim_customer" if self._state is not None:
                return df.filter(col("state") == self._state)
            case "fct_orders":
                return self._of_own_customers(df.filter(self.in_year("purchased_at")))
            case "fct_order_items" | "fct_payments" | "fct_reviews":
                return self._of_own_orders(df)
        return df

    def orders(self, *columns: str) -> DataFrame:
        filter_cols = (
            ["purchased_at"] if self._state is None else ["purchased_at", "state"]
        )
        orders = self._star.orders(*dict.fromkeys([*columns, *filter_cols])).filter(
            self.in_year("purchased_at")
        )
        return (
            orders
            if self._state is None
            else orders.filter(col("state") == self._state)
        ).select(*columns)

    def items(self) -> DataFrame:
        return self._of_own_orders(self._star.items())

    def in_year(self, time_col: ColumnOrName) -> Column:
        return lit(True) if self._year is None else F.year(time_col) == self._year

    def all_years(self) -> Star:
        return SlicedStar(self._star, state=self._state)

    def unsliced(self) -> Star:
        return self._star

    def _of_own_customers(self, orders: DataFrame) -> DataFrame:
        if self._state is None:
            return orders
        return salted_lookup_join(
            orders,
            self["dim_customer"].select("customer_sk"),
            "customer_sk",
            "left_semi",
        )

    def _of_own_orders(self, df: DataFrame) -> DataFrame:
        if self._year is None and self._state is None:
            return df
        return lookup_join(df, self.orders("order_id"), "order_id", "left_semi")
