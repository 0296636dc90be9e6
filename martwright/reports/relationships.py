"""Table relationships and the joins that propagate filters and grouping fields across them."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from martwright.models.star import Star
from martwright.operators.frames import labels, union_by_name
from martwright.operators.skew import HotKeys, find_hot_keys, salted_lookup_join

# A filter is either a collection of allowed values or a function that builds a predicate from the column.
Filter = Collection[object] | Callable[[Column], Column]


def field_name(path: str) -> str:
    """The result column of a field: `dim_date.year` comes out as `dim_date_year`."""
    return path.replace(".", "_")


@dataclass(frozen=True)
class Relationship:
    """A foreign key from `column` to the unique `key` of `parent`. `lends` lists parent columns that measures need."""

    column: str
    parent: Entity
    key: str
    lends: tuple[str, ...] = ()


@dataclass(frozen=True)
class Entity:
    """A mart and the relationships through which filters propagate to it."""

    mart: str
    links: tuple[Relationship, ...] = ()

    def is_reached_by(self, path: str) -> bool:
        return path.startswith(f"{self.mart}.") or any(
            rel.parent.is_reached_by(path) for rel in self.links
        )


DAYS = Entity("dim_date")
PURCHASE_DAY = Relationship("purchase_date_key", DAYS, "date_key")
PRODUCT = Relationship("product_sk", Entity("dim_product"), "product_sk")
SELLER = Relationship("seller_sk", Entity("dim_seller"), "seller_sk")

ORDERS = Entity(
    "fct_orders",
    (PURCHASE_DAY, Relationship("customer_sk", Entity("dim_customer"), "customer_sk")),
)
ITEMS = Entity("fct_order_items", (PURCHASE_DAY, PRODUCT, SELLER))
ITEMS_OF_ORDERS = Entity(
    "fct_order_items", (Relationship("order_id", ORDERS, "order_id"), PRODUCT, SELLER)
)
PAYMENTS = Entity("fct_payments", (Relationship("order_id", ORDERS, "order_id"),))
REVIEWS = Entity(
    "fct_reviews",
    (Relationship("order_id", ORDERS, "order_id", lends=("is_delivered", "is_late")),),
)
REVIEWS_BY_DAY_SENT = Entity(
    "fct_reviews", (Relationship("sent_date_key", DAYS, "date_key"),)
)
SELLER_MONTHS = Entity("mart_seller_monthly", (Relationship("month", DAYS, "date"),))
COHORTS = Entity("mart_customer_cohorts", (Relationship("cohort_month", DAYS, "date"),))


@dataclass(frozen=True)
class Selection:
    """A report's grouping fields and filters, specified as `mart.column` paths."""

    star: Star
    by: Sequence[str] = ()
    filters: Mapping[str, Filter] = field(default_factory=dict)

    @property
    def paths(self) -> list[str]:
        return list(dict.fromkeys([*self.by, *self.filters]))

    def only(self, predicate: Callable[[str], bool]) -> Selection:
        filters = {
            path: filter_spec
            for path, filter_spec in self.filters.items()
            if predicate(path)
        }
        return Selection(
            self.star, [path for path in self.by if predicate(path)], filters
        )

    def groups(self, entity: Entity) -> list[str]:
        """Return the output column names of the grouping fields that apply to `entity`."""
        return [field_name(path) for path in self.by if entity.is_reached_by(path)]

    def rows(self, entity: Entity) -> DataFrame:
        """Return the entity's rows that match the applicable filters, with grouping columns added."""
        applicable = self.only(entity.is_reached_by)
        return applicable._filtered(applicable._with_fields(entity))

    def _filtered(self, df: DataFrame) -> DataFrame:
        for path, filter_spec in self.filters.items():
            column = col(field_name(path))
            df = df.filter(
                filter_spec(column)
                if callable(filter_spec)
                else column.isin(list(filter_spec))
            )
        return df

    def _with_fields(self, entity: Entity) -> DataFrame:
        """Add all selected fields to the entity's rows, joining only the required tables."""
        local_paths = (
            path for path in self.paths if path.startswith(f"{entity.mart}.")
        )
        df = self.star[entity.mart].withColumns(
            {field_name(path): col(path.partition(".")[2]) for path in local_paths}
        )
        for rel in entity.links:
            parent_selection = self.only(rel.parent.is_reached_by)
            if rel.parent is DAYS and parent_selection.filters:
                df = df.filter(parent_selection._spans(rel))
            if parent_selection.paths or rel.lends:
                parent_cols = [
                    col(rel.key).alias(rel.column),
                    *rel.lends,
                    *map(field_name, parent_selection.paths),
                ]
                # The date dimension is small enough to broadcast. Other parents use a shuffle join, so check for skew.
                hot_keys = (
                    HotKeys()
                    if rel.parent is DAYS
                    else find_hot_keys(self.star[entity.mart], rel.column)
                )
                df = salted_lookup_join(
                    df,
                    parent_selection._with_fields(rel.parent).select(parent_cols),
                    rel.column,
                    "left",
                    hot_keys,
                )
        return df

    def _spans(self, rel: Relationship) -> Column:
        """Convert the date filters to a range predicate on the foreign key to enable predicate pushdown."""
        # Rows with no match in the date dimension have null date fields, which some filters accept.
        null_date_row = labels(self.star[DAYS.mart].sparkSession, "_no_day", [1])
        dates = self._filtered(union_by_name([self._with_fields(DAYS), null_date_row]))
        min_key, max_key, accepts_nulls = dates.agg(
            F.min(rel.key), F.max(rel.key), count("_no_day")
        ).first()
        return lit(True) if accepts_nulls else col(rel.column).between(min_key, max_key)
