"""First-sale timestamps for products and sellers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martwright.operators.frames import explode_rows, alias_columns, union_by_name
from martwright.operators.skew import lookup_join
from martwright.sources.feeds import Feeds


def get_first_sales(sales: DataFrame, entity_keys: Mapping[str, str]) -> DataFrame:
    """Return the earliest `purchased_at` for every value of each entity's key column, in one pass over `sales`."""
    entity_rows = explode_rows(
        {"entity": entity, "entity_id": col(key)} for entity, key in entity_keys.items()
    )
    sales_by_entity = sales.select(entity_rows, "purchased_at").groupBy(
        "entity", "entity_id"
    )
    return sales_by_entity.agg(F.min("purchased_at").alias("appears_at"))


def first_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first purchase time for each known product and seller, regardless of order status."""
    feeds = Feeds(spark, folder)
    entity_keys = {"product": "product_id", "seller": "seller_id"}
    sales = lookup_join(
        feeds.current("order_items"),
        feeds.current("orders").select("order_id", "purchased_at"),
        "order_id",
    )
    known_entities = union_by_name(
        feeds.versions(f"{entity}s").select(
            alias_columns(entity=entity, entity_id=col(key))
        )
        for entity, key in entity_keys.items()
    )
    return get_first_sales(sales, entity_keys).join(
        known_entities.distinct(), ["entity", "entity_id"], "left_semi"
    )
