"""Feed sampling that preserves referential integrity: every order keeps its customer, items and sellers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, md5

from martwright.functions.keys import row_key
from martwright.operators.frames import alias_columns, union_by_name
from martwright.operators.skew import semi_join_filter
from martwright.operators.versions import drop_exact_duplicates
from martwright.session import (
    map_concurrently,
    job_scratch,
    materialize,
    new_scratch_path,
)
from martwright.sources.feeds import Feeds
from martwright.sources.tables import CUSTOMER_UNIQUE_ID, TABLES

log = logging.getLogger(__name__)

DEFAULT_SAMPLE_SIZE = 1500
SEED = 7


def sample_customers(customers: DataFrame, others: int, seed: int) -> DataFrame:
    """Select all customers who moved (needed for address history), plus `others` more sampled by a hash of their ID."""
    has_moved = coalesce(
        F.min("zip_code_prefix") != F.max("zip_code_prefix"), lit(False)
    )
    flagged_customers = customers.groupBy(CUSTOMER_UNIQUE_ID).agg(
        has_moved.alias("moved")
    )
    hash_sample = (
        flagged_customers.filter(~col("moved"))
        .orderBy(md5(concat(lit(f"{seed}|"), CUSTOMER_UNIQUE_ID)), CUSTOMER_UNIQUE_ID)
        .limit(others)
    )
    return union_by_name([flagged_customers.filter("moved"), hash_sample]).select(
        CUSTOMER_UNIQUE_ID
    )


def write_sample(
    feeds: Feeds, sample: Feeds, others: int = DEFAULT_SAMPLE_SIZE, seed: int = SEED
) -> dict[str, int]:
    """Write the sampled customers and all related rows as feeds, and return each table's row count.

    Keys are selected by their latest version and retain all their versions, so every job can run on the sample.
    """

    def copy_table(table: str, filter_keys: DataFrame | None) -> int:
        versions = feeds.versions(table)
        observation = Observation()
        filtered = (
            versions
            if filter_keys is None
            else versions.transform(semi_join_filter(filter_keys))
        )
        deduplicated = drop_exact_duplicates(
            filtered, [*TABLES[table].key, "updated_at"]
        )
        deduplicated.observe(observation, count("*").alias("rows")).write.parquet(
            sample.path(table)
        )
        return observation.get["rows"]

    def copy_tables(keys_by_table: dict[str, DataFrame | None]) -> dict[str, int]:
        return map_concurrently(
            feeds.spark,
            keys_by_table,
            lambda table: copy_table(table, keys_by_table[table]),
        )

    with job_scratch(feeds.spark):
        customer_ids = materialize(
            sample_customers(feeds.versions("customers"), others, seed), "people"
        )
        order_ids = materialize(
            feeds.current("orders")
            .transform(semi_join_filter(customer_ids))
            .select("order_id"),
            "orders",
        )
        order_ids_by_table = dict.fromkeys(
            ("orders", "order_items", "order_payments", "order_reviews"), order_ids
        )
        row_counts = copy_tables(
            {
                "category_translation": None,
                "customers": customer_ids,
                **order_ids_by_table,
            }
        )
        items = sample.current("order_items")
        referenced_keys = {
            "products": items.select("product_id").distinct(),
            "sellers": items.select("seller_id").distinct(),
        }
        return row_counts | copy_tables(referenced_keys)


def customer_complete_sample(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    others: int = DEFAULT_SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Write a sample of the feeds to a new `output_dir`, log the row counts, and return the sampled keys."""
    sample = Feeds(spark, output_dir or new_scratch_path(spark, "sample"))
    for table, row_count in write_sample(
        Feeds(spark, folder), sample, others, seed
    ).items():
        log.info("sampled %d rows of %s", row_count, table)
    keys = (
        sample.current(table).select(
            alias_columns(table_name=table, row_key=row_key(TABLES[table].key))
        )
        for table in TABLES
    )
    return union_by_name(keys)
