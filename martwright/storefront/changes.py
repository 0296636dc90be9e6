"""Change feeds derived from the static export, usable as input to any warehouse job."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from martwright.functions.keys import row_key
from martwright.functions.times import within
from martwright.operators.frames import labels, alias_columns, union_by_name
from martwright.plans.build import build_star_schema
from martwright.session import map_concurrently, job_scratch, new_scratch_path
from martwright.sources.feeds import Feeds
from martwright.sources.tables import TABLES
from martwright.storefront.export import Export
from martwright.storefront.lifecycle import AS_OF
from martwright.storefront.timeline import Timeline

# Category translations are static reference data, so they do not count as changes.
TRANSACTIONAL_TABLES = tuple(name for name in TABLES if name != "category_translation")


def write_feeds(export: Export, output: str | None = None) -> Feeds:
    """Write the export's history as the eight change feeds to the new folder `output`."""
    timeline = Timeline(export)
    feeds = Feeds(export.spark, output or new_scratch_path(export.spark, "feeds"))
    with job_scratch(export.spark):
        map_concurrently(
            export.spark,
            TABLES,
            lambda name: timeline.feed(name).write.parquet(feeds.path(name)),
        )
    return feeds


def changes_between(
    spark: SparkSession,
    folder: str,
    after: datetime = datetime(2018, 8, 1),
    until: datetime = AS_OF,
) -> DataFrame:
    """Return the table name and key of each row inserted or updated in the interval (`after`, `until`]."""
    timeline = Timeline(Export(spark, folder))

    def get_changed_keys(name: str) -> DataFrame:
        changed_df = timeline.versions(name).filter(within("updated_at", after, until))
        return changed_df.select(
            alias_columns(table_name=name, row_key=row_key(TABLES[name].key))
        )

    return union_by_name(
        map_concurrently(spark, TRANSACTIONAL_TABLES, get_changed_keys).values()
    ).distinct()


def storefront_order_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each exported order, using the schema of the orders change feed."""
    return Timeline(Export(spark, folder)).versions("orders")


def storefront_feeds(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the export as change feeds and return each feed's insert count, update count and time range."""
    feeds = write_feeds(Export(spark, folder), output)
    timestamp_dfs = [
        feeds.versions(name).select(
            "created_at", "updated_at", *alias_columns(table_name=name)
        )
        for name in TABLES
    ]
    metrics = alias_columns(
        inserts=count_if(col("updated_at") == col("created_at")),
        updates=count_if(col("updated_at") > col("created_at")),
        first_change_at=F.min("updated_at"),
        last_change_at=F.max("updated_at"),
    )
    return (
        union_by_name([*timestamp_dfs, labels(spark, "table_name", TABLES)])
        .groupBy("table_name")
        .agg(*metrics)
    )


def storefront_star_schema(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Build and publish the storefront's ten marts in the warehouse at `root`, and return their totals."""
    return build_star_schema(spark, write_feeds(Export(spark, folder)).folder, root)
