"""Freshness checks that warn when a source table stops receiving rows."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, sequence, when

from martwright.functions.times import (
    timestamp_ntz_literal,
    seconds_between,
    tick_index,
)
from martwright.models.inputs import raw_table
from martwright.operators.frames import labels, alias_columns, union_by_name
from martwright.quality.checks import PASS, WARN
from martwright.sources.feeds import Feeds
from martwright.sources.tables import TABLES
from martwright.sources.warehouse import Commit

MAX_AGE = timedelta(hours=24)
# The category translation table is nearly static, so a lack of new rows does not mean it is stale.
MONITORED_TABLES = tuple(name for name in TABLES if name != "category_translation")


def compute_freshness(
    read_load_times: Callable[[str], DataFrame],
    first_check: datetime,
    last_check: datetime,
    interval: timedelta = timedelta(days=1),
    max_age: timedelta = MAX_AGE,
) -> DataFrame:
    """Return the age and freshness status of each monitored table at regular check times.

    `read_load_times` returns a single-column DataFrame of load timestamps for a table. Rows are first
    aggregated to the latest load per interval, so the window runs over checks rather than individual rows.
    """
    origin = timestamp_ntz_literal(first_check - interval)
    num_checks = (last_check - first_check) // interval + 1
    loads = union_by_name(
        read_load_times(name).toDF("loaded_at").withColumn("table_name", lit(name))
        for name in MONITORED_TABLES
    )
    schedule = labels(loads.sparkSession, "table_name", MONITORED_TABLES).withColumn(
        "check_no", explode(sequence(lit(1), lit(num_checks)))
    )
    latest_loads = (
        union_by_name(
            [
                loads.withColumn("check_no", tick_index("loaded_at", origin, interval)),
                schedule,
            ]
        )
        .filter(col("check_no") <= num_checks)
        .groupBy("table_name", "check_no")
        .agg(F.max("loaded_at").alias("loaded_at"))
    )
    last_loaded_at = F.max("loaded_at").over(
        Window.partitionBy("table_name").orderBy("check_no")
    )
    age = seconds_between("last_loaded_at", "checked_at")
    status = when(age <= int(max_age.total_seconds()), PASS).otherwise(WARN)
    checked_at = origin + lit(interval) * col("check_no")
    checks = latest_loads.select(
        "table_name",
        *alias_columns(checked_at=checked_at, last_loaded_at=last_loaded_at),
    )
    return checks.withColumns(
        {"age_seconds": floor(age).cast("long"), "status": status}
    )


def raw_freshness(
    commit: Commit, now: datetime, max_age: timedelta = MAX_AGE
) -> DataFrame:
    """Return the freshness of each monitored raw table as of `now`."""
    return compute_freshness(
        lambda name: commit.written(raw_table(name)).select("loaded_at"),
        now,
        now,
        max_age=max_age,
    )


def source_freshness(
    spark: SparkSession,
    folder: str,
    first_check: datetime = datetime(2016, 9, 1),
    last_check: datetime = datetime(2019, 1, 1),
) -> DataFrame:
    """Simulate a daily freshness check of the feeds, based on their commit timestamps."""
    feeds = Feeds(spark, folder)
    return compute_freshness(
        lambda name: feeds.versions(name).select("committed_at"),
        first_check,
        last_check,
    )
