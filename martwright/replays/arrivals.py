"""Analyze how commit timing affects incremental loads. These functions read the feeds once and write nothing."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, get, greatest, when

from martwright.functions.keys import key_parts, concat_key_parts
from martwright.functions.times import timestamp_ntz_literal, within
from martwright.operators.frames import explode_rows, alias_columns, union_by_name
from martwright.quality.reconcile import MISSING, STALE
from martwright.replays.schedule import BATCH_CUTOFFS, LOAD_START_TIMES
from martwright.sources.feeds import LOOKBACK, Feeds, LoadWindow
from martwright.sources.tables import TABLES


def _max_updated_at_per_view(
    feeds: Feeds, tables: Collection[str], view_filters: Sequence[Column]
) -> DataFrame:
    """Return a `stamps` array per key: the max `updated_at` under each of `view_filters`, then the overall max."""
    versions = union_by_name(
        feeds.versions(name).select(
            "updated_at",
            "committed_at",
            *alias_columns(table_name=name, key=key_parts(table.key)),
        )
        for name, table in TABLES.items()
        if name in tables
    )
    max_timestamps = [
        *(F.max(when(condition, col("updated_at"))) for condition in view_filters),
        F.max("updated_at"),
    ]
    return versions.groupBy("table_name", "key").agg(
        array(*max_timestamps).alias("stamps")
    )


def _classify_load_outcome(
    start_times: Sequence[datetime], lookback: timedelta
) -> Column:
    """Classify a key as missing, stale or ok after loads at `start_times` by comparing its loaded and final versions."""
    loaded_version = timestamp_ntz_literal(None)
    watermark = None
    for i, start_time in enumerate(start_times):
        window = LoadWindow.after(watermark, start_time, lookback)
        visible_version = col("stamps")[i]
        loaded_version = greatest(
            loaded_version,
            when(within(visible_version, window.lower, window.cutoff), visible_version),
        )
        watermark = window.cutoff
    return (
        when(loaded_version.isNull(), MISSING)
        .when(loaded_version != col("stamps")[len(start_times)], STALE)
        .otherwise("ok")
    )


def late_commit_audit(
    spark: SparkSession,
    folder: str,
    start_times: Sequence[datetime] = LOAD_START_TIMES,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Return the keys left missing or stale by watermark loads at `start_times`, with and without a lookback."""
    view_filters = [
        col("committed_at") <= timestamp_ntz_literal(start_time)
        for start_time in start_times
    ]
    outcomes = alias_columns(
        without_lookback=_classify_load_outcome(start_times, timedelta(0)),
        with_lookback=_classify_load_outcome(start_times, lookback),
    )
    return (
        _max_updated_at_per_view(Feeds(spark, folder), TABLES, view_filters)
        .select("table_name", concat_key_parts("key").alias("row_key"), *outcomes)
        .filter("without_lookback != 'ok' OR with_lookback != 'ok'")
    )


def changed_order_keys(
    spark: SparkSession, folder: str, cutoffs: Sequence[datetime] = BATCH_CUTOFFS
) -> DataFrame:
    """Return the orders to recompute per batch: those with a newer version of the order, an item or a payment."""
    table_by_flag = {
        "order_changed": "orders",
        "items_changed": "order_items",
        "payments_changed": "order_payments",
    }
    view_filters = [
        col("committed_at") < timestamp_ntz_literal(cutoff)
        for cutoff in sorted(cutoffs)
    ]
    batch_changes = [
        {
            "load_no": i + 1,
            "advanced": ~get("stamps", i).eqNullSafe(get("stamps", i - 1)),
        }
        for i in range(len(cutoffs) + 1)
    ]
    return (
        _max_updated_at_per_view(
            Feeds(spark, folder), table_by_flag.values(), view_filters
        )
        .select(
            "table_name", col("key")[0].alias("order_id"), explode_rows(batch_changes)
        )
        .filter("advanced")
        .groupBy("load_no", "order_id")
        .agg(
            *(
                bool_or(col("table_name") == table).alias(flag)
                for flag, table in table_by_flag.items()
            )
        )
    )
