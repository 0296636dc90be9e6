"""Deduplication and version selection for keyed records."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, row_number


def _first_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Column
) -> DataFrame:
    # Spark optimizes this filter into a window group limit before and after the shuffle, so each task
    # shuffles at most one row per key, regardless of how many versions or duplicates the key has.
    row_num = row_number().over(Window.partitionBy(*key_columns).orderBy(order_by))
    return df.withColumn("_place", row_num).filter("_place = 1").drop("_place")


def latest_per_key(
    df: DataFrame, key_columns: Sequence[str], version_column: str
) -> DataFrame:
    """Return the row with the highest `version_column` value for each key."""
    return _first_per_key(df, key_columns, desc(version_column))


def earliest_per_key(
    df: DataFrame, key_columns: Sequence[str], version_column: str
) -> DataFrame:
    """Return the row with the lowest `version_column` value for each key."""
    return _first_per_key(df, key_columns, asc(version_column))


def drop_exact_duplicates(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate by key, assuming that rows with the same key are identical."""
    return _first_per_key(df, key_columns, col(key_columns[0]))


def drop_superseded(
    df: DataFrame, updates: DataFrame, key_columns: Sequence[str], version_column: str
) -> DataFrame:
    """Drop rows that have a newer version in `updates`, which should contain at most a few versions per key.

    Only the key and version columns of `updates` are read. If they are broadcast, `df` is not shuffled.
    """
    update_versions = updates.selectExpr(
        *(f"{name} AS _later_{name}" for name in (*key_columns, version_column))
    )
    conditions = [
        *(f"{name} = _later_{name}" for name in key_columns),
        f"{version_column} < _later_{version_column}",
    ]
    return df.join(update_versions, expr(" AND ".join(conditions)), "left_anti")


def batch_key_filter(
    batch: DataFrame, key_columns: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a semi-join filter that keeps rows whose full key appears at least once in `batch`."""
    return lambda df: df.join(
        batch.select(*key_columns).distinct(), list(key_columns), "left_semi"
    )


def flag_newer(
    incoming: DataFrame,
    existing: DataFrame,
    key_columns: Sequence[str],
    version_column: str,
) -> DataFrame:
    """Add `is_newer`, which is true if an incoming row's key is new or all its existing versions are strictly older.

    Writing only those rows makes a load idempotent and tolerant of out-of-order data.
    """
    max_versions = existing.groupBy(*key_columns).agg(
        F.max(version_column).alias("_held")
    )
    is_newer = f"_held IS NULL OR {version_column} > _held AS is_newer"
    return incoming.join(max_versions, list(key_columns), "left").selectExpr(
        *incoming.columns, is_newer
    )
