"""Stream order changes into a current-state table and an append-only version log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.times import month_of
from martwright.operators.frames import alias_columns
from martwright.operators.versions import (
    latest_per_key,
    batch_key_filter,
    drop_exact_duplicates,
)
from martwright.sources.feeds import LOOKBACK
from martwright.sources.files import Folder
from martwright.sources.tables import TABLES
from martwright.sources.warehouse import RowFilter, Run, Warehouse
from martwright.streaming.feeds import start_foreach_batch, maintain_table

CURRENT_ORDERS = "current_orders"
VERSION_KEY = ["order_id", "updated_at"]
VERSION_LOG_SCHEMA = (
    "order_id string, updated_at timestamp_ntz, order_status string, committed_at timestamp_ntz,"
    " beyond_lookback boolean, month date"
)


def _merge_candidate_filter(batch: DataFrame, key: Sequence[str]) -> RowFilter:
    """Build a filter for stored rows whose key is in the batch. Files older than the batch's earliest row are pruned."""
    is_recent = col("updated_at") >= batch.agg(F.min("updated_at")).scalar()
    return lambda stored_df: stored_df.filter(is_recent).transform(
        batch_key_filter(batch, key)
    )


def upsert_orders(
    stream: DataFrame, warehouse: Warehouse, every: timedelta | None = None
) -> StreamingQuery:
    """Upsert the latest version of each order into `current_orders`, however late it arrives."""

    def upsert_batch(run: Run, batch: DataFrame) -> None:
        key = ["order_id"]
        run.upsert(
            CURRENT_ORDERS,
            latest_per_key(batch, key, "updated_at"),
            key,
            "updated_at",
            _merge_candidate_filter(batch, key),
        )

    return maintain_table(
        stream.select(*TABLES["orders"].columns, "updated_at"),
        warehouse,
        CURRENT_ORDERS,
        upsert_batch,
        every,
    )


def read_version_log(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema(VERSION_LOG_SCHEMA).parquet(f"{output_dir}/versions")


def log_versions(
    stream: DataFrame,
    output_dir: str,
    lookback: timedelta = LOOKBACK,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append each order version once to `output_dir`, flagging those that a load's lookback window would have missed.

    A watermark would bound the deduplication state by dropping late rows. Instead, the log serves as the
    state: it is partitioned by month, and a batch is deduplicated against only the partitions it touches.
    """

    def append_batch(batch: DataFrame) -> None:
        new_versions = drop_exact_duplicates(batch, VERSION_KEY)
        if Folder(batch.sparkSession, output_dir).has("versions"):
            months = batch.agg(collect_set("month")).first()[0]
            log_df = read_version_log(batch.sparkSession, output_dir).filter(
                col("month").isin(months)
            )
            new_versions = new_versions.join(
                log_df.transform(_merge_candidate_filter(batch, VERSION_KEY)),
                VERSION_KEY,
                "left_anti",
            )
        new_versions.hint("rebalance", "month").write.partitionBy("month").mode(
            "append"
        ).parquet(f"{output_dir}/versions")

    is_late = col("committed_at") - col("updated_at") > lit(lookback)
    derived_columns = alias_columns(
        beyond_lookback=is_late, month=month_of("updated_at")
    )
    versions = stream.select(
        *VERSION_KEY, "order_status", "committed_at", *derived_columns
    )
    return start_foreach_batch(versions, append_batch, f"{output_dir}/progress", every)
