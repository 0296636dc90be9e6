"""Read change feeds as streams and process them in micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martwright.sources.feeds import feed_schema
from martwright.sources.warehouse import Run, Warehouse

# Lock timeout: how long a batch waits for another stream's batch, or for a refresh, to release the warehouse.
WATERMARK_DELAY = timedelta(hours=6)


def read_feed(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a source table's row versions from the Parquet files that arrive in `landing_dir`."""
    reader = spark.readStream.schema(feed_schema(table_name))
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(landing_dir)


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], None],
    checkpoint_dir: str,
    every: timedelta | None,
) -> StreamingQuery:
    """Call `process_batch` on each micro-batch, at the trigger interval `every` or until all available files are processed.

    Progress is checkpointed in `checkpoint_dir`. The last batch may be replayed after a restart, so
    `process_batch` must be idempotent.
    """
    trigger = (
        {"processingTime": f"{every.total_seconds()} seconds"}
        if every
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(
        lambda batch, _: process_batch(batch)
    ).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**trigger).start()


def maintain_table(
    stream: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    process_batch: Callable[[Run, DataFrame], None],
    every: timedelta | None,
) -> StreamingQuery:
    """Start a query that keeps a warehouse table up to date. Each batch's writes are committed atomically."""

    def commit_batch(batch: DataFrame) -> None:
        with Warehouse(batch.sparkSession, warehouse.root).run(
            f"stream to {table_name}", WATERMARK_DELAY
        ) as run:
            process_batch(run, batch)
            run.commit()

    return start_foreach_batch(
        stream, commit_batch, f"{warehouse.root}/streams/{table_name}", every
    )
