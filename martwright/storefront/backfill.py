"""Backfill an orders table from the export's history, one fixed interval (tick) at a time."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    lit,
    posexplode,
)

from martwright.functions.times import day_of, timestamp_ntz_literal, tick_index
from martwright.operators.frames import alias_columns
from martwright.session import new_scratch_path
from martwright.sources.files import Folder
from martwright.sources.tables import TIME
from martwright.sources.warehouse import Run, Warehouse
from martwright.storefront.conform import typed_orders
from martwright.storefront.export import Export
from martwright.storefront.lifecycle import REACH_TIMES, order_state, with_reach_times

BACKFILL_TABLE = "backfilled_orders"
TICK = timedelta(days=30)


def tick_changes(
    orders_df: DataFrame, origin: datetime | None, step: timedelta
) -> DataFrame:
    """Return each order's state at the end of every tick (`last_tick`) in which it reached a stage."""
    ticks = array_distinct(
        array_compact(
            array(
                *(
                    tick_index(time_col, timestamp_ntz_literal(origin), step)
                    for time_col in REACH_TIMES
                )
            )
        )
    )
    purchased_df = with_reach_times(
        orders_df.dropna(subset=["purchased_at"])
    ).withColumn("ticks", ticks)
    return purchased_df.select(
        "*", posexplode("ticks").alias("earlier", "tick")
    ).select(
        "order_id",
        *order_state(timestamp_ntz_literal(origin) + lit(step) * col("tick")),
        *alias_columns(
            first_tick=col("ticks")[0], last_tick=col("tick"), writes=col("earlier") + 1
        ),
    )


def _new_backfill_state(orders_df: DataFrame, step: timedelta) -> dict:
    origin = orders_df.agg(day_of(F.min("purchased_at")).cast(TIME)).first()[0]
    return {
        "origin": origin and origin.isoformat(),
        "seconds": step.total_seconds(),
        "tick": 0,
    }


def backfill(
    run: Run, orders_df: DataFrame, step: timedelta = TICK, max_ticks: int | None = None
) -> None:
    """Merge order changes one tick at a time, committing each tick atomically with its checkpoint.

    A backfill that is interrupted or limited by `max_ticks` resumes from the checkpoint with its original
    step. The export is read once and partitioned by tick, so each tick reads only its own rows.
    """
    checkpoint = run.state.get(BACKFILL_TABLE) or _new_backfill_state(orders_df, step)
    origin = checkpoint["origin"] and datetime.fromisoformat(checkpoint["origin"])
    all_changes_df = tick_changes(
        orders_df, origin, timedelta(seconds=checkpoint["seconds"])
    )
    pending_df = all_changes_df.filter(col("last_tick") > checkpoint["tick"])

    folder = new_scratch_path(run.spark, "ticks")
    pending_df.withColumn("tick", col("last_tick")).hint(
        "rebalance", "tick"
    ).write.partitionBy("tick").parquet(folder)
    pending_ticks = sorted(
        int(name.removeprefix("tick="))
        for name in Folder(run.spark, folder).names("tick=*")
    )
    for tick in pending_ticks[:max_ticks]:
        run.merge(
            BACKFILL_TABLE,
            run.spark.read.schema(pending_df.schema).parquet(f"{folder}/tick={tick}"),
            ["order_id"],
        )
        run.state[BACKFILL_TABLE] = {**checkpoint, "tick": tick}
        run.commit()
    if BACKFILL_TABLE not in run:
        run.replace(BACKFILL_TABLE, pending_df.limit(0), ["order_id"])
        run.commit()


def backfill_in_ticks(
    spark: SparkSession, folder: str, step: timedelta = TICK, root: str | None = None
) -> DataFrame:
    """Backfill all exported orders and return each in its final exported state, with the ticks that wrote it."""
    warehouse = Warehouse(spark, root)
    with warehouse.run(BACKFILL_TABLE) as run:
        backfill(run, typed_orders(Export(spark, folder)), step)
    return warehouse.read(BACKFILL_TABLE)
