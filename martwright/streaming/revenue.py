"""Incrementally maintain monthly revenue from the order and item streams."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, when
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.numbers import total
from martwright.functions.times import month_of
from martwright.models.rules import in_calendar, is_valid_sale, item_revenue
from martwright.operators.frames import explode_rows, alias_columns, union_by_name
from martwright.operators.skew import lookup_join
from martwright.session import materialize, run_concurrently
from martwright.sources.warehouse import Run, Warehouse
from martwright.streaming.feeds import maintain_table

LIVE_REVENUE = "live_revenue"
# The state needed to retract a contribution later: the month of each order and the revenue of each item.
LEDGER = "live_revenue_ledger"
LEDGER_KEY = ["order_id", "line"]


def _ledger_before_and_after(run: Run, batch: DataFrame) -> DataFrame:
    """Return every ledger line of the batch's orders, with its values before and after applying the batch."""
    versions = [batch.withColumn("is_stored", lit(False))]
    if LEDGER in run:
        stored_lines = lookup_join(
            run.written(LEDGER),
            batch.select("order_id").distinct(),
            "order_id",
            "left_semi",
        )
        versions.append(stored_lines.withColumn("is_stored", lit(True)))
    stored_updated_at = when(col("is_stored"), col("updated_at"))
    old_values = {
        f"old_{name}": max_by(name, stored_updated_at)
        for name in ("month", "revenue", "updated_at")
    }
    new_values = {
        name: max_by(name, "updated_at") for name in ("month", "revenue", "updated_at")
    }
    return (
        union_by_name(versions)
        .groupBy(LEDGER_KEY)
        .agg(*alias_columns(**old_values, **new_values))
    )


def _apply_summary_deltas(run: Run, ledger_lines: DataFrame) -> DataFrame:
    """Return the monthly summary with each affected order's old contribution retracted and its new one added."""
    orders = ledger_lines.groupBy("order_id").agg(
        *alias_columns(old_month=F.max("old_month"), old_revenue=total("old_revenue")),
        *alias_columns(month=F.max("month"), revenue=total("revenue")),
    )
    retraction = {
        "month": col("old_month"),
        "orders": -1,
        "revenue": -col("old_revenue"),
    }
    addition = {"month": col("month"), "orders": 1, "revenue": col("revenue")}
    contributions = [
        orders.select(explode_rows([retraction, addition])).dropna(subset=["month"])
    ]
    if LIVE_REVENUE in run:
        contributions.append(run.read(LIVE_REVENUE))
    monthly_totals = (
        union_by_name(contributions)
        .groupBy("month")
        .agg(*alias_columns(orders=F.sum("orders"), revenue=total("revenue")))
    )
    return monthly_totals.filter("orders > 0")


def apply_changes(run: Run, batch: DataFrame) -> None:
    """Apply a batch to the ledger and the summary. Idempotent, as a replayed batch retracts exactly what it adds."""
    ledger_lines = materialize(_ledger_before_and_after(run, batch), "lines")
    changed_lines = ledger_lines.filter(
        "updated_at IS DISTINCT FROM old_updated_at"
    ).select(batch.columns)
    run_concurrently(
        run.spark,
        lambda: run.merge(LEDGER, changed_lines, LEDGER_KEY),
        lambda: run.replace(
            LIVE_REVENUE, _apply_summary_deltas(run, ledger_lines), ["month"]
        ),
    )


def maintain_revenue(
    orders: DataFrame,
    items: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain the `live_revenue` table. An item is included once its order has arrived, however late that is."""
    is_eligible = is_valid_sale() & in_calendar(warehouse.spark, "purchased_at")
    order_columns = alias_columns(
        line="order", month=when(is_eligible, month_of("purchased_at"))
    )
    item_columns = alias_columns(
        line=col("order_item_id").cast("string"), revenue=item_revenue()
    )
    changes = union_by_name(
        [
            orders.select("order_id", "updated_at", *order_columns),
            items.select("order_id", "updated_at", *item_columns),
        ]
    )
    return maintain_table(changes, warehouse, LIVE_REVENUE, apply_changes, every)
