"""Maintain the SCD Type 2 address history from the customer change stream, capturing every address change."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from martwright.models.inputs import ADDRESS_COLUMNS
from martwright.operators.frames import union_by_name
from martwright.operators.history import history_from_versions
from martwright.operators.skew import semi_join_filter
from martwright.session import materialize
from martwright.sources.tables import CUSTOMER_UNIQUE_ID
from martwright.sources.warehouse import Commit, RowFilter, Run, Warehouse
from martwright.streaming.feeds import maintain_table

LIVE_ADDRESSES = "live_addresses"
VERSION_KEY = [CUSTOMER_UNIQUE_ID, "updated_at"]


def _read_effective_versions(
    commit: Commit, only: RowFilter | None = None
) -> DataFrame:
    # Invalidated versions remain in the table as tombstones with null validity dates.
    return commit.read(LIVE_ADDRESSES, only).dropna(subset=["valid_from"])


def read_addresses(commit: Commit) -> DataFrame:
    """Return one row per address, with its validity interval."""
    return _read_effective_versions(commit).select(
        CUSTOMER_UNIQUE_ID, "valid_from", "valid_to", *ADDRESS_COLUMNS
    )


def apply_versions(run: Run, batch: DataFrame) -> None:
    """Merge a batch of customer versions into the history, writing only the rows that change.

    A version excluded from the history can never become effective later, whatever else arrives. A
    customer's stored addresses and the batch are therefore enough to rebuild their history.
    """
    versions = batch.select(
        *VERSION_KEY, col("address_updated_at").alias("valid_from"), *ADDRESS_COLUMNS
    )
    if LIVE_ADDRESSES not in run:
        run.replace(
            LIVE_ADDRESSES,
            history_from_versions(
                versions, CUSTOMER_UNIQUE_ID, "updated_at", "valid_from"
            ),
            VERSION_KEY,
        )
        return

    old_history = materialize(
        _read_effective_versions(
            run, only=semi_join_filter(versions.select(CUSTOMER_UNIQUE_ID).distinct())
        ),
        "addresses",
    )
    new_history = history_from_versions(
        union_by_name([versions, old_history.drop("valid_to")]),
        CUSTOMER_UNIQUE_ID,
        "updated_at",
        "valid_from",
    )
    interval = struct("valid_from", "valid_to")
    joined_df = new_history.join(
        old_history.select(*VERSION_KEY, interval.alias("stored")), VERSION_KEY, "full"
    )
    run.merge(
        LIVE_ADDRESSES,
        joined_df.filter(~interval.eqNullSafe(col("stored"))).drop("stored"),
        VERSION_KEY,
    )


def maintain_addresses(
    stream: DataFrame, warehouse: Warehouse, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain the `live_addresses` table. A late-arriving version may split or invalidate existing rows."""
    return maintain_table(stream, warehouse, LIVE_ADDRESSES, apply_versions, every)
