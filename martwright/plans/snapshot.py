"""The periodic snapshot of customer addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from martwright.models.inputs import (
    ADDRESS_COLUMNS,
    SNAPSHOT_TABLE,
    raw_table,
    normalise_address,
)
from martwright.operators.history import snapshot_changes
from martwright.plans.load import require_load
from martwright.sources.tables import CUSTOMER_UNIQUE_ID
from martwright.sources.warehouse import Run

PROGRESS_KEY = f"source_of_{SNAPSHOT_TABLE}"


def snapshot_customers(
    run: Run, customers: DataFrame, snapshot_no: int, are_few: bool = False
) -> int:
    """Merge `customers` (one row per customer) into the SCD Type 2 address history; return the number of rows written.

    Versions take effect at `address_updated_at`, the time of the purchase that introduced the address,
    so they align with orders. If an address changes twice between snapshots, only the second change is
    captured. The old version is closed and the new one inserted in a single write, and repeating a
    snapshot writes nothing. Set `are_few` for small batches to read only the history of `customers`.
    """
    current = customers.select(
        CUSTOMER_UNIQUE_ID,
        *ADDRESS_COLUMNS,
        "address_updated_at",
        lit(snapshot_no).alias("snapshot_no"),
    )
    history = None
    if SNAPSHOT_TABLE in run:
        history = (
            run.rows_of(SNAPSHOT_TABLE, customers.select(CUSTOMER_UNIQUE_ID))
            if are_few
            else run.read(SNAPSHOT_TABLE)
        )
    changes = snapshot_changes(
        history, normalise_address(current), CUSTOMER_UNIQUE_ID, "address_updated_at"
    )
    rows_written = run.merge(
        SNAPSHOT_TABLE, changes, [CUSTOMER_UNIQUE_ID, "valid_from"]
    )
    run.list_replaced(SNAPSHOT_TABLE)
    return rows_written


def snapshot_raw_customers(run: Run) -> int:
    """Snapshot the raw customers loaded since the last snapshot, commit, and return the number of rows written."""
    load = require_load(run)
    customers_table = raw_table("customers")
    changed_customers = run.changes(
        customers_table, since=run.state.get(PROGRESS_KEY, 0)
    )
    rows_written = snapshot_customers(
        run, changed_customers, load.load_no, are_few=True
    )
    run.state[PROGRESS_KEY] = run.version(customers_table)
    run.commit()
    return rows_written
