"""Acceptance run that replays the scheduled refresh over the full history of the feeds."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest

from martwright.operators.frames import union_by_name
from martwright.plans.build import update_marts
from martwright.plans.load import last_load
from martwright.plans.refresh import RefreshResult, refresh
from martwright.quality.equivalence import require_equal_marts
from martwright.sources.feeds import SAFETY_LAG, Feeds
from martwright.sources.tables import TABLES
from martwright.sources.warehouse import Warehouse

STEP = timedelta(days=30)


def refresh_times(feeds: Feeds, step: timedelta = STEP) -> list[datetime]:
    """Return start times `step` apart, from one step after the first change until a load would include the last."""
    if step <= timedelta(0):
        raise ValueError("the step must be positive")
    changed_at = greatest("updated_at", "committed_at").alias("changed_at")
    changes = union_by_name(feeds.versions(name).select(changed_at) for name in TABLES)
    first_change, last_change = changes.agg(
        F.min("changed_at"), F.max("changed_at")
    ).first()
    num_steps = (
        (last_change + SAFETY_LAG - first_change) // step + 1 if first_change else 0
    )
    return [first_change + step * i for i in range(1, num_steps + 1)]


def refresh_in_steps(
    warehouse: Warehouse, feeds: Feeds, step: timedelta = STEP
) -> Iterator[RefreshResult]:
    """Run a refresh at each step and yield its result. An interrupted replay resumes from its latest refresh."""
    latest_load = last_load(warehouse.latest())
    for start_time in refresh_times(feeds, step):
        if latest_load is None or start_time >= latest_load.started_at:
            yield refresh(warehouse, feeds, start_time)


def verify_marts(warehouse: Warehouse) -> DataFrame:
    """Rebuild the marts from raw and raise `MartsDifferError` if they differ from the incrementally updated marts."""
    with warehouse.run() as run:
        update_marts(run)
        incremental_commit = warehouse.latest()
        update_marts(run, full=True)
        rebuild_commit = warehouse.latest()
    return require_equal_marts(incremental=incremental_commit, full=rebuild_commit)
