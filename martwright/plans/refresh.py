"""The scheduled refresh: load, snapshot, model, test, reconcile."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from martwright.models.inputs import RawInputs
from martwright.plans.build import publish, update_marts
from martwright.plans.load import Load, last_load, load_changes
from martwright.plans.snapshot import snapshot_raw_customers
from martwright.quality.checks import ERROR, WARN
from martwright.quality.reconcile import CheckResult, reconcile
from martwright.quality.suites import ALL_TESTS, suite_failures
from martwright.sources.feeds import LOOKBACK, SAFETY_LAG, Source
from martwright.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RefreshResult:
    """The outcome of a refresh and any failures. `failed_checks` is None if reconciliation did not run."""

    load: Load
    test_errors: list[str]
    test_warnings: list[str]
    failed_checks: list[CheckResult] | None

    @property
    def status(self) -> str:
        if self.test_errors:
            return "test_failed"
        return "reconcile_failed" if self.failed_checks else "ok"


def refresh(
    warehouse: Warehouse,
    source: Source,
    started_at: datetime | None = None,
    lookback: timedelta = LOOKBACK,
    safety_lag: timedelta = SAFETY_LAG,
) -> RefreshResult:
    """Run the five refresh steps in order while holding the warehouse lock.

    The marts are published only if no error-level test fails. Each step commits separately, so its
    work survives a later failure. To retry an interrupted run, pass the same `started_at`: the retry
    takes over the lock, and completed steps have nothing left to write.
    """
    started_at = started_at or source.now()
    run_name = f"refresh at {started_at}"
    with warehouse.run(run_name) as run:
        load = last_load(run)
        if load is None or load.started_at != started_at:
            load = load_changes(run, source, started_at, lookback, safety_lag)
        snapshot_raw_customers(run)
        star = update_marts(run)

        failures = suite_failures(ALL_TESTS, RawInputs(run), star)
        if failures[ERROR]:
            return RefreshResult(load, failures[ERROR], failures[WARN], None)
        publish(run)
        checks = reconcile(run, source, seen_at=started_at, report_id=run_name)
        return RefreshResult(
            load, [], failures[WARN], [check for check in checks if not check.ok]
        )
