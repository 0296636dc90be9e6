"""Reconcile the raw layer against the source row by row, and the fact tables against raw to the cent."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count_if, inline, isnull, lit, max_by, when

from martwright.functions.keys import key_parts, concat_key_parts
from martwright.functions.numbers import null_to_zero, total
from martwright.functions.times import timestamp_ntz_literal
from martwright.models.inputs import raw_table
from martwright.models.rules import item_revenue
from martwright.models.star import MART_AMOUNT_COLUMNS
from martwright.operators.frames import labels, alias_columns, union_by_name
from martwright.operators.ranking import top_n_per_group
from martwright.operators.totals import table_totals
from martwright.plans.load import require_load
from martwright.session import map_concurrently, materialize, run_concurrently
from martwright.sources.feeds import Source, utc_now
from martwright.sources.tables import TABLES
from martwright.sources.warehouse import Run, Warehouse

MAX_EXAMPLES = 3
MISSING = "missing"
STALE = "stale"
PHANTOM = "phantom"
AMOUNT_EXPRESSIONS = {
    "order_items": item_revenue,
    "order_payments": lambda: col("payment_value"),
}

# Fact table checks: check name -> (metric, source table, target table).
MART_CHECKS = {
    "orders": ("row_count", "orders", "fct_orders"),
    "order_items": ("row_count", "order_items", "fct_order_items"),
    "reviews": ("row_count", "order_reviews", "fct_reviews"),
    "item_revenue": ("amount", "order_items", "fct_order_items"),
    "order_revenue": ("amount", "fct_order_items", "fct_orders"),
    "payments": ("amount", "order_payments", "fct_payments"),
}
LOG_SCHEMA = (
    "report_id string, watermark timestamp_ntz, report_ok boolean, checks array<struct<table_name string,"
    " check_name string, source_value decimal(22,2), target_value decimal(22,2), ok boolean, examples array<string>>>,"
    " run_at timestamp_ntz"
)

TableReader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class CheckResult:
    table_name: str
    check_name: str
    source_value: Decimal | int
    target_value: Decimal | int
    examples: Sequence[str] = ()

    @property
    def ok(self) -> bool:
        return self.source_value == self.target_value

    def to_entry(self) -> dict:
        string_values = {
            "source_value": str(self.source_value),
            "target_value": str(self.target_value),
        }
        return asdict(self) | string_values | {"ok": self.ok}


def _pair_source_and_raw_keys(
    spark: SparkSession, read_source: TableReader, read_raw: TableReader
) -> DataFrame:
    """Return one row per table and key found in the source or raw. All tables and both sides share one shuffle."""

    def union_source_and_raw(name: str) -> DataFrame:
        amount = (
            AMOUNT_EXPRESSIONS[name]() if name in AMOUNT_EXPRESSIONS else lit(None)
        ).cast("decimal(13,2)")
        common_columns = alias_columns(
            table_name=name, key=key_parts(TABLES[name].key), amount=amount
        )
        source_df = read_source(name).select(
            *common_columns, "created_at", "updated_at"
        )
        return union_by_name(
            [source_df, read_raw(name).select(*common_columns, "src_updated_at")]
        )

    aggregations = alias_columns(
        created_at=max_by("created_at", "updated_at"),
        source_version=F.max("updated_at"),
        raw_version=F.max("src_updated_at"),
        source_amount=max_by("amount", "updated_at"),
        raw_amount=max_by("amount", "src_updated_at"),
    )
    return (
        union_by_name(map_concurrently(spark, TABLES, union_source_and_raw).values())
        .groupBy("table_name", "key")
        .agg(*aggregations)
    )


def _classify_keys(
    spark: SparkSession,
    read_source: TableReader,
    read_raw: TableReader,
    watermark: datetime,
) -> DataFrame:
    """Return counts and amounts, with one row per key that has a `problem` and one per table for all valid keys.

    A source row updated after the watermark is expected to be ahead of raw, so it is only checked for presence.
    """
    is_expected = col("created_at") <= timestamp_ntz_literal(watermark)
    unchanged_since_watermark = col("source_version") <= timestamp_ntz_literal(
        watermark
    )
    problem = (
        when(isnull("source_version"), PHANTOM)
        .when(is_expected & isnull("raw_version"), MISSING)
        .when(
            unchanged_since_watermark & (col("raw_version") != col("source_version")),
            STALE,
        )
    )
    expected_amount = total(when(is_expected, col("source_amount")))
    aggregations = alias_columns(
        due=count_if(is_expected),
        source_amount=expected_amount,
        raw_amount=total("raw_amount"),
    )
    classified_keys = (
        _pair_source_and_raw_keys(spark, read_source, read_raw)
        .groupBy(
            "table_name",
            *alias_columns(
                problem=problem, offender=when(problem.isNotNull(), col("key"))
            ),
        )
        .agg(*aggregations)
    )
    return materialize(
        classified_keys.withColumn("row_key", concat_key_parts("offender")).drop(
            "offender"
        ),
        "verdicts",
    )


def find_discrepancies(
    spark: SparkSession,
    read_source: TableReader,
    read_raw: TableReader,
    watermark: datetime = datetime.max,
) -> DataFrame:
    """Return the missing, stale and phantom (raw-only) keys, and any amount difference as `gap` (source minus raw)."""
    classified_keys = _classify_keys(spark, read_source, read_raw, watermark)
    amount_diffs = classified_keys.groupBy("table_name").agg(
        total(col("source_amount") - col("raw_amount")).alias("gap")
    )
    mismatched_keys = classified_keys.filter("problem IS NOT NULL").select(
        "table_name", "problem", "row_key"
    )
    return union_by_name(
        [
            mismatched_keys,
            amount_diffs.filter("gap != 0").withColumn("problem", lit("amount")),
        ]
    )


def run_source_checks(
    spark: SparkSession,
    read_source: TableReader,
    read_raw: TableReader,
    watermark: datetime,
) -> list[CheckResult]:
    """Run the 26 source-to-raw checks: missing, stale and phantom rows per table, plus two amount totals."""
    classified_keys = _classify_keys(spark, read_source, read_raw, watermark)
    counts = {
        problem: count_if(col("problem") == problem)
        for problem in (MISSING, STALE, PHANTOM)
    }
    amounts = {column: total(column) for column in ("source_amount", "raw_amount")}
    per_table = union_by_name(
        [classified_keys, labels(spark, "table_name", TABLES)]
    ).groupBy("table_name")
    metrics_df = per_table.agg(
        *alias_columns(**counts, **amounts, due=null_to_zero(F.sum("due")))
    )
    examples_df = top_n_per_group(
        classified_keys,
        MAX_EXAMPLES,
        [asc("row_key")],
        within=["table_name", "problem"],
    )
    # Safe to collect: one metrics row per table, and at most three examples per table and problem.
    table_metrics, examples = run_concurrently(
        spark, metrics_df.collect, examples_df.collect
    )

    def get_example_keys(name: str, problem: str) -> list[str]:
        return sorted(
            row.row_key
            for row in examples
            if (row.table_name, row.problem) == (name, problem)
        )

    checks = []
    for metrics in sorted(table_metrics):
        name = metrics.table_name
        checks += [
            CheckResult(
                name,
                MISSING,
                metrics.due,
                metrics.due - metrics.missing,
                get_example_keys(name, MISSING),
            ),
            CheckResult(name, STALE, 0, metrics.stale, get_example_keys(name, STALE)),
            CheckResult(name, PHANTOM, 0, metrics.phantom),
        ]
        if name in AMOUNT_EXPRESSIONS:
            checks.append(
                CheckResult(name, "amount", metrics.source_amount, metrics.raw_amount)
            )
    return checks


def run_mart_checks(read_raw: TableReader, marts: TableReader) -> list[CheckResult]:
    """Run the six checks of the fact tables against raw. Each table is scanned once for its row count and total."""
    table_names = {
        table for _, *table_pair in MART_CHECKS.values() for table in table_pair
    }
    tables = {
        name: read_raw(name) if name in TABLES else marts(name)
        for name in sorted(table_names)
    }
    amounts = MART_AMOUNT_COLUMNS | {
        name: amount() for name, amount in AMOUNT_EXPRESSIONS.items()
    }
    metrics = {row.label: row for row in table_totals(tables, amounts).collect()}
    return [
        CheckResult(target, name, metrics[source][metric], metrics[target][metric])
        for name, (metric, source, target) in MART_CHECKS.items()
    ]


def log_report(
    run: Run,
    checks: Sequence[CheckResult],
    watermark: datetime | None,
    report_id: str | None = None,
) -> None:
    """Append the check results and overall status to the log, unless the latest report has the same `report_id`."""
    report_id = report_id or uuid.uuid4().hex
    if run.state.get("last_report") != report_id:
        run.state.update(last_report=report_id, last_report_commit=run.number + 1)
        report = {
            "report_id": report_id,
            "run_at": utc_now().isoformat(),
            "watermark": watermark and watermark.isoformat(),
            "report_ok": all(check.ok for check in checks),
            "checks": [check.to_entry() for check in checks],
        }
        run.commit(reconciliation=report)


def read_reconcile_log(
    warehouse: Warehouse, commit_number: int | None = None
) -> DataFrame:
    """Read all reconciliation reports, or the report of a single commit, with one row per check."""
    reports = warehouse.log("reconciliation", LOG_SCHEMA, commit_number)
    return reports.select(
        "report_id", "run_at", "watermark", "report_ok", inline("checks")
    )


def read_latest_report(warehouse: Warehouse) -> DataFrame:
    """Return the check results of the latest report, or an empty DataFrame if there is none."""
    latest_report = read_reconcile_log(
        warehouse, warehouse.latest().state.get("last_report_commit")
    )
    return latest_report.drop("report_id", "run_at", "watermark", "report_ok")


def reconcile(
    run: Run,
    source: Source,
    seen_at: datetime | None = None,
    marts: bool = True,
    report_id: str | None = None,
) -> list[CheckResult]:
    """Reconcile raw against the source at the latest load's watermark and, if `marts` is set, the facts against raw.

    The source is read as of `seen_at` if given, otherwise in its current state. The report is logged.
    """
    load = require_load(run)

    def read_raw(name: str) -> DataFrame:
        return run.read(raw_table(name))

    source_checks, mart_checks = run_concurrently(
        run.spark,
        lambda: run_source_checks(
            run.spark,
            lambda name: source.versions(name, seen_at),
            read_raw,
            load.watermark_to,
        ),
        lambda: run_mart_checks(read_raw, run.read) if marts else [],
    )
    log_report(run, [*source_checks, *mart_checks], load.watermark_to, report_id)
    return [*source_checks, *mart_checks]
