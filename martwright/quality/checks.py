"""Data quality tests. A suite scans each model once and shuffles once, regardless of the number of tests."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    split,
    transform,
    when,
)

from martwright.functions.keys import SEPARATOR
from martwright.operators.frames import literal_rows, union_by_name
from martwright.session import map_concurrently

ERROR, WARN, PASS = "error", "warn", "pass"

_RULES = "_rules"

ModelReader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class RowRule:
    """Check that no row of the model matches the SQL condition `offends`."""

    model: str
    offends: str


@dataclass(frozen=True)
class UniqueKey:
    """Check that `columns` form a unique key of the model. Rows with a null in any key column are ignored."""

    model: str
    columns: Sequence[str]


@dataclass(frozen=True)
class ForeignKey:
    """Check that each non-null value of the model's `column` exists in `parent_column` of `parent`."""

    model: str
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class Assertion:
    """Check that the SQL expression `failures` is 0 for every row of `query`. A shared query runs only once."""

    model: str
    query: Callable[[ModelReader], DataFrame]
    failures: str = "1"


@dataclass(frozen=True)
class DataTest:
    test: str
    column_name: str | None
    check: RowRule | UniqueKey | ForeignKey | Assertion
    severity: str = ERROR

    @property
    def name(self) -> str:
        """The test name as reported by `failed_tests`."""
        return " ".join(
            part
            for part in (self.check.model, self.test, self.column_name)
            if part is not None
        )


class _ValueCountPlan:
    """Compiles row rules, unique keys and foreign keys into a single value-count aggregation.

    A `subject` is a value domain, such as order IDs. Its slot 0 counts rows that have a value as their key,
    and each further slot counts rows that reference it. A unique key fails when slot 0 counts multiple rows,
    and a foreign key fails when a referenced value has none. A model's row rules share one subject: a failing
    row references the list of its violated rule indices, which never appears in slot 0. A valid row therefore
    produces just one entry, regardless of the number of rules.
    """

    def __init__(self, checks: Mapping[str, RowRule | UniqueKey | ForeignKey]):
        # Maps each subject to the check label for each of its slots.
        self.labels: dict[tuple, list[str | None]] = {}
        # Maps each model to the SQL expressions for the value its rows emit per (subject, slot).
        self.values: dict[str, dict[tuple[int, int], list[str]]] = defaultdict(dict)
        self.rules = [
            label for label, check in checks.items() if isinstance(check, RowRule)
        ]
        rule_exprs_by_model = defaultdict(list)
        for label, check in checks.items():
            match check:
                case UniqueKey(model, columns):
                    self.labels[self._own(model, columns)][0] = label
                case ForeignKey(model, column, parent, parent_column):
                    self._claim(
                        model, column, self._own(parent, [parent_column]), label
                    )
                case RowRule(model, condition):
                    rule_exprs_by_model[model].append(
                        f"if({condition}, '{self.rules.index(label)}', NULL)"
                    )
        for model, rule_exprs in rule_exprs_by_model.items():
            self._claim(
                model,
                f"nullif(concat_ws(' ', {', '.join(rule_exprs)}), '')",
                (model,),
                _RULES,
            )
        max_key_columns = max(
            (
                len(check.columns)
                for check in checks.values()
                if isinstance(check, UniqueKey)
            ),
            default=1,
        )
        self.parts = [f"part_{index}" for index in range(max_key_columns)]

    def _number(self, subject: tuple) -> int:
        self.labels.setdefault(subject, [None])
        return list(self.labels).index(subject)

    def _own(self, model: str, columns: Sequence[str]) -> tuple:
        subject = (model, *columns)
        all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
        self.values[model][self._number(subject), 0] = [
            f"if({all_not_null}, {columns[0]}, NULL)",
            *columns[1:],
        ]
        return subject

    def _claim(self, model: str, value_expr: str, subject: tuple, label: str) -> None:
        self.values[model][self._number(subject), len(self.labels[subject])] = [
            value_expr
        ]
        self.labels[subject].append(label)

    def entries(self, model: str) -> str:
        """Return a SQL expression that unpivots each model row into one (subject, slot, value parts) row per value."""
        stack_args = []
        for (subject, slot), value_exprs in self.values[model].items():
            padded_exprs = value_exprs + ["NULL"] * (len(self.parts) - len(value_exprs))
            stack_args += [
                str(subject),
                str(slot),
                *(f"string({expr})" for expr in padded_exprs),
            ]
        return f"stack({len(self.values[model])}, {', '.join(stack_args)}) AS (subject, slot, {', '.join(self.parts)})"

    def offending_rows(self) -> Column:
        """Return an aggregate expression that counts the violating rows in each slot for one value."""
        key_count, *reference_counts = (
            count_if(col("slot") == slot)
            for slot in range(max(map(len, self.labels.values())))
        )
        return array(
            when(key_count > 1, key_count),
            *(when(key_count == 0, count) for count in reference_counts),
        )


def find_violations(
    spark: SparkSession,
    read_model: ModelReader,
    checks: Mapping[str, RowRule | UniqueKey | ForeignKey],
) -> DataFrame:
    """Return each violation's check `label`, `value` (pipe-delimited key parts) and row count (`rows`).

    Parent and child rows are matched by aggregation rather than a join, so a skewed parent key with
    many children shuffles only one row per task.
    """
    plan = _ValueCountPlan(checks)
    entries = map_concurrently(
        spark,
        plan.values,
        lambda model: read_model(model).selectExpr(plan.entries(model)),
    )
    label = get(get(lit(list(plan.labels.values())), "subject"), "slot")
    value = concat_ws(SEPARATOR, *plan.parts)
    is_row_rule = label == _RULES
    violated_rules = transform(
        split(value, " "), lambda index: get(lit([*plan.rules, ""]), index.cast("int"))
    )
    return (
        union_by_name(entries.values())
        .dropna(subset=plan.parts[:1])
        .groupBy("subject", *plan.parts)
        .agg(plan.offending_rows().alias("offending"))
        .filter("array_max(offending) > 0")
        .select("*", posexplode("offending").alias("slot", "rows"))
        .filter((col("rows") > 0) & label.isNotNull())
        .select(
            explode(when(is_row_rule, violated_rules).otherwise(array(label))).alias(
                "label"
            ),
            when(is_row_rule, "").otherwise(value).alias("value"),
            "rows",
        )
    )


def _count_failures(
    spark: SparkSession, read_model: ModelReader, checks: Mapping[str, object]
) -> list[DataFrame]:
    """Return DataFrames of (`label`, `failures`) that sum to each check's total failure count."""
    checks_by_query = defaultdict(dict)
    for label, check in checks.items():
        checks_by_query[check.query if isinstance(check, Assertion) else None][
            label
        ] = check

    def count_query_failures(
        query: Callable[[ModelReader], DataFrame] | None,
    ) -> DataFrame:
        if query is None:
            return find_violations(spark, read_model, checks_by_query[None]).selectExpr(
                "label", "rows AS failures"
            )
        stack_args = ", ".join(
            f"'{label}', bigint({check.failures})"
            for label, check in checks_by_query[query].items()
        )
        failure_counts = query(read_model).selectExpr(
            f"stack({len(checks_by_query[query])}, {stack_args}) AS (label, failures)"
        )
        return failure_counts.filter("failures > 0")

    return list(map_concurrently(spark, checks_by_query, count_query_failures).values())


def run_tests(
    spark: SparkSession, tests: Sequence[DataTest], read_model: ModelReader
) -> DataFrame:
    """Return one row per test with its `failures` count and `status`: 'pass', or the test's severity if it failed."""
    metadata_columns = ["model", "test", "column_name", "severity"]
    metadata_rows = [
        (str(index), test.check.model, test.test, test.column_name, test.severity, 0)
        for index, test in enumerate(tests)
    ]
    schema = dict.fromkeys(["label", *metadata_columns], "string") | {
        "failures": "bigint"
    }
    failure_counts = _count_failures(
        spark, read_model, {str(index): test.check for index, test in enumerate(tests)}
    )
    return (
        union_by_name([literal_rows(spark, schema, metadata_rows), *failure_counts])
        .groupBy("label")
        .agg(
            *(F.max(name).alias(name) for name in metadata_columns),
            F.sum("failures").alias("failures"),
        )
        .selectExpr(
            *metadata_columns,
            "failures",
            f"if(failures > 0, severity, '{PASS}') AS status",
        )
    )


def failed_tests(results: DataFrame) -> dict[str, list[str]]:
    """Return the names of the failed tests, grouped by severity."""
    failed_results = results.filter(col("status") != PASS).select(
        "status", concat_ws(" ", "model", "test", "column_name")
    )
    failures = sorted(map(tuple, failed_results.collect()))
    return {
        severity: [name for status, name in failures if status == severity]
        for severity in (ERROR, WARN)
    }
