"""Helpers for comparing a DataFrame with expected rows, or with DuckDB results over the same files."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from decimal import Decimal
from io import StringIO
from math import isclose
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or just the given columns, as a sorted list of tuples."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(found: Iterable[Sequence]) -> list[tuple]:
    """Sort rows column by column, with nulls first."""

    def sort_key(row: tuple) -> list[tuple]:
        return [(value is not None, value) for value in row]

    return sorted(map(tuple, found), key=sort_key)


def measure_shuffle_rows(query: DataFrame) -> list[float]:
    """Run a query and return the row count of each shuffle stage."""
    query.collect()
    with redirect_stdout(StringIO()) as plan:
        query.explain("formatted")
    return [
        float(count)
        for count in re.findall(
            r"ShuffleQueryStage .*rowCount=([^,)]+)", plan.getvalue()
        )
    ]


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'"
            )
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def _values_equal(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float | Decimal):
        return isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected


def assert_same_rows(found: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    found = sort_rows(found)
    expected = sort_rows(expected)
    for found_row, expected_row in zip(found, expected):
        assert len(found_row) == len(expected_row) and all(
            map(_values_equal, found_row, expected_row)
        ), f"found {found_row}, expected {expected_row}"
    assert len(found) == len(
        expected
    ), f"found {len(found)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    columns, expected = run_sql(data_dir, statement)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)
