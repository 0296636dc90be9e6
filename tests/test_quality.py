"""Tests for data quality and reconciliation checks, using deliberately invalid tables to verify that checks can fail."""

from __future__ import annotations

import pytest

from martwright.models.inputs import ADDRESS_COLUMNS, SNAPSHOT_TABLE, FeedInputs
from martwright.models.star import StoredStar
from martwright.operators.frames import literal_rows
from martwright.plans.snapshot import snapshot_customers
from martwright.quality.checks import ForeignKey, UniqueKey, RowRule, find_violations
from martwright.quality.suites import (
    BUSINESS_RULE_TESTS,
    MART_TESTS,
    STAGING_TESTS,
    suite_failures,
    unique_key,
)
from martwright.sources.feeds import Feeds
from martwright.sources.tables import CUSTOMER_UNIQUE_ID
from tests.comparing import rows, measure_shuffle_rows
from tests.worlds import at, make_valid_dataset


@pytest.fixture
def feeds(spark, tmp_path) -> Feeds:
    return Feeds(spark, make_valid_dataset().write(tmp_path / "feeds"))


def test_suites_have_expected_test_counts():
    assert (len(STAGING_TESTS), len(MART_TESTS), len(BUSINESS_RULE_TESTS)) == (
        29,
        47,
        9,
    )


def test_checks_on_same_column_are_independent(spark):
    lines = [
        ("a|b", "c"),
        ("a", "b|c"),
        ("x", "1"),
        ("x", "1"),
        ("x", None),
        ("x", None),
        (None, "1"),
        (None, "1"),
    ]
    tables = {
        "heads": literal_rows(
            spark, {"id": "string"}, [("a",), ("a",), ("a|b",), (None,), (None,)]
        ),
        "lines": literal_rows(spark, {"head": "string", "number": "string"}, lines),
    }
    checks = {
        "head key": UniqueKey("heads", ["id"]),
        "line key": UniqueKey("lines", ["head", "number"]),
        "line head": ForeignKey("lines", "head", "heads", "id"),
        "numbered": RowRule("lines", "number IS NULL"),
        "first": RowRule("lines", "number != '1'"),
        "never": RowRule("heads", "id = 'z'"),
    }
    assert rows(find_violations(spark, tables.__getitem__, checks)) == [
        ("first", "", 2),
        ("head key", "a", 2),
        ("line head", "x", 4),
        ("line key", "x|1", 2),
        ("numbered", "", 2),
    ]


def test_unique_key_fails_on_duplicates_but_not_hash_collisions(spark, feeds):
    tables = {
        "sound": [("x", "1"), ("x", "2")],
        "repeated": [("x", "1"), ("x", "1")],
        "equal_hashes": [("x", None), ("x", None), (None, "x")],
    }
    star = StoredStar(
        lambda name: literal_rows(
            spark, {"head": "string", "number": "string"}, tables[name]
        )
    )
    tests = [
        *(unique_key(name, "head", "number") for name in tables),
        unique_key("sound", "number"),
    ]
    assert suite_failures(tests, FeedInputs(feeds), star) == {
        "error": ["repeated unique key"],
        "warn": [],
    }


def test_snapshot_with_many_new_customers_is_read_without_shuffle(
    spark, warehouse, no_large_broadcasts
):
    address_exprs = [
        *(f"'x' AS {name}" for name in ADDRESS_COLUMNS),
        "timestamp_ntz '2017-01-01' AS address_updated_at",
    ]
    with warehouse.run() as run:
        for run_no, customer_count in enumerate((50, 200), start=1):
            snapshot_customers(
                run,
                spark.range(customer_count).selectExpr(
                    f"string(id) AS {CUSTOMER_UNIQUE_ID}", *address_exprs
                ),
                run_no,
            )
        assert (
            run.read(SNAPSHOT_TABLE).count(),
            measure_shuffle_rows(run.read(SNAPSHOT_TABLE)),
        ) == (200, [])
