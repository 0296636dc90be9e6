from __future__ import annotations

import csv
import io
from datetime import timedelta
from decimal import Decimal
from hashlib import md5

import pytest
from pyspark.sql.functions import col, lit, transform

from martwright.functions.csv_records import (
    field_value,
    is_complete_record,
    split_record,
)
from martwright.functions.keys import surrogate_key
from martwright.functions.numbers import exact_ratio, growth_rate
from martwright.functions.text import blank_to_null, parse_or_null, title_case, zero_pad
from martwright.functions.times import elapsed, timestamp_ntz_literal, tick_index
from martwright.operators.frames import literal_rows
from martwright.sources.tables import MONEY, TIME
from tests.worlds import EDGE_CASE_STRINGS, at


@pytest.fixture
def check(spark):
    """Assert that an expression over the string column `x` maps each input to its expected value."""

    def assert_expression_results(expression, cases: dict) -> None:
        input_df = literal_rows(spark, {"x": "string"}, [[text] for text in cases])
        assert dict(input_df.select("x", expression).collect()) == cases

    return assert_expression_results


def test_title_case_capitalizes_after_non_alphanumeric_characters(check):
    cities = {
        "RIVA D'ÁGUA-sol 2a": "Riva D'Água-Sol 2a",
        " são  joão ": " São  João ",
        "": "",
        None: None,
    }
    check(title_case("x"), cities)


def test_blank_to_null_treats_only_spaces_as_blank(check):
    check(
        blank_to_null("x"),
        {"  a  b ": "a  b", "   ": None, "": None, " \t": "\t", " ": " "},
    )


def test_zero_pad_does_not_truncate(check):
    check(
        zero_pad("x", 5),
        {"123": "00123", "12345678": "12345678", "": "00000", None: None},
    )


def test_parse_or_null_requires_exact_format(check):
    invalid_timestamps = [
        "2018-02-30 10:00:00",
        "2018-01-01",
        "2018-01-01 24:00:00",
        "2018-01-01 10:00:00\n",
    ]
    check(
        parse_or_null("x", TIME),
        {
            "2017-10-15 00:30:00": at("2017-10-15 00:30"),
            **dict.fromkeys(invalid_timestamps),
        },
    )
    check(
        parse_or_null("x", "int"),
        {"-007": -7, **dict.fromkeys(["+1", "1.0", " 1", "1234567890"])},
    )
    check(
        parse_or_null("x", MONEY),
        {"-1.5": Decimal("-1.50"), **dict.fromkeys(["1.234", ".5", "1e3", "12,5"])},
    )


def test_surrogate_key_encodes_nulls_and_strips_trailing_zeros(spark):
    df = spark.range(1).select(
        lit(None).alias("a"),
        timestamp_ntz_literal(at("2017-01-01 10:00:00.250")).alias("b"),
    )
    assert (
        df.select(surrogate_key("a", "b")).first()[0]
        == md5(b"~|2017-01-01 10:00:00.25").hexdigest()
    )


def test_elapsed_rounds_half_away_from_zero(check):
    hours = elapsed(
        timestamp_ntz_literal(at("2018-01-01 12:00")),
        col("x").cast(TIME),
        timedelta(hours=1),
        places=1,
    )
    cases = {
        "12:03:00": "0.1",
        "12:02:59.999999": "0.0",
        "11:57:00": "-0.1",
        "11:57:00.000001": "0.0",
    }
    check(
        hours,
        {
            None: None,
            **{f"2018-01-01 {end}": Decimal(value) for end, value in cases.items()},
        },
    )


def test_tick_index_upper_bound_is_inclusive(check):
    tick = tick_index(
        col("x").cast(TIME), timestamp_ntz_literal(at("2018-01-01")), timedelta(days=10)
    )
    check(
        tick,
        {
            "2017-01-01": 1,
            "2018-01-01": 1,
            "2018-01-11": 1,
            "2018-01-11 00:00:00.000001": 2,
            None: None,
        },
    )


def test_exact_ratio_avoids_double_rounding(check):
    quotient = exact_ratio(col("x").cast("long"), lit(100_000_000), "decimal(7,2)")
    check(
        quotient,
        {
            "499999": Decimal("0.00"),
            "500000": Decimal("0.01"),
            "-500000": Decimal("-0.01"),
        },
    )


def test_growth_rate_is_null_for_zero_or_null_baseline(check):
    check(
        growth_rate(lit(None), col("x").cast("int")), {"5": -1.0, "0": None, None: None}
    )


def test_split_record_round_trips_csv_writer_output(check):
    def to_csv_record(fields: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    records = [["id", text, ""] for text in [*EDGE_CASE_STRINGS, '"' * 100_001]]
    values = transform(split_record("x"), field_value)
    check(
        values,
        {
            to_csv_record(fields): [field or None for field in fields]
            for fields in records
        },
    )


def test_is_complete_record_rejects_malformed_records(check):
    # Synthetic records, each violating the format in one way.
    malformed = ["a", "a,b,", 'a,"b', 'a,b"c', 'a,"b"c', "a,b\n", 'a, "b"', ""]
    check(
        is_complete_record("x", split_record("x"), 2),
        {",": True, 'a,"b,\n"': True, **dict.fromkeys(malformed, False)},
    )
