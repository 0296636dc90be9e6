"""Strict RFC 4180 parsing of individual CSV records.

`from_csv` repairs stray quotes and pads short records, so it cannot detect malformed records.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    when,
)

from martwright.functions.columns import ColumnOrName, column
from martwright.functions.text import empty_to_null

# Matches a quoted or unquoted field directly after the previous one. It never backtracks, so any length is safe.
CSV_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^,"\r\n]*+),'


def split_record(record: ColumnOrName) -> Column:
    """Split a record into raw fields with quoting preserved, stopping at the first malformed field."""
    return regexp_extract_all(concat(record, lit(",")), lit(CSV_FIELD_PATTERN), 1)


def is_complete_record(
    record: ColumnOrName, fields: ColumnOrName, expected_count: Column | int
) -> Column:
    """Check that `fields` has `expected_count` elements and covers the entire record."""
    return (size(fields) == expected_count) & (
        array_join(fields, ",") == column(record)
    )


def unquoted(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def field_value(field: Column) -> Column:
    """Return the unquoted field, or null if it is empty."""
    return empty_to_null(unquoted(field))
