"""String cleaning and strict parsing of typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    lower,
    lpad,
    nullif,
    regexp_extract_all,
    trim,
    upper,
    when,
    zip_with,
)

from martwright.functions.columns import ColumnOrName, column

# The only accepted format for each type. A plain Spark cast would also accept dates without a
# time, exponents, padding and more.
TYPE_PATTERNS = {
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
    "int": r"-?[0-9]{1,9}",
    "decimal(12,2)": r"-?[0-9]{1,10}(\.[0-9]{1,2})?",
}
# Group 1 is a word's leading letter, if any. Group 2 is the rest of the word and any trailing separators.
WORD_PATTERN = r"(\p{L}?)([\p{L}\p{N}]*[^\p{L}\p{N}]*)"


def parse_or_null(text: ColumnOrName, data_type: str) -> Column:
    """Parse `text` as `data_type`, returning null if it is malformed or invalid (e.g. 30 February)."""
    text = column(text)
    if data_type == "string":
        return text
    return when(
        text.rlike(rf"\A{TYPE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )


def title_case(text: ColumnOrName) -> Column:
    """Lowercase `text`, then capitalise each letter not preceded by a letter or digit: "D'Água-Sol 2a".

    Spark's `initcap` only treats spaces as word boundaries.
    """
    initials, suffixes = (
        regexp_extract_all(lower(text), lit(WORD_PATTERN), group) for group in (1, 2)
    )
    return array_join(
        zip_with(
            initials, suffixes, lambda initial, suffix: concat(upper(initial), suffix)
        ),
        "",
    )


def empty_to_null(text: ColumnOrName) -> Column:
    return nullif(column(text), lit(""))


def blank_to_null(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces (not tabs or line breaks), returning null if the result is empty."""
    return empty_to_null(trim(text))


def zero_pad(text: ColumnOrName, width: int) -> Column:
    """Left-pad with zeros to `width`. Unlike `lpad`, this does not truncate longer values."""
    return when(length(text) < width, lpad(text, width, "0")).otherwise(column(text))
