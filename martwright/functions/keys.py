"""Column expressions for composite and surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, array_join, col, md5

from martwright.functions.columns import ColumnOrName

# Key format: parts are pipe-delimited, and a null part is encoded as a tilde.
SEPARATOR = "|"
NULL_PLACEHOLDER = "~"


def key_parts(key_cols: Sequence[str]) -> Column:
    """Return the key columns as a string array, so that tables with different key schemas can share a shuffle."""
    return array(*(col(name).cast("string") for name in key_cols))


def concat_key_parts(parts: ColumnOrName) -> Column:
    return array_join(parts, SEPARATOR, NULL_PLACEHOLDER)


def row_key(key_cols: Sequence[str]) -> Column:
    """Concatenate the key columns into a human-readable string."""
    return concat_key_parts(key_parts(key_cols))


def surrogate_key(*key_cols: str) -> Column:
    """Return the MD5 hash of the natural key, which fact tables can compute without a dimension lookup."""
    return md5(row_key(key_cols))
