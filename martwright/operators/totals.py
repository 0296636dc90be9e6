"""Row counts and amount totals for multiple tables in a single query."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from martwright.functions.columns import ColumnOrName, column
from martwright.functions.numbers import TOTAL_DECIMAL_TYPE, total
from martwright.operators.frames import labels, alias_columns, union_by_name


def table_totals(
    tables: Mapping[str, DataFrame], amount_columns: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Return each table's `label`, `row_count` and total `amount` (null for tables not in `amount_columns`)."""
    combined = union_by_name(
        df.select(
            alias_columns(
                label=label,
                one=1,
                amount=column(amount_columns.get(label, lit(None))).cast(
                    TOTAL_DECIMAL_TYPE
                ),
            )
        )
        for label, df in tables.items()
    )
    aggregations = alias_columns(
        row_count=count("one"),
        amount=when(col("label").isin(list(amount_columns)), total("amount")),
    )
    return (
        union_by_name([combined, labels(combined.sparkSession, "label", tables)])
        .groupBy("label")
        .agg(*aggregations)
    )
