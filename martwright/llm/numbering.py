"""Seeded row numbering within arbitrarily large groups, without sorting a whole group in one task.

Rows must have a non-null `group` and a 64-bit hash `draw`. The hash range is split into equal slices. Each slice of a
group is numbered independently and offset by the row counts of the preceding slices, so the result matches a single
sort by `draw` regardless of the number of slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, shiftright

from martwright.operators.skew import get_shuffle_partitions


def assign_slices(df: DataFrame) -> DataFrame:
    """Add a `slice` column from the high bits of `draw`, using more slices per group than shuffle partitions."""
    return df.withColumn(
        "slice", shiftright("draw", 63 - get_shuffle_partitions(df).bit_length())
    )


def slice_sizes(df: DataFrame) -> DataFrame:
    """Return the row `count` per group and slice, and `before`, the number of rows in the group's preceding slices."""
    running_total = F.sum("count").over(Window.partitionBy("group").orderBy("slice"))
    return (
        df.groupBy("group", "slice")
        .count()
        .withColumn("before", running_total - col("count"))
    )


def with_row_numbers(
    df: DataFrame, slice_counts: DataFrame, output_col: str
) -> DataFrame:
    """Add consecutive zero-based row numbers per group as `output_col`, plus the other columns of `slice_counts`."""
    slice_row_num = row_number().over(
        Window.partitionBy("group", "slice").orderBy("draw")
    )
    return df.join(slice_counts, ["group", "slice"]).withColumn(
        output_col, col("before") + slice_row_num - 1
    )
