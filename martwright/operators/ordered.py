"""Skew-tolerant window functions.

A standard window sorts each key in one task. `scan` does the same for ordinary keys, but
range-partitions hot keys into consecutive slices. Each slice is windowed in its own task, using
state carried over from the other slices (such as the preceding row count or last value), which is
computed from one summary row per slice. The result is identical to that of a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from martwright.functions.columns import ColumnOrName, column
from martwright.functions.numbers import null_to_zero
from martwright.operators.frames import union_by_name
from martwright.operators.skew import (
    HotKeys,
    find_hot_keys,
    is_hot,
    get_shuffle_partitions,
)
from martwright.session import materialize


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function split into three phases so that it can be evaluated across slices.

    `summary` aggregates a slice, given each row's sort key. `carry` computes a slice's carry-over state
    from the summaries, given a window over the key's slices. `finish` computes a row's value from a
    window over its slice and that state, which is null for keys that are not sliced.
    """

    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[WindowSpec, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_total(value: ColumnOrName) -> SlicedWindowFunction:
    """Compute the sum of `value` up to and including the current row, treating nulls as zero."""
    return SlicedWindowFunction(
        summary=lambda _: F.sum(value),
        carry=lambda sums, slice_window: F.sum(sums).over(
            _preceding_frame(slice_window)
        ),
        finish=lambda window, carry: null_to_zero(
            F.sum(value).over(_cumulative_frame(window))
        )
        + null_to_zero(carry),
    )


def row_number() -> SlicedWindowFunction:
    """Number the rows within each key, starting at 1."""
    return running_total(lit(1))


def group_size() -> SlicedWindowFunction:
    """Count the rows for each key."""
    return SlicedWindowFunction(
        summary=lambda _: count("*"),
        carry=lambda counts, slice_window: F.sum(counts).over(
            _unbounded_frame(slice_window)
        ),
        finish=lambda window, carry: coalesce(
            carry, count("*").over(_unbounded_frame(window))
        ),
    )


def running_min(value: ColumnOrName) -> SlicedWindowFunction:
    """Compute the minimum non-null `value` up to and including the current row."""
    return SlicedWindowFunction(
        summary=lambda _: F.min(value),
        carry=lambda minima, slice_window: F.min(minima).over(
            _preceding_frame(slice_window)
        ),
        finish=lambda window, carry: least(
            F.min(value).over(_cumulative_frame(window)), carry
        ),
    )


def preceding_max(value: ColumnOrName) -> SlicedWindowFunction:
    """Compute the maximum non-null `value` over the preceding rows."""
    return SlicedWindowFunction(
        summary=lambda _: F.max(value),
        carry=lambda maxima, slice_window: F.max(maxima).over(
            _preceding_frame(slice_window)
        ),
        finish=lambda window, carry: greatest(
            F.max(value).over(_preceding_frame(window)), carry
        ),
    )


def forward_fill(value: ColumnOrName) -> SlicedWindowFunction:
    """Return the last non-null `value` up to and including the current row."""
    return SlicedWindowFunction(
        summary=lambda sort_key: max_by(
            value, when(column(value).isNotNull(), sort_key)
        ),
        carry=lambda last_values, slice_window: last(
            last_values, ignorenulls=True
        ).over(_preceding_frame(slice_window)),
        finish=lambda window, carry: coalesce(
            last(value, ignorenulls=True).over(_cumulative_frame(window)), carry
        ),
    )


def _offset_function(
    value: ColumnOrName, boundary_agg: Callable, offset_fn: Callable
) -> SlicedWindowFunction:
    # Wrap in a struct to distinguish a null in the adjacent row from having no adjacent row in the slice.
    value_struct = struct(column(value).alias("value"))
    return SlicedWindowFunction(
        summary=lambda sort_key: boundary_agg(value_struct, sort_key),
        carry=lambda boundary_values, slice_window: offset_fn(boundary_values).over(
            slice_window
        ),
        finish=lambda window, carry: coalesce(
            offset_fn(value_struct).over(window), carry
        )["value"],
    )


def lag(value: ColumnOrName) -> SlicedWindowFunction:
    """Return `value` from the previous row, or null for the key's first row."""
    return _offset_function(value, max_by, F.lag)


def lead(value: ColumnOrName) -> SlicedWindowFunction:
    """Return `value` from the next row, or null for the key's last row."""
    return _offset_function(value, min_by, F.lead)


def nulls_last(value: ColumnOrName) -> list[Column]:
    """Return sort keys that order by `value` with nulls last."""
    return [column(value).isNull(), column(value)]


def scan(
    df: DataFrame,
    key: str,
    order_by: Sequence[ColumnOrName],
    window_functions: Mapping[str, SlicedWindowFunction],
    hot: HotKeys | None = None,
    subpartition_by: Sequence[str] = (),
) -> DataFrame:
    """Add one column per entry in `window_functions`, partitioned by `key` and sorted ascending by `order_by`.

    Null keys form one group. `hot` lists the keys to slice; by default they are detected by sampling `df`.
    Pass it when they can be detected from a cheaper input, such as the table that `df` derives from.
    The `subpartition_by` columns may split non-hot keys into independent window partitions.
    """
    hot = find_hot_keys(df, key) if hot is None else hot
    if not hot:
        window = Window.partitionBy(key, *subpartition_by).orderBy(*order_by)
        return df.withColumns(
            {
                name: fn.finish(window, lit(None))
                for name, fn in window_functions.items()
            }
        )

    # Materialize only the hot keys' rows: once to be sampled for the range boundaries, and again after
    # slicing, because those boundaries are not deterministic across evaluations.
    hot_rows = materialize(df.filter(is_hot(key, hot)), "hot-rows")
    range_partitioned = hot_rows.repartitionByRange(
        get_shuffle_partitions(df), key, *order_by
    )
    sliced = materialize(
        range_partitioned.withColumn("_slice", spark_partition_id()), "slices"
    )
    # Safe to broadcast: at most one row per slice plus one per hot key, regardless of data size.
    carries = broadcast(_compute_slice_carries(sliced, key, order_by, window_functions))
    join_condition = col(key).eqNullSafe(col("_of_key")) & (
        col("_slice") == col("_of_slice")
    )
    with_carries = union_by_name(
        [df.filter(~is_hot(key, hot)), sliced.join(carries, join_condition)]
    )
    window = Window.partitionBy(key, *subpartition_by, "_slice").orderBy(*order_by)
    result = with_carries.withColumns(
        {
            name: fn.finish(window, col(f"_carry_{name}"))
            for name, fn in window_functions.items()
        }
    )
    return result.drop("_slice", *carries.columns)


def _compute_slice_carries(
    sliced: DataFrame,
    key: str,
    order_by: Sequence[ColumnOrName],
    window_functions: Mapping[str, SlicedWindowFunction],
) -> DataFrame:
    sort_key = struct(*order_by)
    summaries = sliced.groupBy(
        col(key).alias("_of_key"), col("_slice").alias("_of_slice")
    ).agg(*(fn.summary(sort_key).alias(name) for name, fn in window_functions.items()))
    slice_window = Window.partitionBy("_of_key").orderBy("_of_slice")
    return summaries.select(
        "_of_key",
        "_of_slice",
        *(
            fn.carry(col(name), slice_window).alias(f"_carry_{name}")
            for name, fn in window_functions.items()
        ),
    )
