"""Ranking and top-N operators that avoid sorting a large table in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnull, lit, struct, to_json

from martwright.operators.ordered import running_total, scan
from martwright.operators.skew import find_hot_keys, lookup_join


def with_rank(
    df: DataFrame, value_column: str, rank_specs: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add a descending rank on `value_column` for each entry in `rank_specs` (output name to partition columns).

    Ties share a rank and leave gaps; nulls rank last. If a group is too large for one task, ties are aggregated into
    counts, which are summed slice by slice. `df` is read more than once, so materialize it if it is expensive.
    """
    ranked = df
    for name, partition_by in rank_specs.items():
        group_key = to_json(struct(lit(0), *partition_by)).alias("_group")
        values = df.select(group_key, value_column)
        if hot := find_hot_keys(values, "_group"):
            tie_counts = values.groupBy("_group", value_column).agg(
                count("*").alias("_ties")
            )
            cumulative = scan(
                tie_counts,
                "_group",
                [isnull(value_column), -col(value_column)],
                {"_reached": running_total("_ties")},
                hot,
            )
            rank_lookup = cumulative.select(
                "_group", value_column, (col("_reached") - col("_ties") + 1).alias(name)
            )
            ranked = lookup_join(
                ranked.select("*", group_key), rank_lookup, ["_group", value_column]
            ).drop("_group")
        else:
            rank = F.rank().over(
                Window.partitionBy(*partition_by).orderBy(desc(value_column))
            )
            ranked = ranked.withColumn(name, rank.cast("long"))
    return ranked


def top_n_per_group(
    df: DataFrame, n: int, order_by: Sequence[Column], within: Sequence[str] = ()
) -> DataFrame:
    """Return the first `n` rows of each group, sorted by `order_by`, with a 1-based `position`.

    Spark applies the limit within each task before the shuffle, so few rows are shuffled.
    """
    if not within:
        df = df.orderBy(*order_by).limit(n)
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    other_columns = [name for name in df.columns if name not in within]
    return df.select(*within, row_number.alias("position"), *other_columns).filter(
        col("position") <= n
    )
