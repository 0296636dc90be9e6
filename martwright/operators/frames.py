"""Helpers for unioning DataFrames, unpivoting columns and building literal rows."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, from_json, inline, lit, struct


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    # Spark analyzes the whole plan at every union, so a balanced tree is much faster than a linear chain.
    mid = len(dfs) // 2
    return union_by_name(dfs[:mid]).unionByName(
        union_by_name(dfs[mid:]), allowMissingColumns=True
    )


def alias_columns(**values: object) -> list[Column]:
    """Alias each column or literal with its keyword name."""
    return [lit(value).alias(name) for name, value in values.items()]


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Return a `select` expression that explodes each input row into `rows`, which must have the same fields."""
    return inline(array(*(struct(*alias_columns(**row)) for row in rows)))


def literal_rows(
    spark: SparkSession, schema: Mapping[str, str], rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Build a small DataFrame of literals with the given schema. Unlike `createDataFrame`, needs no Python workers."""
    rows_json = json.dumps([dict(zip(schema, row, strict=True)) for row in rows])
    fields = ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), f"array<struct<{fields}>>"))
    )


def labels(
    spark: SparkSession, column_name: str, values: Iterable[str | int]
) -> DataFrame:
    """Return one row per value. Union it with an aggregation's input to keep empty groups in the result."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(column_name)
    )
