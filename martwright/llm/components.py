"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from martwright.operators.frames import explode_rows
from martwright.operators.skew import salted_lookup_join
from martwright.session import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` in a two-column edge list to its `root`, the smallest id in its component.

    Each step is an aggregation and a lookup join, so no task collects a node's neighbours, and long chains converge in
    few steps. Edges are materialized after every step to truncate the lineage and tolerate executor loss.
    """
    oriented_edges = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("root")
    )
    edges = _materialize_distinct_edges(oriented_edges)
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges


def _materialize_distinct_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter(col("node") != col("root")).distinct(), "edges")


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    node, root = col("node"), col("root")
    return edges.select(
        explode_rows([{"centre": node, "other": root}, {"centre": root, "other": node}])
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrise_edges(edges)
        .groupBy("centre")
        .agg(F.min("other").alias("least"), count("*").alias("degree"))
    )
    return (
        node_stats.filter((col("least") < col("centre")) & (col("degree") > 1)).count()
        == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = edges.groupBy(col("node").alias("centre")).agg(
        F.min("root").alias("least")
    )
    joined = salted_lookup_join(
        edges.withColumnRenamed("root", "centre"), min_neighbours, "centre", "left"
    )
    return _materialize_distinct_edges(
        joined.select("node", coalesce("least", "centre").alias("root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = salted_lookup_join(
        edges, edges.groupBy("node").agg(F.min("root").alias("least")), "node"
    )
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return _materialize_distinct_edges(
        joined.select(source_node.alias("node"), col("least").alias("root"))
    )
