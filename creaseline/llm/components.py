"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from creaseline.functions.joins import join_summary
from creaseline.llm.frames import staged


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given edges between `a` and `b`, map each `node` to its `root`, the smallest node in its component.

    Root nodes have no output row. Neighbours are only aggregated, so high-degree nodes do not cause oversized tasks.
    """
    edges = pairs.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = staged(edges.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = staged(_small_star(_large_star(edges)))
    return edges


def with_component_root(
    df: DataFrame, components: DataFrame, node_column: str, output_column: str
) -> DataFrame:
    """Set `output_column` to the component root of `node_column`. An isolated node is its own root."""
    joined = df.join(components, col(node_column) == col("node"), "left")
    return joined.withColumn(output_column, coalesce("root", node_column)).drop(
        "node", "root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge, the one to its root."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_node", "end"))
    violation_flags = endpoints.groupBy("end").agg(
        ((F.max("is_node") == 1) & (count("*") > 1)).alias("tangled")
    )
    return not violation_flags.filter("tangled").count()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    return join_summary(edges, min_neighbours, ["root"], "left").select(
        "node", coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    source_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    return (
        join_summary(edges, min_neighbours, ["node"])
        .select(source_node, "smallest")
        .toDF("node", "root")
        .distinct()
    )
