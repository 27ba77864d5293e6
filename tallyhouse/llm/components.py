"""Compute the connected components of an arbitrary graph using only joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from tallyhouse.llm.tables import stage


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each node in the two-column ``edge_list`` to the smallest id in its component.

    Returns ``node`` and ``component`` for every node except the smallest of each component. In each
    iteration, a node takes its smallest neighbour as parent and is relinked to its grandparent
    (pointer jumping), and every other edge is relinked to the parents of its endpoints. This repeats
    until every component is a star. Path lengths halve with each iteration.
    """
    edges = stage(
        _canonicalise_edges(
            edge_list.toDF("one", "other").withColumn("moved", lit(True))
        )
    )
    while edges.filter("moved").count():
        parents = stage(edges.groupBy("node").agg(F.min("smaller").alias("parent")))
        neighbour_parents = parents.toDF("smaller", "beyond")
        joined = edges.join(parents, "node").join(neighbour_parents, "smaller", "left")
        is_parent_edge = col("smaller") == col("parent")
        relinked = joined.select(
            when(is_parent_edge, col("node")).otherwise(col("parent")).alias("one"),
            coalesce("beyond", "smaller").alias("other"),
            (~is_parent_edge | col("beyond").isNotNull()).alias("moved"),
        )
        edges = stage(_canonicalise_edges(relinked))
    return edges.select("node", col("smaller").alias("component"))


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges from the larger id to the smaller, and deduplicate them."""
    endpoints = [
        greatest("one", "other").alias("node"),
        least("one", "other").alias("smaller"),
    ]
    return (
        edges.filter("one != other")
        .groupBy(*endpoints)
        .agg(F.max("moved").alias("moved"))
    )
