"""Graph traversal by pointer doubling.

Each iteration points every node at its target's target, doubling the distance covered. A chain of a
million edges takes twenty joins, and no chain is ever collected onto a single machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.operators.keys import union_by_name
from tallyhouse.sources.scratch import stage_as_parquet


def resolve_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Follow ``edges`` (``node``, ``target``; one per node) to a target with no outgoing edge.

    Returns each ``node`` with its terminal node (``end``) and the number of ``hops`` to it. Both are
    null for a node that is on a cycle or leads into one.
    """
    initial_state = {"hops": lit(1).cast("bigint"), "open": lit(True)}
    paths = stage_as_parquet(edges.select("node", "target").withColumns(initial_state))
    resolved_paths = []
    prev_open_count, open_count = None, paths.count()
    is_resolved = ~col("open")
    # A chain has nodes at every distance from its end. So once an iteration resolves no new path,
    # no longer chain remains and every open path is on a cycle or leads into one.
    while open_count not in (0, prev_open_count):
        successors = _as_join_target(union_by_name(*resolved_paths, paths), "target")
        resolved_paths.append(paths.filter(is_resolved))
        paths = stage_as_parquet(
            paths.filter("open")
            .join(successors, "target", "left")
            .select(
                "node",
                coalesce("ahead.target", "target").alias("target"),
                (col("hops") + zeroifnull("ahead.hops")).alias("hops"),
                coalesce("ahead.open", lit(False)).alias("open"),
            )
        )
        prev_open_count = open_count
        open_count = paths.filter("open").count()
    return union_by_name(*resolved_paths, paths).select(
        "node",
        when(is_resolved, col("target")).alias("end"),
        when(is_resolved, col("hops")).alias("hops"),
    )


def propagate_to_roots(forest: DataFrame) -> DataFrame:
    """Roll up amounts in a ``forest`` with columns ``node``, ``parent``, ``amount`` and ``label``.

    Roots have a null parent, and the input must be acyclic. Returns each ``node`` with the total
    ``amount`` of its subtree, including its own, and the ``label`` of its root.
    """
    nodes = stage_as_parquet(forest.select("node", "parent", "amount", "label"))
    # After k iterations, ``parent`` is the ancestor 2**k levels up, and ``amount`` includes the
    # descendants fewer than 2**k levels down.
    while not (active_nodes := nodes.filter(isnotnull("parent"))).isEmpty():
        advanced_nodes = active_nodes.join(
            _as_join_target(nodes, "parent"), "parent"
        ).select("node", "ahead.parent", "amount", "ahead.label")
        contributions = active_nodes.select(col("parent").alias("node"), "amount")
        nodes = stage_as_parquet(
            union_by_name(nodes.filter(isnull("parent")), advanced_nodes, contributions)
            .groupBy("node")
            .agg(
                F.max("parent").alias("parent"),
                F.sum("amount").alias("amount"),
                F.max("label").alias("label"),
            )
        )
    return nodes.drop("parent")


def _as_join_target(nodes: DataFrame, join_key: str) -> DataFrame:
    """Pack each row into an ``ahead`` struct, with ``node`` aliased to ``join_key`` for a self-join."""
    return nodes.select(col("node").alias(join_key), struct("*").alias("ahead"))
