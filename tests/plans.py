"""Helpers for inspecting the query plans behind a job's writes, staged tables and checkpoints."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from unittest.mock import patch

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[DataFrame]]:
    """Capture every DataFrame written or checkpointed within the block, from any thread."""
    captured_dfs, df_class = [], type(spark.range(0))

    def capture_calls(original):
        def wrapper(df: DataFrame, *args):
            captured_dfs.append(df)
            return original(df, *args)

        return wrapper

    with (
        patch.object(df_class, "write", property(capture_calls(df_class.write.fget))),
        patch.object(df_class, "checkpoint", capture_calls(df_class.checkpoint)),
    ):
        yield captured_dfs


def iter_physical_operators(df: DataFrame) -> Iterator[JavaObject]:
    """Yield a DataFrame's physical operators. Metrics are set if it was collected or checkpointed."""
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]


def rows_out(node: JavaObject) -> int:
    """Return an operator's output row count."""
    return node.metrics().apply("numOutputRows").value()


def count_scanned_rows(dfs: Sequence[DataFrame], table: str) -> int:
    """Count the rows that the DataFrames scanned from a warehouse table's Parquet files."""
    return sum(
        rows_out(node)
        for df in dfs
        for node in iter_physical_operators(df)
        if node.nodeName().startswith("Scan parquet")
        and f"/{table}/" in node.relation().location().rootPaths().toString()
    )
