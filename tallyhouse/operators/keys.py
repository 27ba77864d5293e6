"""Skew-aware helpers for joining, counting and filtering rows by key."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, equal_null, lit

from tallyhouse.errors import InvalidOption

# Target number of narrow rows for one task to sort or hash.
ROWS_PER_TASK = 500_000


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_rows_by_key(key: str, **dfs: DataFrame) -> DataFrame:
    """Return one row per ``key`` found in any DataFrame, with a row count column for each input.

    This supports existence and frequency checks with a single shuffle of partial counts and no
    join, so it is unaffected by key skew.
    """
    tagged_dfs = [df.select(key, lit(True).alias(name)) for name, df in dfs.items()]
    return (
        union_by_name(*tagged_dfs)
        .groupBy(key)
        .agg(*[count(name).alias(name) for name in dfs])
    )


def lookup(
    rows: DataFrame,
    aggregated_df: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "left",
) -> DataFrame:
    """Join skewed ``rows`` to a DataFrame that was just aggregated by the join key.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle. The aggregated side would reuse its ``groupBy`` shuffle, so the hint forces a new one.
    """
    return rows.join(aggregated_df.hint("rebalance"), on, how)


def spread(rows: DataFrame, row_count: int, *key: str) -> DataFrame:
    """Repartition ``rows`` by ``key`` into enough partitions to process ``row_count`` rows.

    Spark sizes partitions by compressed bytes, which gives each task many millions of narrow rows
    to sort or hash. Aggregations and windows that include the key reuse this partitioning instead.
    """
    num_partitions = max(math.ceil(row_count / ROWS_PER_TASK), _min_task_count(rows))
    return rows.repartition(num_partitions, *key)


def needs_repartition(rows: DataFrame, row_count: int) -> bool:
    """Return whether default partitioning of ``row_count`` rows might exceed ``ROWS_PER_TASK``."""
    return row_count > ROWS_PER_TASK * _min_task_count(rows)


def filter_by_keys(rows: DataFrame, keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose key appears in ``keys``, using a null-safe semi join."""
    distinct_keys_df = keys.select(
        [col(name).alias(f"_{name}") for name in key]
    ).distinct()
    return rows.join(
        distinct_keys_df, [equal_null(name, f"_{name}") for name in key], "left_semi"
    )


def only(rows: DataFrame, **key: int | None) -> DataFrame:
    """Filter ``rows`` to the given column values, ignoring any filter whose value is ``None``."""
    for name, value in key.items():
        if value is not None:
            rows = rows.filter(col(name) == value)
    return rows


def resolve_report_keys(all_keys_df: DataFrame, **key: int | None) -> DataFrame:
    """Return the given report key, whether or not it exists, or ``all_keys_df`` if none is given."""
    if all(value is None for value in key.values()):
        return all_keys_df
    if None in key.values():
        raise InvalidOption(f"Give all of {', '.join(key)}, or none.")
    columns = [lit(value).cast("bigint").alias(name) for name, value in key.items()]
    return all_keys_df.sparkSession.range(1).select(columns)


def _min_task_count(rows: DataFrame) -> int:
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(spark.sparkContext.defaultParallelism, shuffle_partitions)
