"""Skew-tolerant sequential ids, row numbers, running totals and previous/next values.

A window function processes a whole group in one task, which fails when a hot key, such as the
walk-in customer or the carrier bag product, holds a third of a table. This module range-partitions
the sorted rows evenly instead, so a large group spans many partitions. Each partition is windowed
independently, and a group that crosses a partition boundary receives a carry value aggregated from
its other partitions::

    sorted_df = range_partition_and_sort(movements_df, "store_id", "moved_at", "movement_id")
    balances_df = with_running_total(sorted_df, ["store_id"], F.col("units"), "balance")

The grouping keys must be the leading sort columns, and the sort order must have no ties.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.sources.scratch import pin

SLICE, PLACE, CARRY = "_slice", "_place", "_carry"

# The largest per-group limit that Spark pushes down before a shuffle.
WINDOW_GROUP_LIMIT_THRESHOLD = 1000


def assign_sequential_ids(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, after: int = 0
) -> DataFrame:
    """Assign stable, gapless ids in ``order_by`` order, starting at ``after + 1``."""
    partitioned_df = _range_partition(df, order_by)
    partition_stats = (
        partitioned_df.groupBy(SLICE).agg(count("*"), F.min(PLACE)).collect()
    )
    offsets = [0] * (max((row[SLICE] for row in partition_stats), default=0) + 1)
    next_id = after + 1
    for partition_id, row_count, first_position in sorted(partition_stats):
        offsets[partition_id] = next_id - first_position
        next_id += row_count
    # A single JSON literal takes one JVM call, regardless of the number of partitions.
    offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[col(SLICE)]
    return partitioned_df.select((col(PLACE) + offset).alias(output_col), *df.columns)


def range_partition_and_sort(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition and sort ``df`` for the ``with_*`` functions, adding two helper columns."""
    partitioned_df = _range_partition(df, order_by)
    # Hashing the partition ids could put several partitions of a skewed group back into one task.
    return partitioned_df.repartitionById(
        max(partitioned_df.rdd.getNumPartitions(), 1), SLICE
    )


def with_running_total(
    sorted_df: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group, treating nulls as zero."""
    window = Window.partitionBy(SLICE, *keys).orderBy(PLACE)
    local_total = F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0))
    carries_df = _compute_partition_carries(
        sorted_df, keys, {output_col: F.sum(value)}, F.sum, direction=1
    )
    df = _join_partition_carries(
        sorted_df.withColumn(output_col, local_total), carries_df, keys, direction=1
    )
    return df.withColumn(
        output_col, zeroifnull(output_col) + zeroifnull(col(CARRY)[output_col])
    ).drop(CARRY)


def with_row_number(
    sorted_df: DataFrame, keys: Sequence[str], output_col: str = "position"
) -> DataFrame:
    """Add the 1-based row number within each group."""
    return with_running_total(sorted_df, keys, lit(1), output_col)


def with_previous_value(
    sorted_df: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the nearest non-null ``value`` among the preceding rows of the group."""
    return _with_nearest_non_null(sorted_df, keys, {output_col: value}, direction=1)


def with_next_value(
    sorted_df: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the nearest non-null ``value`` among the following rows of the group."""
    return _with_nearest_non_null(sorted_df, keys, {output_col: value}, direction=-1)


def with_next_values(
    sorted_df: DataFrame, keys: Sequence[str], **values: Column
) -> DataFrame:
    """Apply :func:`with_next_value` to several named values at the cost of a single call."""
    return _with_nearest_non_null(sorted_df, keys, values, direction=-1)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their ``position``.

    No range partitioning is needed: for limits up to ``WINDOW_GROUP_LIMIT_THRESHOLD``, Spark
    truncates each group before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", row_number).filter(col("position") <= limit)


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort ``df``, then materialize it because the range bounds are sampled."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return pin(
        sorted_df.withColumns(
            {SLICE: spark_partition_id(), PLACE: monotonically_increasing_id()}
        )
    )


def _with_nearest_non_null(
    sorted_df: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, Column],
    direction: int,
) -> DataFrame:
    def last_non_null(column: Column) -> Column:
        return last(column, ignorenulls=True)

    position = col(PLACE) * direction
    window = Window.partitionBy(SLICE, *keys).orderBy(position)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    local_values = {
        name: last_non_null(value).over(preceding_window)
        for name, value in values.items()
    }
    boundary_values = {
        name: max_by(v, when(v.isNotNull(), position)) for name, v in values.items()
    }
    carries_df = _compute_partition_carries(
        sorted_df, keys, boundary_values, last_non_null, direction
    )
    df = _join_partition_carries(
        sorted_df.withColumns(local_values), carries_df, keys, direction
    )
    nearest_values = {name: coalesce(name, col(CARRY)[name]) for name in values}
    return df.withColumns(nearest_values).drop(CARRY)


def _compute_partition_carries(
    sorted_df: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, Column],
    combine: Callable[[Column], Column],
    direction: int,
) -> DataFrame:
    """Return each partition's last group in ``direction``, with its cumulative aggregates."""
    carry_cols = {name: f"{CARRY}_{name}" for name in aggregations}
    groups_df = sorted_df.groupBy(SLICE, *keys).agg(
        *[agg_expr.alias(carry_cols[name]) for name, agg_expr in aggregations.items()],
        F.max(col(PLACE) * direction).alias("_reach"),
    )
    boundary_aggs = [
        max_by(column, "_reach").alias(column)
        for column in [*keys, *carry_cols.values()]
    ]
    boundaries_df = groups_df.groupBy(SLICE).agg(*boundary_aggs)
    window = Window.partitionBy(*keys).orderBy("_from")
    carries = [
        combine(col(column)).over(window).alias(name)
        for name, column in carry_cols.items()
    ]
    return boundaries_df.withColumn("_from", col(SLICE) * direction).select(
        struct(*keys).alias("_group"),
        "_from",
        lead("_from").over(window).alias("_to"),
        struct(*carries).alias(CARRY),
    )


def _join_partition_carries(
    df: DataFrame, carries_df: DataFrame, keys: Sequence[str], direction: int
) -> DataFrame:
    """Join each row to its group's carry. The broadcast holds one row per shuffle partition."""
    partition_order = col(SLICE) * direction
    join_conditions = [
        *[col(key).eqNullSafe(col("_group")[key]) for key in keys],
        partition_order > col("_from"),
        partition_order <= coalesce("_to", partition_order),
    ]
    return df.join(broadcast(carries_df), join_conditions, "left").drop(
        "_group", "_from", "_to"
    )
