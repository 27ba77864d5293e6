"""Pack pieces into fixed-capacity sequences using best-fit decreasing on a length histogram.

Best-fit decreasing only needs lengths, so it can run on the piece count per length and group
equally filled sequences together. The plan's size is bounded by the capacity alone. Pieces are
then ranked within each length and assigned to slots by a join on length and rank.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.errors import InvalidOption
from tallyhouse.llm.tables import broadcast_if_small, column, stage


class SlotAllocation(NamedTuple):
    """Slots for ``pieces`` equal-length pieces, ``each`` per sequence, from the same offset."""

    length: int
    first_rank: int
    pieces: int
    each: int
    first_sequence: int
    first_offset: int


class _SequenceGroup(NamedTuple):
    """Consecutively numbered sequences with the same remaining capacity."""

    room: int
    first: int
    count: int


def plan(histogram: Mapping[int, int], capacity: int) -> list[SlotAllocation]:
    """Allocate slots for ``histogram[length]`` pieces of each length using best-fit decreasing.

    Each length creates at most two new sequence groups, and a group holds fewer than
    ``sqrt(2 * capacity)`` distinct lengths, so a plan has under ``(2 * capacity) ** 1.5`` entries.
    """
    if any(length is None or not 1 <= length <= capacity for length in histogram):
        raise InvalidOption(f"Every piece needs a length from 1 to {capacity}.")
    slots: list[SlotAllocation] = []
    groups = [_SequenceGroup(capacity, 0, sum(histogram.values()))]
    for length, num_pieces in sorted(histogram.items(), reverse=True):
        num_placed = 0
        while num_placed < num_pieces:
            free_space, first_id, group_size = groups.pop(
                bisect_left(groups, (length,))
            )
            # A sequence that just received a piece remains the best fit until no more will fit.
            per_sequence = min(free_space // length, num_pieces - num_placed)
            num_used = min(group_size, (num_pieces - num_placed) // per_sequence)
            slots.append(
                SlotAllocation(
                    length,
                    num_placed,
                    num_used * per_sequence,
                    per_sequence,
                    first_id,
                    capacity - free_space,
                )
            )
            num_placed += num_used * per_sequence
            insort(
                groups,
                _SequenceGroup(free_space - per_sequence * length, first_id, num_used),
            )
            if num_used < group_size:
                insort(
                    groups,
                    _SequenceGroup(
                        free_space, first_id + num_used, group_size - num_used
                    ),
                )
    return slots


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence based on its ``length``.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Existing columns with those
    two names are replaced; all others are preserved. Duplicate rows each get a slot, and the
    assignment among equal-length pieces depends on input order. Empty input gives empty output.
    A null length, or one outside 1 to ``capacity``, raises :class:`InvalidOption`.
    """
    positioned_df = stage(
        _with_partition_positions(pieces.drop("sequence_id", "offset"))
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(positioned_df.groupBy(valid_length).count().collect())
    slots_df = broadcast(_slots_to_df(pieces.sparkSession, plan(histogram, capacity)))

    index = col("rank") - col("first_rank")
    assigned_df = (
        _rank_within_length(positioned_df)
        .join(slots_df, "length")
        .filter((index >= 0) & (index < col("pieces")))
    )
    sequence_id = col("first_sequence") + call_function("div", index, col("each"))
    offset = col("first_offset") + index % col("each") * col("length")
    return assigned_df.select(
        "piece.*", sequence_id.alias("sequence_id"), offset.alias("offset")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into one row per sequence.

    ``doc_ids`` and ``offsets`` mark where each piece starts, as needed for attention masks. The
    number of pieces in a sequence is bounded by its capacity.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    grouped_df = packed_df.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return grouped_df.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        ids.alias("ids"),
    )


def _with_partition_positions(pieces: DataFrame) -> DataFrame:
    """Return each ``piece`` with its ``length``, partition id and position (``place``) by length.

    The original row order is restored afterwards. Rows sorted by length would throw off the Parquet
    writer's size estimates and produce pages of tens of megabytes.
    """
    indexed_df = pieces.select(
        col("length").cast("long"),
        spark_partition_id().alias("part"),
        monotonically_increasing_id().alias("arrival"),
        struct(*map(column, pieces.columns)).alias("piece"),
    )
    sorted_df = indexed_df.sortWithinPartitions("length", "arrival")
    sorted_df = sorted_df.withColumn("place", monotonically_increasing_id())
    return sorted_df.sortWithinPartitions("arrival").drop("arrival")


def _rank_within_length(positioned_df: DataFrame) -> DataFrame:
    """Rank pieces within each length without shuffling them by length, which could be skewed.

    Within an input partition, pieces of the same length have consecutive positions, so a rank is
    the position plus an offset computed once per partition and length.
    """
    runs_df = positioned_df.groupBy("length", "part").agg(
        F.count("*").alias("n"), F.min("place").alias("at")
    )
    preceding_count = F.sum("n").over(
        Window.partitionBy("length").orderBy("part")
    ) - col("n")
    offsets_df = stage(
        runs_df.select("length", "part", (preceding_count - col("at")).alias("shift"))
    )
    joined_df = positioned_df.join(broadcast_if_small(offsets_df), ["length", "part"])
    return joined_df.select(
        "piece", "length", (col("place") + col("shift")).alias("rank")
    )


def _slots_to_df(spark: SparkSession, slots: list[SlotAllocation]) -> DataFrame:
    """Convert slots to a DataFrame via Arrow, since a list of rows would start Python workers."""
    columns = np.array(slots, np.int64).reshape(-1, len(SlotAllocation._fields)).T
    return spark.createDataFrame(pa.table(list(columns), SlotAllocation._fields))
