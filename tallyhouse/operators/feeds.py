"""Deduplication and incremental merge helpers for batched feeds with at-least-once delivery."""

from __future__ import annotations

from collections.abc import Sequence
from heapq import nlargest
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, log2

from tallyhouse.operators.keys import union_by_name, filter_by_keys

MAX_RANGES = 16
BANDS_PER_DOUBLING = 8


def deduplicate_events(feed: DataFrame) -> DataFrame:
    """Drop redelivered events, which are identical to the original in every column."""
    return feed.distinct()


def build_id_range_filter(batch: DataFrame, column: str) -> Column:
    """Build a predicate of at most ``MAX_RANGES`` ranges that covers every id in ``batch``.

    Ids mostly increase over time, so Parquet statistics let the predicate skip most of a long
    history, and a late-arriving id adds only the files around it. Ids are grouped by distance from
    the maximum id into at most a few hundred log-scale bands, and the ranges are split at the
    widest gaps between bands.
    """
    ids = batch.select(col(column).alias("id")).dropna()
    distance_from_max = ids.agg(F.max("id")).scalar().cast("double") - col("id")
    ids_by_band = ids.groupBy(floor(BANDS_PER_DOUBLING * log2(distance_from_max + 1)))
    bands = sorted(
        band[1:] for band in ids_by_band.agg(F.min("id"), F.max("id")).collect()
    )
    if not bands:
        return lit(False)
    gaps = [(high, low) for (_, high), (low, _) in pairwise(bands) if low - high > 1]
    widest_gaps = nlargest(MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    bounds = sorted([bands[0][0], *chain(*widest_gaps), bands[-1][1]])
    ranges = zip(bounds[::2], bounds[1::2], strict=True)
    return expr(
        " OR ".join(f"`{column}` BETWEEN {low}L AND {high}L" for low, high in ranges)
    )


def prune_history(history: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """Prune a file-backed ``history`` to the id ranges that ``batch`` can match on ``column``."""
    return (
        history.filter(build_id_range_filter(batch, column))
        if history.inputFiles()
        else history
    )


def filter_new_events(
    feed: DataFrame, history: DataFrame, event_id_col: str
) -> DataFrame:
    """Return the rows of ``feed`` whose event id is not in ``history``."""
    seen_ids = prune_history(history, feed, event_id_col).select(event_id_col)
    return feed.join(seen_ids, event_id_col, "left_anti")


def union_with_stored(
    increments: DataFrame, stored: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Union a batch's increments with the stored rows that have matching keys.

    Grouping the result by ``key_cols`` gives the new state of exactly the keys that changed. As long
    as the batch is small, the stored table is only scanned, not shuffled.
    """
    return union_by_name(
        increments,
        filter_by_keys(stored, increments, key_cols).select(increments.columns),
    )
