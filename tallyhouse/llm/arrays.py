"""Small numpy idioms for the work inside tasks: runs, ragged rows and hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def bounds(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive segments starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_lengths(values: np.ndarray) -> np.ndarray:
    """The lengths of the runs of equal neighbours."""
    if len(values) == 0:
        return np.zeros(0, np.int64)
    return np.diff(
        np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))
    )


def iter_segment_slices(lengths: np.ndarray) -> Iterator[slice]:
    """A slice for each of some consecutive segments."""
    return (slice(start, stop) for start, stop in pairwise(bounds(lengths).tolist()))


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of some consecutive segments, the number of its segment."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length, all in one array."""
    edges = bounds(lengths)
    return np.arange(edges[-1]) + np.repeat(starts - edges[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive segments of ``values`` as an Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(bounds(lengths), pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as an Arrow column of lists."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """The stable ``argsort`` of unsigned 64-bit numbers, by a plain sort, which is much faster.

    Each number makes room for its place in its lowest bits; that seldom leaves any out of order.
    """
    place_bits = len(values).bit_length()
    lost_bits = max(int(values.max(initial=0)).bit_length() + place_bits - 64, 0)
    order = values >> lost_bits << place_bits | np.arange(len(values), dtype=np.uint64)
    order.sort()
    order = (order & 2**place_bits - 1).view(np.int64)
    if lost_bits and ((nearly := values[order])[1:] < nearly[:-1]).any():
        return order[np.argsort(nearly, kind="stable")]
    return order


def find_sorted_indices(ascending: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted unsigned 64-bit number stands in ``ascending``, or -1 if it does not."""
    places = np.full(len(wanted), -1)
    if len(ascending):
        order = stable_argsort(wanted)
        wanted = wanted[order]
        nearest = np.minimum(np.searchsorted(ascending, wanted), len(ascending) - 1)
        places[order] = np.where(ascending[nearest] == wanted, nearest, -1)
    return places


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit numbers that looks random: the SplitMix64 output function."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """One 64-bit hash per position of some integer columns. Their order matters."""
    hashes = np.uint64(0)
    for column in columns:
        hashes = splitmix64(hashes ^ column.astype(np.uint64, copy=False))
    return hashes
