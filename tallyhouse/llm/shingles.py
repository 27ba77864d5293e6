"""Compute word shingle sets and MinHash signatures for a batch of texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tallyhouse.llm.arrays import (
    bounds,
    hash_columns,
    segment_ids,
    concat_ranges,
    splitmix64,
    iter_segment_slices,
)
from tallyhouse.llm.words import hash_words, split_words

Counts = TypeVar("Counts", np.ndarray, Column)


@dataclass(frozen=True)
class ShingleSets:
    """One set of sorted 64-bit shingle hashes per text, concatenated into a flat array."""

    hashes: np.ndarray
    sizes: np.ndarray

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.hashes[segment] for segment in iter_segment_slices(self.sizes))

    def min_hashes(self, num_permutations: int) -> np.ndarray:
        """Return MinHash signatures, one row per permutation and one column per set; 0 if empty."""
        non_empty = self.sizes > 0
        starts = bounds(self.sizes)[:-1][non_empty]
        hashes = self.hashes.astype(np.uint32)
        signatures = np.zeros((num_permutations, len(self.sizes)), np.uint32)
        permuted = np.empty_like(hashes)
        odd_factors = splitmix64(np.arange(num_permutations)).astype(np.uint32) | 1
        for row, factor in zip(signatures, odd_factors, strict=True):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(hashes, factor, out=permuted), starts
            )
        return signatures


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash each text's distinct ``width``-word shingles. A shorter, non-empty text has just one."""
    words = split_words(texts)
    word_hashes, lengths = words.framed(
        hash_words(words.distinct), before=0, after=width - 1
    )
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = concat_ranges(bounds(lengths)[:-1], counts)
    hashes = hash_columns(word_hashes[starts + offset] for offset in range(width))
    for segment in iter_segment_slices(counts):
        hashes[segment].sort()
    text_ids = segment_ids(counts)
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_ids[1:] != text_ids[:-1])
    return ShingleSets(
        hashes[is_first], np.bincount(text_ids[is_first], minlength=len(counts))
    )


def meets_jaccard_threshold(
    overlap: Counts, size: Counts | int, other_size: Counts, percent: int
) -> Counts:
    """Check if sets sharing ``overlap`` members have a Jaccard similarity >= ``percent`` / 100."""
    return 100 * overlap >= percent * (size + other_size - overlap)
