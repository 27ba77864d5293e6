"""Tokenize batches of texts within a task, without creating a Python object per token."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.arrays import (
    bounds,
    concat_ranges,
    run_lengths,
    iter_segment_slices,
)

CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words for a batch of texts, concatenated in text order."""

    distinct: pa.Array
    """The vocabulary of distinct words."""
    codes: np.ndarray
    """The index into ``distinct`` of each word occurrence."""
    counts: np.ndarray
    """The number of words in each text."""

    def framed(
        self, values: np.ndarray, before: int, after: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map words to ``values``, which has one entry per distinct word, and zero-pad each text.

        Returns the concatenated sequences and the padded length of each text.
        """
        lengths = self.counts + before + after
        offsets = bounds(lengths)
        padded = np.zeros(offsets[-1], values.dtype)
        padded[concat_ranges(offsets[:-1] + before, self.counts)] = values[self.codes]
        return padded, lengths


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch],
    chunk_bytes: int = CHUNK_BYTES,
    columns: Sequence[str] = ("text",),
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most ``chunk_bytes`` across ``columns``, plus one row."""
    for batch in batches:
        row_sizes = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy() for name in columns
        )
        for row_slice in iter_segment_slices(
            run_lengths(bounds(row_sizes)[:-1] // chunk_bytes)
        ):
            yield batch[row_slice]
            # Arrow's pool would otherwise retain this memory, leaving it unavailable to NumPy and the JVM.
            pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array, lower: bool = True) -> TokenizedTexts:
    """Tokenize on ASCII whitespace, optionally lowercasing A-Z. Null texts yield no words."""
    texts = texts.fill_null("")
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    tokens = token_lists.flatten()
    is_word = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_word).dictionary_encode()
    text_ids = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
    counts = np.bincount(text_ids, minlength=len(texts))
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), counts)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word's bytes that is stable across processes."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))
