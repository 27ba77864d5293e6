"""Train word vectors with random indexing and pool them into one vector per document.

Each term has a fixed, sparse *index vector* with a few random +1 or -1 entries. Its *context
vector* is the sum of its neighbours' index vectors across the corpus. Each word maps to two terms:
its spelling and its shape, such as ``Aa,`` for "Hello,". Rare words with little context therefore
stay similar to other words of the same shape. Terms are hashed into a fixed-size table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import segment_ids, splitmix64, iter_segment_slices
from tallyhouse.llm.bundles import (
    BUNDLE_SCHEMA,
    build_bundles,
    decompress_matrix,
    total,
)
from tallyhouse.llm.words import (
    TokenizedTexts,
    hash_words,
    split_words,
    split_batches_by_size,
)

SPELLINGS, SHAPES = 1 << 14, 1 << 11
NUM_TERMS = SPELLINGS + SHAPES
DIMENSIONS, INDEX_ENTRIES = 64, 4
NUM_SHARDS = 64

# Word shapes collapse each run of uppercase letters, other letters or digits to one character.
SHAPE_RULES = ((r"\p{Lu}+", "A"), (r"[\p{Ll}\p{Lo}\p{M}]+", "a"), (r"\p{N}+", "0"))

# The mean of a document's word vectors, followed by four summary statistics.
NUM_FEATURES = 2 * DIMENSIONS + 4
WORDS_AT_ONCE = 1 << 14


def train_word_vectors(texts: DataFrame) -> np.ndarray:
    """Return one unit vector per term, combining its index vector and its context in ``texts``.

    Each task accumulates integer values in a ``NUM_TERMS`` by ``DIMENSIONS`` matrix, so the result
    has the same shape for any corpus and does not depend on the partitioning.
    """

    def accumulate_contexts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        contexts = np.zeros((NUM_TERMS, DIMENSIONS))
        for chunk in split_batches_by_size(batches):
            words = split_words(chunk["text"], lower=False)
            text_ids = segment_ids(words.counts)
            bigram_starts = np.flatnonzero(text_ids[1:] == text_ids[:-1])
            for terms in _term_indices(words).T:
                left = terms[bigram_starts]
                right = terms[bigram_starts + 1]
                _add_index_vectors(contexts, left, right)
                _add_index_vectors(contexts, right, left)
        nonzero_rows = np.flatnonzero(contexts.any(axis=1))
        yield build_bundles(
            nonzero_rows[None].astype(np.uint64), contexts[nonzero_rows].T, NUM_SHARDS
        )

    contexts, index_vectors = np.zeros((2, NUM_TERMS, DIMENSIONS))
    for shard in total(
        texts.select("text").mapInArrow(accumulate_contexts, BUNDLE_SCHEMA), NUM_SHARDS
    ).collect():
        contexts[decompress_matrix(shard["keys"])[0]] = decompress_matrix(
            shard["values"], float
        ).T
    _add_index_vectors(index_vectors, np.arange(NUM_TERMS), np.arange(NUM_TERMS))
    return _l2_normalise(_l2_normalise(index_vectors) + _l2_normalise(contexts)).astype(
        np.float32
    )


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Pool each text's word vectors into ``NUM_FEATURES`` features, all zero if it has no words.

    The features are the mean vector, its squared norm, the mean similarity of adjacent words, the
    fraction of distinct words and ``log1p`` of the word count.
    """
    words = split_words(texts, lower=False)
    terms = _term_indices(words)
    features = np.zeros((len(texts), NUM_FEATURES))
    for row, text_slice in zip(
        features, iter_segment_slices(words.counts), strict=True
    ):
        if not (word_count := text_slice.stop - text_slice.start):
            continue
        vector_sum = np.zeros(2 * DIMENSIONS)
        similarity_sum = 0.0
        for start in range(0, word_count, WORDS_AT_ONCE):
            # Overlap by one word to include the pair that spans the chunk boundary.
            chunk = terms[text_slice][start : start + WORDS_AT_ONCE + 1]
            word_vectors = vectors[chunk].reshape(len(chunk), -1)
            vector_sum += word_vectors[:WORDS_AT_ONCE].sum(axis=0)
            similarity_sum += float(
                np.einsum("ij,ij->", word_vectors[1:], word_vectors[:-1])
            )
        mean = vector_sum / word_count
        distinct_count = 1 + np.count_nonzero(np.diff(np.sort(words.codes[text_slice])))
        row[:-4] = mean
        row[-4:] = (
            mean @ mean,
            similarity_sum / max(word_count - 1, 1),
            distinct_count / word_count,
            np.log1p(word_count),
        )
    return features


def _term_indices(words: TokenizedTexts) -> np.ndarray:
    """Return the term table row indices of each word's spelling and shape."""
    shapes = words.distinct
    for pattern, replacement in SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    shapes = shapes.dictionary_encode()
    shape_rows = (
        SPELLINGS + hash_words(shapes.dictionary)[shapes.indices.to_numpy()] % SHAPES
    )
    spelling_rows = hash_words(words.distinct) % SPELLINGS
    return np.column_stack([spelling_rows, shape_rows]).astype(np.int32)[words.codes]


def _add_index_vectors(table: np.ndarray, rows: np.ndarray, terms: np.ndarray) -> None:
    """Add the index vector of ``terms[i]`` to ``table[rows[i]]`` in place, for each ``i``."""
    hashes = splitmix64(np.arange(INDEX_ENTRIES * NUM_TERMS)).reshape(
        INDEX_ENTRIES, NUM_TERMS
    )
    for entry_hashes in hashes:
        positions = (entry_hashes % DIMENSIONS).astype(np.int32)
        signs = np.where(entry_hashes >> 63, 1.0, -1.0)
        np.add.at(table.reshape(-1), rows * DIMENSIONS + positions[terms], signs[terms])


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms, norms, 1)
