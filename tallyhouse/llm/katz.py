"""Score texts with a distributed, unpruned Katz backoff n-gram model.

A token seen ``c`` times after its context has probability ``c* / T``, where ``T`` is the context
count and ``c*`` is ``c`` minus its Good-Turing discount. Any other token has probability
``alpha * P(token | the context without its first word)``, where the backoff weight ``alpha``
redistributes exactly the discounted mass, so the probabilities for each context sum to one.

The counts and the sums used to compute ``alpha`` are hash-partitioned tables in shared storage.
They are never broadcast: each block of texts looks up only the n-grams it contains.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, monotonically_increasing_id, octet_length

from tallyhouse.errors import InvalidOption
from tallyhouse.llm.arrays import bounds, segment_ids, find_sorted_indices
from tallyhouse.llm.bundles import (
    BUNDLE_SCHEMA,
    build_bundles,
    compress_matrix,
    distributed_lookup,
    merge,
    decompress_matrix,
    total,
)
from tallyhouse.llm.tables import stage, get_document_texts
from tallyhouse.llm.words import hash_words, split_words, split_batches_by_size

# Bytes of text a task processes at once. The model tables get one shard per block of training text.
BLOCK_BYTES = 6 << 20

# Token codes for the start-of-text padding and the end-of-text token.
START, END = 0, 1

# Approximate number of frequent words given short codes, which compress well. Other words use their hash.
SHORT_CODES = 1 << 20

# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.1


@dataclass(frozen=True)
class SmoothingParams:
    """Parameters for converting n-gram counts to smoothed probabilities."""

    discounts: np.ndarray
    """Entry ``[n - 1, c]`` is the discount for an n-gram seen ``c`` times. The last column is zero."""
    tokens: int
    vocabulary: int
    spare: float
    """Total discounted unigram mass, split evenly across the vocabulary and one unknown word."""

    def given_up(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return the discount for each n-gram count of the given order."""
        return self.discounts[order - 1].take(counts.astype(np.int64), mode="clip")

    def kept(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return the discounted counts. Unigrams also receive their share of the ``spare`` mass."""
        discounted = counts - self.given_up(order, counts)
        return (
            discounted + (self.spare or 1) / (self.vocabulary + 1)
            if order == 1
            else discounted
        )


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz backoff model. Both tables store bundles; see :mod:`tallyhouse.llm.bundles`."""

    order: int
    smoothing: SmoothingParams
    shards: int
    codebook: Broadcast
    grams: DataFrame
    """N-gram counts for all orders."""
    contexts: DataFrame
    """Per context: its count, its discounted mass, and the lower-order mass of its continuations."""


def fit(docs: DataFrame, order: int = 2, max_discounted: int = 5) -> KatzModel:
    """Fit a model by counting all n-grams in ``docs`` up to ``order``, without pruning.

    Texts are split on ASCII whitespace, A-Z is lower-cased, and an end token is appended to each.
    Counts above ``max_discounted`` are not discounted. If that leaves a context with no discounted
    mass, its count is incremented by one so that no token has zero probability after it. With no
    training documents, every token is the unknown word and has probability one.
    """
    if order < 1 or max_discounted < 1:
        raise InvalidOption(
            "The order and the largest discounted count must be at least 1."
        )
    texts = get_document_texts(docs)
    num_shards = _count_blocks(texts)
    codebook = docs.sparkSession.sparkContext.broadcast(
        _build_codebook(texts, num_shards)
    )

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches_by_size(batches, BLOCK_BYTES):
            stream, _ = _encode_texts(block["text"], codebook.value, order)
            for width in range(1, order + 1):
                ngrams = _sliding_windows(stream, width)[:, stream != START]
                yield build_bundles(ngrams, np.ones((1, ngrams.shape[1])), num_shards)

    grams = stage(
        total(texts.select("text").mapInArrow(count_ngrams, BUNDLE_SCHEMA), num_shards)
    )
    smoothing = _estimate_smoothing(grams, order, max_discounted)
    contexts = stage(_aggregate_contexts(grams, order, smoothing, num_shards))
    return KatzModel(order, smoothing, num_shards, codebook, grams, contexts)


def score(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Compute each document's ``score``, its log10 probability under ``model``.

    Also returns ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``, a unigram
    baseline with additive smoothing of ``BASE_SMOOTHING``. Scores are always finite.

    A null or empty text is scored as just the end token. Rows with a null ``doc_id`` are dropped,
    the rest are deduplicated by ``doc_id``, and other columns are ignored. Empty input gives empty
    output.
    """
    order = model.order
    smoothing = model.smoothing
    codebook = model.codebook

    def encode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches_by_size(batches, BLOCK_BYTES):
            stream, lengths = _encode_texts(block["text"], codebook.value, order)
            doc_metadata = np.array([block["doc_id"].to_numpy(), lengths])
            yield pa.record_batch(
                {
                    "docs": [compress_matrix(doc_metadata)],
                    "stream": [compress_matrix(stream[None])],
                }
            )

    def extract_ngrams(block: Mapping) -> list[np.ndarray]:
        (stream,) = decompress_matrix(block["stream"])
        return [_sliding_windows(stream, width) for width in range(1, order + 1)]

    def score_block(block: Mapping, found: Sequence[np.ndarray]) -> pa.RecordBatch:
        doc_ids, lengths = decompress_matrix(block["docs"], np.int64)
        positions = np.flatnonzero(decompress_matrix(block["stream"])[0] != START)
        doc_idx = segment_ids(lengths)[positions]
        counts = found[0][0, positions]
        base_total = smoothing.tokens + BASE_SMOOTHING * (smoothing.vocabulary + 1)
        base_probability = (counts + BASE_SMOOTHING) / base_total
        probability = _backoff_probability(order, positions, found, smoothing)
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_tokens": np.bincount(doc_idx),
                "n_known": np.bincount(doc_idx, counts > 0).astype(np.int64),
                "base_score": np.bincount(doc_idx, np.log10(base_probability)),
                "score": np.bincount(doc_idx, np.log10(probability)),
            }
        )

    texts = get_document_texts(docs)
    blocks = texts.mapInArrow(encode_blocks, "docs binary, stream binary")
    return distributed_lookup(
        stage(blocks.withColumn("asker", monotonically_increasing_id())),
        extract_ngrams,
        score_block,
        "doc_id long, n_tokens long, n_known long, base_score double, score double",
        [(model.grams, 1), (model.contexts, 3)],
        model.shards,
        replicas=max(round(_count_blocks(texts) / model.shards), 1),
    )


def good_turing_discounts(
    count_of_counts: Mapping[int, int], max_discounted: int
) -> np.ndarray:
    """Compute the discount for each count from 0 to ``max_discounted + 1`` using Katz's formula.

    ``count_of_counts[c]`` is the number of n-grams seen ``c`` times. If these are too irregular for
    every discount ratio to lie between 0 and 1, the cutoff is lowered. If no cutoff works, each
    count from 1 to ``max_discounted`` gets an absolute discount of 0.5.
    """
    histogram = np.array(
        [count_of_counts.get(count, 0) for count in range(max_discounted + 2)], float
    )
    discounts = np.zeros(max_discounted + 2)
    for cutoff in range(max_discounted, 1, -1):
        if (
            not histogram[1 : cutoff + 2].all()
            or (cutoff + 1) * histogram[cutoff + 1] >= histogram[1]
        ):
            continue
        counts = np.arange(1, cutoff + 1)
        correction = (cutoff + 1) * histogram[cutoff + 1] / histogram[1]
        turing_ratios = (
            (counts + 1) * histogram[counts + 1] / (counts * histogram[counts])
        )
        discount_ratios = (turing_ratios - correction) / (1 - correction)
        if ((discount_ratios > 0) & (discount_ratios < 1)).all():
            discounts[counts] = counts * (1 - discount_ratios)
            return discounts
    discounts[1:-1] = 0.5
    return discounts


def _backoff_probability(
    order: int,
    tokens: np.ndarray,
    found: Sequence[np.ndarray],
    smoothing: SmoothingParams,
) -> np.ndarray:
    """Return the probability of the token at each position in ``tokens``, given the previous ``order - 1``.

    ``found[n - 1]`` holds the lookup results for the n-gram ending at each position: its count,
    followed by its statistics as a context.
    """
    counts = found[order - 1][0, tokens]
    probability = smoothing.kept(order, counts) / _context_total(
        order, tokens, found, smoothing
    )
    if order > 1:
        unseen = tokens[counts == 0]
        _, discounted_mass, lower_order_mass = found[order - 2][1:, unseen - 1]
        discounted_mass[discounted_mass == 0] = 1
        alpha_numerator = discounted_mass / _context_total(
            order, unseen, found, smoothing
        )
        alpha_denominator = 1 - lower_order_mass / _context_total(
            order - 1, unseen, found, smoothing
        )
        lower_order_probability = _backoff_probability(
            order - 1, unseen, found, smoothing
        )
        probability[counts == 0] = (
            alpha_numerator / alpha_denominator * lower_order_probability
        )
    return probability


def _context_total(
    order: int,
    tokens: np.ndarray,
    found: Sequence[np.ndarray],
    smoothing: SmoothingParams,
) -> np.ndarray | int:
    """Return the count of each token's context, plus one if the context has no discounted mass."""
    if order == 1:
        return smoothing.tokens + (smoothing.spare == 0)
    context_counts, discounted_mass = found[order - 2][1:3, tokens - 1]
    return context_counts + (discounted_mass == 0)


def _count_blocks(texts: DataFrame) -> int:
    """Return the number of blocks the texts need, or the default parallelism if that is larger."""
    total_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
    return max(
        math.ceil(total_bytes / BLOCK_BYTES),
        texts.sparkSession.sparkContext.defaultParallelism,
    )


def _build_codebook(texts: DataFrame, num_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of each shard's most frequent words, and their frequency-ranked codes."""
    codes_per_shard = SHORT_CODES // num_shards

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches_by_size(batches, BLOCK_BYTES):
            words = split_words(block["text"])
            yield build_bundles(
                hash_words(words.distinct)[None],
                np.bincount(words.codes)[None],
                num_shards,
            )

    def select_top_words(bundles: pa.Table) -> pa.Table:
        (shard,) = merge(bundles, num_shards).to_pylist()
        (hashes,), (counts,) = decompress_matrix(
            shard["keys"], np.int64
        ), decompress_matrix(shard["values"], float)
        top_idx = np.argsort(-counts)[: max(codes_per_shard, 1)]
        return pa.table({"hash": hashes[top_idx], "count": counts[top_idx]})

    counts_by_shard = (
        texts.select("text").mapInArrow(count_words, BUNDLE_SCHEMA).groupBy("shard")
    )
    top_words = stage(
        counts_by_shard.applyInArrow(select_top_words, "hash long, count double")
    )
    if not codes_per_shard:
        top_words = top_words.orderBy(desc("count")).limit(SHORT_CODES)
    hashes = top_words.toArrow().sort_by([("count", "descending")])["hash"].to_numpy()
    ranks = np.argsort(hashes.view(np.uint64))
    return hashes.view(np.uint64)[ranks], (ranks + END + 1).astype(np.uint32)


def _encode_texts(
    texts: pa.Array, codebook: tuple[np.ndarray, np.ndarray], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as one stream of codes, with start padding and end tokens, and their lengths."""
    frequent_hashes, short_codes = codebook
    words = split_words(texts)
    hashes = hash_words(words.distinct)
    codes = hashes | np.uint64(1 << 63)
    codebook_idx = find_sorted_indices(frequent_hashes, hashes)
    codes[codebook_idx >= 0] = short_codes[codebook_idx[codebook_idx >= 0]]
    stream, lengths = words.framed(codes, before=order - 1, after=1)
    stream[bounds(lengths)[1:] - 1] = END
    return stream, lengths


def _sliding_windows(stream: np.ndarray, width: int) -> np.ndarray:
    """Return the window of ``width`` codes ending at each position, one column per position."""
    return np.lib.stride_tricks.sliding_window_view(
        np.pad(stream, (width - 1, 0)), width
    ).T


def _estimate_smoothing(
    grams: DataFrame, order: int, max_discounted: int
) -> SmoothingParams:
    """Estimate the smoothing parameters from the n-gram count-of-counts histogram."""
    count_cap = max_discounted + 2

    def build_histograms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            (counts,) = decompress_matrix(shard["values"], float)
            capped_counts = np.minimum(counts, count_cap).astype(np.int64)
            yield pa.record_batch(
                {
                    "width": np.full(count_cap + 1, shard["width"]),
                    "times": np.arange(count_cap + 1),
                    "grams": np.bincount(capped_counts, minlength=count_cap + 1),
                    "tokens": np.bincount(capped_counts, counts, count_cap + 1).astype(
                        np.int64
                    ),
                }
            )

    histograms = grams.select("width", "values").mapInArrow(
        build_histograms, "width long, times long, grams long, tokens long"
    )
    histograms = histograms.groupBy("width", "times").sum("grams", "tokens")
    count_of_counts = [{} for _ in range(order)]
    total_tokens = 0
    for width, count, num_ngrams, num_tokens in histograms.collect():
        count_of_counts[width - 1][count] = num_ngrams
        total_tokens += num_tokens if width == 1 else 0
    discounts = np.array(
        [
            good_turing_discounts(histogram, max_discounted)
            for histogram in count_of_counts
        ]
    )
    discounted_mass = sum(
        count_of_counts[0].get(count, 0) * discount
        for count, discount in enumerate(discounts[0])
    )
    return SmoothingParams(
        discounts,
        total_tokens,
        sum(count_of_counts[0].values()),
        float(discounted_mass),
    )


def _aggregate_contexts(
    grams: DataFrame, order: int, smoothing: SmoothingParams, num_shards: int
) -> DataFrame:
    """Sum the statistics of each context's continuations across all shards."""

    def extract_suffixes(shard: Mapping) -> list[np.ndarray]:
        return [decompress_matrix(shard["keys"])[1:]]

    def sum_by_context(shard: Mapping, found: Sequence[np.ndarray]) -> pa.RecordBatch:
        width, (counts,) = shard["width"], decompress_matrix(shard["values"], float)
        lower_order_mass = smoothing.kept(width - 1, found[0][0])
        values = np.array([counts, smoothing.given_up(width, counts), lower_order_mass])
        return build_bundles(decompress_matrix(shard["keys"])[:-1], values, num_shards)

    higher_order = grams.filter("width > 1").withColumn(
        "asker", col("width") * num_shards + col("shard")
    )
    lower_order = grams.filter(col("width") < order)
    return total(
        distributed_lookup(
            higher_order,
            extract_suffixes,
            sum_by_context,
            BUNDLE_SCHEMA,
            [(lower_order, 1)],
            num_shards,
        ),
        num_shards,
    )
