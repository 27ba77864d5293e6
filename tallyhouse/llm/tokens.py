"""Tokenize documents with a pretrained tokenizer and split the token ids into pieces."""

from __future__ import annotations

import re
import string
import struct
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, posexplode
from tokenizers import Tokenizer

from tallyhouse.errors import InvalidOption
from tallyhouse.llm.arrays import to_list_array, iter_segment_slices
from tallyhouse.llm.words import split_words, split_batches_by_size

TOKEN_ID_DTYPE = np.dtype("<u4")

WORD_CACHE_SIZE = 750_000
ENCODE_BATCH_SIZE = 2_000

# ASCII letters with an optional trailing period or comma. The examples validate the fast path.
PLAIN_WORD_PATTERN = re.compile(r"([A-Za-z]+)([.,]?)")
PLAIN_WORD_EXAMPLES = (string.ascii_letters, "Hello,", "WORLD.", "unheardof")


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``max_length`` ids.

    ``tokenizer_file`` is the path to a ``tokenizers`` JSON file on the driver. Returns ``doc_id``,
    ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32 values). Only a document's last piece can be shorter than ``max_length``.

    Every row is treated as a document, including duplicates and null ids, because a data mixture
    repeats documents on purpose. A null or empty text yields one piece containing only ``end_id``.
    Other columns are ignored.
    """
    if max_length < 1:
        raise InvalidOption("A piece must have room for at least one token.")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    end_token = np.array([end_id], TOKEN_ID_DTYPE).tobytes()
    piece_bytes = max_length * TOKEN_ID_DTYPE.itemsize

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _CachingEncoder(tokenizer_json)
        for chunk in split_batches_by_size(batches):
            encoded_docs = [ids + end_token for ids in encoder.encode(chunk["text"])]
            pieces = [
                [
                    ids[start : start + piece_bytes]
                    for start in range(0, len(ids), piece_bytes)
                ]
                for ids in encoded_docs
            ]
            yield pa.record_batch({"doc_id": chunk["doc_id"], "pieces": pieces})

    texts_df = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    tokenized_df = texts_df.mapInArrow(
        tokenize_batches, "doc_id long, pieces array<binary>"
    )
    return tokenized_df.select(
        "doc_id", posexplode("pieces").alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * max_length).alias("start"),
        (octet_length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("length"),
        "ids",
    )


class _CachingEncoder:
    """A tokenizer wrapper that caches ids per word when doing so does not change the output.

    Caching is valid for vocabularies that use an end-of-word suffix and discard whitespace. Other
    tokenizers encode whole texts. If a tokenizer only lowercases plain words and splits off their
    punctuation, a fast path sends those words directly to its model, at a quarter of the cost.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        has_word_suffix = bool(
            getattr(self._tokenizer.model, "end_of_word_suffix", None)
        )
        self._by_word = has_word_suffix and not self._encode_text(" \t\n\v\f\r")
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()
        self._split_letters = self._tokenizer.model.tokenize
        self._marks = {
            punctuation: self._encode_text(punctuation)
            for punctuation in ("", ".", ",")
        }
        self._takes_plain_words = all(
            self._encode_plain(*PLAIN_WORD_PATTERN.fullmatch(word).groups())
            == self._encode_text(word)
            for word in PLAIN_WORD_EXAMPLES
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text as bytes."""
        if not self._by_word:
            return [self._encode_text(text or "") for text in texts.to_pylist()]
        words = split_words(texts, lower=False)
        ids = self._recall(words.distinct).take(words.codes)
        return pc.binary_join(to_list_array(ids, words.counts), b"").to_pylist()

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up ids for distinct words, encoding misses. The cache uses Arrow to save memory."""
        if len(self._known) > WORD_CACHE_SIZE:
            self._known = self._known.schema.empty_table()
        word_indices = pc.index_in(self._known["word"], words)
        is_new = np.ones(len(words), bool)
        is_new[word_indices.drop_null().to_numpy()] = False
        new_words = words.filter(is_new)
        new_entries = [
            new_words,
            self._encode_words(new_words.to_numpy(zero_copy_only=False)),
        ]
        self._known = pa.concat_tables(
            [self._known, pa.table(new_entries, schema=self._known.schema)]
        )
        word_indices = np.append(
            word_indices.fill_null(-1).to_numpy(), np.flatnonzero(is_new)
        )
        cache_indices = np.empty(len(words), np.int64)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        return self._known["ids"].combine_chunks().take(cache_indices)

    def _encode_text(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        ).tobytes()

    def _encode_plain(self, letters: str, punctuation: str) -> bytes:
        ids = [token.id for token in self._split_letters(letters.lower())]
        return struct.pack(f"<{len(ids)}I", *ids) + self._marks[punctuation]

    def _encode_words(self, words: Sequence[str]) -> list[bytes]:
        matches = (
            self._takes_plain_words and PLAIN_WORD_PATTERN.fullmatch(word)
            for word in words
        )
        fast_path_ids = [
            self._encode_plain(*match.groups()) if match else None for match in matches
        ]
        fallback_words = [
            word for word, ids in zip(words, fast_path_ids, strict=True) if ids is None
        ]
        fallback_ids = self._encode_in_calls(fallback_words)
        return [next(fallback_ids) if ids is None else ids for ids in fast_path_ids]

    def _encode_in_calls(self, words: Sequence[str]) -> Iterator[bytes]:
        for start in range(0, len(words), ENCODE_BATCH_SIZE):
            batch = words[start : start + ENCODE_BATCH_SIZE]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoded.ids, TOKEN_ID_DTYPE).tobytes()
            sizes = (
                np.bincount(np.array(encoded.word_ids, int), minlength=len(batch))
                * TOKEN_ID_DTYPE.itemsize
            )
            yield from (ids[segment] for segment in iter_segment_slices(sizes))
