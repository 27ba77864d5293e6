"""Distributed sum and lookup by key, for data with about one key per word of the corpus.

Using one Spark row per entry would shuffle many times the size of the text. Instead, each task
pre-aggregates or deduplicates its keys and emits one compressed row per shard, called a *bundle*.
Spark groups the bundles by shard like any other rows. A hot key appears only once per bundle.

Keys and values are matrices with one column per entry. Keys are integers, identified by their
``width`` (number of rows) and a 64-bit hash. Values are floats.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence

from tallyhouse.llm.arrays import (
    hash_columns,
    find_sorted_indices,
    run_lengths,
    iter_segment_slices,
    stable_argsort,
)
from tallyhouse.llm.tables import stage

BUNDLE_SCHEMA = "width long, shard long, keys binary, values binary"
MESSAGE_SCHEMA = "asker long, width long, shard long, content binary"

OVERFLOW_SENTINEL = 2**32 - 1
# Compressed matrix header: shape, byte size of the overflow values, and a delta-encoding flag.
HEADER_FORMAT = "<HII?"
HEADER_BYTES = struct.calcsize(HEADER_FORMAT)


def compress_matrix(matrix: np.ndarray) -> bytes:
    """Compress a matrix of 8-byte numbers, splitting each row into byte planes.

    Integers are stored in four bytes, and the few that overflow are stored separately in full. If
    the first row is sorted ascending, as it is for routed keys, it is delta-encoded.
    """
    overflow, is_sorted = b"", False
    if matrix.dtype != float:
        matrix = matrix.astype(np.uint64, copy=False)
        overflow = matrix[matrix >= OVERFLOW_SENTINEL].tobytes()
        matrix = np.minimum(matrix, OVERFLOW_SENTINEL).astype(np.uint32)
        if is_sorted := bool((matrix[0, 1:] >= matrix[0, :-1]).all()):
            matrix[0, 1:] = np.diff(matrix[0])
    planes = (
        np.ascontiguousarray(matrix)
        .view(np.uint8)
        .reshape(*matrix.shape, matrix.itemsize)
    )
    compressor = zstandard.ZstdCompressor(level=1).compressobj(size=matrix.nbytes)
    # Compress each byte plane as a separate block so that it gets its own entropy coding.
    blocks = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for row in planes
        for plane in row.T
    ]
    header = struct.pack(HEADER_FORMAT, *matrix.shape, len(overflow), is_sorted)
    return b"".join([header, overflow, *blocks, compressor.flush()])


def decompress_matrix(compressed: bytes, dtype: type = np.uint64) -> np.ndarray:
    """Restore a matrix compressed by :func:`compress_matrix`."""
    num_rows, num_cols, overflow_size, is_delta_encoded = struct.unpack_from(
        HEADER_FORMAT, compressed
    )
    storage_dtype = np.dtype(float if dtype is float else np.uint32)
    planes = np.frombuffer(
        zstandard.decompress(compressed[HEADER_BYTES + overflow_size :]), np.uint8
    )
    planes = planes.reshape(num_rows, storage_dtype.itemsize, num_cols)
    matrix = np.stack(planes.swapaxes(0, 1), axis=2).view(storage_dtype)[:, :, 0]
    if dtype is float:
        return matrix
    matrix = matrix.astype(np.uint64)
    if is_delta_encoded:
        matrix[0] = np.cumsum(matrix[0])
    matrix[matrix == OVERFLOW_SENTINEL] = np.frombuffer(
        compressed, np.uint64, overflow_size // 8, HEADER_BYTES
    )
    return matrix.view(dtype)


def decompress_matrices(
    compressed: Iterable[pa.Scalar], dtype: type = np.uint64
) -> np.ndarray:
    """Decompress the matrices in an Arrow column and stack them horizontally."""
    return np.hstack(
        [decompress_matrix(matrix.as_py(), dtype) for matrix in compressed]
    )


def build_bundles(
    keys: np.ndarray, values: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Sum the values by key and return one ``BUNDLE_SCHEMA`` row per non-empty shard."""
    routing = _ShardRouting(keys, num_shards)
    sums = np.array([np.bincount(routing.entry_of_key, row) for row in values])
    return pa.record_batch(
        {
            "width": np.full(len(routing.shards), len(keys)),
            "shard": routing.shards,
            "keys": routing.frozen(routing.distinct),
            "values": routing.frozen(sums),
        }
    )


def total(bundles_df: DataFrame, num_shards: int) -> DataFrame:
    """Merge the bundles of each width and shard into one, summing the values by key."""
    return bundles_df.groupBy("width", "shard").applyInArrow(
        lambda group: merge(group, num_shards), BUNDLE_SCHEMA
    )


def merge(bundles: pa.Table, num_shards: int) -> pa.Table:
    """Compute the :func:`total` of bundles locally, within a single task."""
    return pa.table(
        build_bundles(
            decompress_matrices(bundles["keys"]),
            decompress_matrices(bundles["values"], float),
            num_shards,
        )
    )


def distributed_lookup(
    requesters_df: DataFrame,
    key_fn: Callable[[Mapping], Sequence[np.ndarray]],
    result_fn: Callable[[Mapping, Sequence[np.ndarray]], pa.RecordBatch],
    schema: str,
    tables: Sequence[tuple[DataFrame, int]],
    num_shards: int,
    replicas: int = 1,
) -> DataFrame:
    """Look up the keys of each row in ``requesters_df`` and pass their values to ``result_fn``.

    Each row has a unique id ``asker``, and ``key_fn`` returns its key matrices, which must differ
    in width. Each item of ``tables`` pairs a result of :func:`total` with its number of values per
    key. For each key matrix, ``result_fn`` receives the values from all tables stacked vertically,
    with zeros for missing keys. Requests to each shard are spread across ``replicas`` tasks.
    """
    values_per_key = [num_values for _, num_values in tables]

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            for keys in key_fn(row):
                routing = _ShardRouting(keys, num_shards)
                yield pa.record_batch(
                    {
                        "asker": np.full(len(routing.shards), row["asker"]),
                        "width": np.full(len(routing.shards), len(keys)),
                        "shard": routing.shards,
                        "content": routing.frozen(routing.distinct),
                    }
                )

    def serve_requests(requests: pa.Table, shard_bundles: pa.Table) -> pa.Table:
        return requests.select(["asker", "width", "shard"]).append_column(
            "content",
            _lookup_in_shard(requests["content"], shard_bundles, values_per_key),
        )

    def build_result(requester: pa.Table, responses: pa.Table) -> pa.Table:
        (row,), responses = requester.to_pylist(), responses.sort_by("shard")
        values = []
        for keys in key_fn(row):
            payloads = responses["content"].filter(
                pc.equal(responses["width"], len(keys))
            )
            values.append(
                decompress_matrices(payloads, float).take(
                    _ShardRouting(keys, num_shards).entry_of_key, axis=1
                )
            )
        return pa.table(result_fn(row, values))

    lookup_df = tables[0][0].withColumn("table", lit(0))
    for table_index, (table_df, _) in enumerate(tables[1:], 1):
        lookup_df = lookup_df.union(table_df.withColumn("table", lit(table_index)))
    lookup_df = lookup_df.withColumn(
        "replica", explode(sequence(lit(0), lit(replicas - 1)))
    )
    replica = pmod(F.hash("asker"), lit(replicas))
    requests_df = requesters_df.mapInArrow(build_requests, MESSAGE_SCHEMA).withColumn(
        "replica", replica
    )
    group_cols = [col("width"), col("shard"), col("replica")]
    responses_df = (
        requests_df.groupBy(*group_cols)
        .cogroup(lookup_df.groupBy(*group_cols))
        .applyInArrow(serve_requests, MESSAGE_SCHEMA)
    )
    cogrouped = requesters_df.groupBy(col("asker")).cogroup(
        stage(responses_df).groupBy(col("asker"))
    )
    return cogrouped.applyInArrow(build_result, schema)


class _ShardRouting:
    """Deduplicates a key matrix and partitions it by shard, in the same order in every task."""

    def __init__(self, keys: np.ndarray, num_shards: int):
        hashes = hash_columns(keys)
        hash_order = stable_argsort(hashes)
        key_counts = run_lengths(hashes[hash_order])
        unique_indices = hash_order[np.cumsum(key_counts) - 1]
        shard_ids = hashes[unique_indices] % np.uint64(num_shards)
        # Sort each shard by the first key component, since shared prefixes compress better.
        order = stable_argsort(
            shard_ids << 32 | np.minimum(keys[0][unique_indices], OVERFLOW_SENTINEL)
        )
        entry_indices = np.empty(len(order), np.int32)
        entry_indices[order] = np.arange(len(order), dtype=np.int32)
        self._sizes = run_lengths(shard_ids[order])
        self.shards = shard_ids[order[np.cumsum(self._sizes) - 1]].astype(np.int64)
        self.distinct = keys.take(unique_indices[order], axis=1)
        self.entry_of_key = np.empty(len(hashes), np.int32)
        self.entry_of_key[hash_order] = np.repeat(entry_indices, key_counts)

    def frozen(self, matrix: np.ndarray) -> pa.Array:
        """Split a matrix with one column per distinct key by shard, and compress each slice."""
        return pa.array(
            [
                compress_matrix(matrix[:, segment])
                for segment in iter_segment_slices(self._sizes)
            ],
            pa.binary(),
        )


def _lookup_in_shard(
    requests: pa.ChunkedArray, shard_bundles: pa.Table, values_per_key: Sequence[int]
) -> pa.Array:
    """Look up each compressed key matrix in one shard of each table; return compressed values."""
    request_hashes = [
        hash_columns(decompress_matrix(request.as_py())) for request in requests
    ]
    target_hashes = np.concatenate([np.zeros(0, np.uint64), *request_hashes])
    values = np.zeros((sum(values_per_key), len(target_hashes)))
    table_slices = list(iter_segment_slices(np.array(values_per_key)))
    for bundle in shard_bundles.to_pylist():
        bundle_hashes = hash_columns(decompress_matrix(bundle["keys"]))
        order = stable_argsort(bundle_hashes)
        padded_values = np.pad(
            decompress_matrix(bundle["values"], float).take(order, axis=1),
            ((0, 0), (0, 1)),
        )
        indices = find_sorted_indices(bundle_hashes[order], target_hashes)
        values[table_slices[bundle["table"]]] = padded_values.take(indices, axis=1)
    request_sizes = np.array([len(hashes) for hashes in request_hashes], np.int64)
    return pa.array(
        [
            compress_matrix(values[:, segment])
            for segment in iter_segment_slices(request_sizes)
        ],
        pa.binary(),
    )
