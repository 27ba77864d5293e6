"""Approximate nearest neighbour search by inner product, using multiprobe LSH and exact reranking.

Each row is hashed into several tables, whose buckets are partitioned across shards. Each query is
routed to the shards holding the buckets it probes and scored exactly against their rows. The top
results are then merged across shards and tables. See :mod:`tallyhouse.llm.stable_hashing` for the
hashing scheme.

Queries and rows both need ``vec_id`` and ``embedding`` columns. Vectors are dropped if they are
null, empty or all zeros, contain a null or non-finite value, or have a null id. Rows are
deduplicated by id, shorter vectors are zero-padded, and other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    broadcast,
    col,
    collect_list,
    count,
    exists,
    flatten,
    forall,
    hypot,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
)

from tallyhouse.errors import InvalidOption
from tallyhouse.llm.arrays import (
    bounds,
    to_list_array,
    concat_ranges,
    run_lengths,
    iter_segment_slices,
)
from tallyhouse.llm.stable_hashing import LSHConfig, tune_lsh
from tallyhouse.llm.tables import hash_sample, meet_in_blocks, deduplicate_by_id, stage

# Target number of vector components per shard, or per block when a skewed shard is split.
SHARD_COMPONENTS = 1 << 20
QUERY_BATCH_SIZE = 256
HITS_SCHEMA = "query_id long, hits array<struct<distance: double, vec_id: long>>"


def fit(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    recall: float = 0.96,
    tables: int = 4,
    sample_queries: int = 200,
    sample_rows: int = 4_000,
    seed: int = 0,
) -> LSHConfig:
    """Tune the hashes and probes to reach the target ``recall`` for the ``k`` nearest neighbours.

    Recall is measured against a brute-force search over all rows, for at most ``sample_queries``
    queries. Bucket sizes are estimated from at most ``sample_rows`` rows. Both samples are selected
    by hash.
    """
    if k < 1 or tables < 1 or not 0 < recall <= 1:
        raise InvalidOption(
            "Ask for a neighbour and a table or more, and a recall up to 1."
        )
    queries, rows = _clean_vectors(queries), _clean_vectors(rows)
    norm = aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x))
    row_count, max_norm = rows.agg(count("*"), F.max(norm)).first()
    exact_config = LSHConfig(
        _infer_dimensions(queries, rows), max_norm or 1.0, seed=seed
    )

    query_sample = (
        hash_sample(queries, "id", sample_queries, seed).toArrow().sort_by("id")
    )
    ground_truth = _search(
        rows.sparkSession.createDataFrame(query_sample), rows, k, exact_config
    )
    # Small enough to broadcast: at most k rows per sampled query.
    ground_truth = broadcast(ground_truth.select("query_id", col("vec_id").alias("id")))
    sort_keys = [("query_id", "ascending"), ("id", "ascending")]
    neighbours = rows.join(ground_truth, "id").toArrow().sort_by(sort_keys)
    if not len(neighbours):
        return exact_config
    query_indices = np.searchsorted(
        query_sample["id"].to_numpy(), neighbours["query_id"].to_numpy()
    )
    query_vectors, neighbour_vectors, sample_vectors = (
        _embeddings_to_matrix(arrow_table["embedding"], exact_config.dimensions)
        for arrow_table in (
            query_sample,
            neighbours,
            hash_sample(rows, "id", sample_rows, seed).toArrow(),
        )
    )
    return tune_lsh(
        exact_config,
        query_vectors,
        query_indices,
        neighbour_vectors,
        sample_vectors,
        row_count,
        tables,
        recall,
    )


def search(queries: DataFrame, rows: DataFrame, k: int, config: LSHConfig) -> DataFrame:
    """Return each query's approximate top ``k`` rows by inner product, excluding its own id.

    Returns ``query_id``, a one-based ``rank``, ``vec_id`` and ``score``, the exact inner product in
    double precision. Ties are broken by the smaller id. A query whose buckets hold fewer than ``k``
    rows falls back to a full scan. The result is empty if either input is empty.
    """
    queries = _clean_vectors(queries)
    rows = _clean_vectors(rows)
    results_df = stage(_search(queries, rows, k, config))
    complete_ids_df = results_df.filter(col("rank") == k).select(
        col("query_id").alias("id")
    )
    fallback_queries_df = stage(queries.join(complete_ids_df, "id", "left_anti"))
    if fallback_queries_df.isEmpty():
        return results_df
    complete_results_df = results_df.join(
        fallback_queries_df.select(col("id").alias("query_id")), "query_id", "left_anti"
    )
    return complete_results_df.union(
        _search(fallback_queries_df, rows, k, LSHConfig(config.dimensions))
    )


def brute_force_search(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """Return the exact top ``k`` by scoring all rows in blocks, in the format of :func:`search`."""
    queries = _clean_vectors(queries)
    rows = _clean_vectors(rows)
    return _search(queries, rows, k, LSHConfig(_infer_dimensions(queries, rows)))


def measure_recall(found: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``ground_truth`` neighbours in ``found``, or 1 if there are none."""
    join_keys = ["query_id", "vec_id"]
    joined_df = ground_truth.select(*join_keys).join(
        found.select(*join_keys, lit(1).alias("found")), join_keys, "left"
    )
    hit_count, expected_count = joined_df.agg(count("found"), count("*")).first()
    return hit_count / expected_count if expected_count else 1.0


def _clean_vectors(vectors_df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_df = vectors_df.filter(is_finite & exists("embedding", lambda x: x != 0))
    return deduplicate_by_id(
        valid_df.select(col("vec_id").cast("long").alias("id"), "embedding"), "id"
    )


def _infer_dimensions(queries: DataFrame, rows: DataFrame) -> int:
    return queries.union(rows).agg(F.max(size("embedding"))).first()[0] or 1


def _embeddings_to_matrix(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    matrix = np.zeros((len(embeddings), dimensions))
    mask = np.arange(dimensions) < embeddings.value_lengths().to_numpy()[:, None]
    matrix[mask] = embeddings.flatten().to_numpy()
    return matrix


def _search(
    queries: DataFrame, rows: DataFrame, k: int, config: LSHConfig
) -> DataFrame:
    num_shards = max(math.ceil(rows.count() * config.dimensions / SHARD_COMPONENTS), 1)

    def rerank(probes: pa.Table, index_block: pa.Table) -> pa.Table:
        return _top_k_in_shard(probes, index_block, k, config.dimensions)

    probes_df = _build_probes(queries, config, num_shards)
    index_df = _build_index(rows, config, num_shards)
    hits_df = meet_in_blocks(
        probes_df, index_df, rerank, HITS_SCHEMA, 2 * SHARD_COMPONENTS
    )
    # A query that probes a hot bucket gets one list per block, so salt and aggregate in two stages.
    top_k = F.slice(sort_array(array_distinct(flatten(collect_list("hits")))), 1, k)
    salt = pmod(F.hash("hits"), lit(math.isqrt(num_shards)))
    hits_df = hits_df.groupBy("query_id", salt).agg(top_k.alias("hits"))
    hits_df = hits_df.groupBy("query_id").agg(top_k.alias("hits"))
    return hits_df.select("query_id", posexplode("hits").alias("place", "hit")).select(
        "query_id",
        (col("place") + 1).alias("rank"),
        "hit.vec_id",
        (0.0 - col("hit.distance")).alias("score"),
    )


def _assign_shards(buckets: np.ndarray, table: int, num_shards: int) -> np.ndarray:
    return table * num_shards + (buckets % np.uint64(num_shards)).astype(np.int64)


def _build_index(rows: DataFrame, config: LSHConfig, num_shards: int) -> DataFrame:
    """Emit each row once per hash table, with its ``bucket`` in that table."""

    def assign_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _embeddings_to_matrix(batch["embedding"], config.dimensions)
            for table in range(config.tables):
                buckets = config.buckets(vectors, table)
                sharded_batch = batch.append_column(
                    "group", pa.array(_assign_shards(buckets, table, num_shards))
                )
                yield sharded_batch.append_column(
                    "bucket", pa.array(buckets.view(np.int64))
                )

    index_df = rows.mapInArrow(
        assign_buckets, f"{rows.schema.toDDL()}, group long, bucket long"
    )
    return index_df.withColumn("weight", lit(config.dimensions))


def _build_probes(queries: DataFrame, config: LSHConfig, num_shards: int) -> DataFrame:
    """Emit each query once per probed shard, with its ``buckets`` there, most likely first."""

    def route_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), QUERY_BATCH_SIZE):
                query_batch = batch.slice(start, QUERY_BATCH_SIZE)
                for table in range(config.tables):
                    yield _build_probe_batch(query_batch, config, table, num_shards)

    probes_df = queries.mapInArrow(
        route_queries, f"{queries.schema.toDDL()}, group long, buckets array<long>"
    )
    return probes_df.withColumn("weight", size("buckets") + config.dimensions)


def _build_probe_batch(
    queries: pa.RecordBatch, config: LSHConfig, table: int, num_shards: int
) -> pa.RecordBatch:
    buckets = config.probe(
        _embeddings_to_matrix(queries["embedding"], config.dimensions), table
    )
    shard_order = np.argsort(
        _assign_shards(buckets, table, num_shards), axis=1, kind="stable"
    )
    query_indices = np.repeat(np.arange(len(queries)), buckets.shape[1])
    buckets = np.take_along_axis(buckets, shard_order, 1).ravel()
    shard_ids = _assign_shards(buckets, table, num_shards)
    sizes = run_lengths(shard_ids * len(queries) + query_indices)
    starts = bounds(sizes)[:-1]
    probe_batch = queries.take(query_indices[starts]).append_column(
        "group", pa.array(shard_ids[starts])
    )
    return probe_batch.append_column(
        "buckets", to_list_array(buckets.view(np.int64), sizes)
    )


def _top_k_in_shard(
    probes: pa.Table, index_block: pa.Table, k: int, dimensions: int
) -> pa.Table:
    """Return each query's top ``k`` hits within its probed buckets.

    The distance is the negated score, so an ascending sort puts the best hit first.
    """
    index_block = index_block.sort_by("bucket")
    bucket_keys = index_block["bucket"].to_numpy()
    ids = index_block["id"].to_numpy()
    vectors = _embeddings_to_matrix(index_block["embedding"], dimensions)
    bucket_lists = probes["buckets"].combine_chunks()
    probed_buckets = bucket_lists.flatten().to_numpy()
    starts = np.searchsorted(bucket_keys, probed_buckets)
    sizes = np.searchsorted(bucket_keys, probed_buckets, "right") - starts

    hit_distances, hit_ids = [np.zeros(0)], [ids[:0]]
    for query_id, query, bucket_slice in zip(
        probes["id"].to_numpy(),
        _embeddings_to_matrix(probes["embedding"], dimensions),
        iter_segment_slices(bucket_lists.value_lengths().to_numpy()),
        strict=True,
    ):
        candidates = concat_ranges(starts[bucket_slice], sizes[bucket_slice])
        candidates = candidates[ids[candidates] != query_id]
        # Unlike matmul, einsum gives bit-identical scores for the same pair in every task.
        distances = -np.einsum("ij,j->i", vectors[candidates], query)
        if len(candidates) > k:
            within_cutoff = distances <= np.partition(distances, k - 1)[k - 1]
            candidates = candidates[within_cutoff]
            distances = distances[within_cutoff]
        top_k = np.lexsort([ids[candidates], distances])[:k]
        hit_distances.append(distances[top_k])
        hit_ids.append(ids[candidates[top_k]])
    columns = [np.concatenate(hit_distances), np.concatenate(hit_ids)]
    hits = pa.StructArray.from_arrays(columns, ["distance", "vec_id"])
    lengths = np.array([len(neighbour_ids) for neighbour_ids in hit_ids[1:]], np.int64)
    return pa.table({"query_id": probes["id"], "hits": to_list_array(hits, lengths)})
