"""Tests for nearest-neighbour search, checked against a brute-force NumPy search."""

import math
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.errors import InvalidOption
from tallyhouse.llm import jobs, neighbours
from tallyhouse.llm.stable_hashing import LSHConfig
from tests.llm.support import write_data_dir, make_dirty

INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, math.nan],
    [math.inf, 1.0],
    [-math.inf, 1.0],
]


def make_embeddings(spark, vectors):
    rows = list(
        enumerate(vectors.tolist() if isinstance(vectors, np.ndarray) else vectors)
    )
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>").coalesce(
        3
    )


def check_and_compute_recall(result, vectors, k=20):
    """Check ranks, scores and tie-breaking for every 20th vector, and return recall@k."""
    vectors = vectors.astype(np.float32).astype(float)
    rows = sorted(result.collect())
    hits = 0
    query_ids = range(0, len(vectors), 20)
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        top_k = [row for row in rows if row.query_id == query_id]
        assert [row.rank for row in top_k] == list(range(1, k + 1))
        assert [row.score for row in top_k] == pytest.approx(
            [scores[row.vec_id] for row in top_k]
        )
        assert top_k == sorted(top_k, key=lambda row: (-row.score, row.vec_id))
        hits += len(
            {row.vec_id for row in top_k} & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / (k * len(query_ids))


def generate_vectors(kind):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((3000, 24))
    if kind == "clustered":
        vectors = (
            vectors / 4 + rng.standard_normal((30, 24))[rng.integers(30, size=3000)]
        )
        vectors[40] = -vectors[41]
    if kind == "uneven lengths":
        vectors *= rng.lognormal(0, 1, (3000, 1))
    if kind == "a third alike":
        vectors[::3] = vectors[0]
    return vectors


@pytest.mark.parametrize("kind", ["clustered", "uneven lengths", "a third alike"])
def test_recall_with_many_small_shards(spark, tmp_path, monkeypatch, kind):
    monkeypatch.setattr(neighbours, "SHARD_COMPONENTS", 24 * 300)
    data_dir = write_data_dir(
        tmp_path, embeddings=make_embeddings(spark, generate_vectors(kind))
    )
    assert (
        check_and_compute_recall(
            jobs.nearest_neighbours(spark, data_dir), generate_vectors(kind)
        )
        >= 0.9
    )


def test_recall_on_held_out_queries_from_sample_embeddings(spark, data_root):
    embeddings_df = jobs.read(spark, f"{data_root}/sf0.1", "embeddings")
    lsh_config = neighbours.fit(
        embeddings_df.filter("vec_id % 20 = 1"), embeddings_df, 20
    )
    result = neighbours.search(
        embeddings_df.filter("vec_id % 20 = 0"), embeddings_df, 20, lsh_config
    )
    table = pq.read_table(f"{data_root}/sf0.1/embeddings.parquet").sort_by("vec_id")
    assert lsh_config.hashes > 0 and lsh_config.probes > 1
    assert (
        check_and_compute_recall(result, np.array(table["embedding"].to_pylist()))
        >= 0.9
    )


def test_brute_force_is_exact_and_reveals_low_recall(spark):
    embeddings_df = make_embeddings(spark, generate_vectors("plain"))
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    exact_df = neighbours.brute_force_search(queries_df, embeddings_df, 20)
    assert check_and_compute_recall(exact_df, generate_vectors("plain")) == 1
    approx_df = neighbours.search(
        queries_df, embeddings_df, 20, LSHConfig(24, radius=9, cosine=0.4, hashes=3)
    )
    assert (
        neighbours.measure_recall(approx_df, exact_df)
        == check_and_compute_recall(approx_df, generate_vectors("plain"))
        < 0.9
    )


def test_edge_case_vectors_ties_and_fewer_than_k_rows(spark, tmp_path):
    vectors = [
        [1.0, 2.0],
        [3.0],
        [1.0, 1.0],
        [-1.0, 0.0, 5.0],
        [2.0, -1.0],
        *INVALID_VECTORS,
    ]
    data_dir = write_data_dir(
        tmp_path, embeddings=make_dirty(make_embeddings(spark, vectors), "vec_id")
    )
    expected = [(0, 1, 1, 3), (0, 2, 2, 3), (0, 3, 4, 0), (0, 4, 3, -1)]
    assert sorted(jobs.nearest_neighbours(spark, data_dir).collect()) == expected


@pytest.mark.parametrize("vectors", [[], INVALID_VECTORS, [[1.0]]])
def test_returns_empty_result_without_valid_neighbours(spark, tmp_path, vectors):
    data_dir = write_data_dir(tmp_path, embeddings=make_embeddings(spark, vectors))
    assert jobs.nearest_neighbours(spark, data_dir).collect() == []


def test_probes_are_ordered_by_hit_rate():
    rng = np.random.default_rng(1)
    queries, noise = rng.standard_normal((2, 4000, 50))
    nearby_vectors = 0.8 * queries + 0.6 * noise
    nearby_vectors /= np.linalg.norm(nearby_vectors, axis=1, keepdims=True)
    lsh_config = LSHConfig(50, cosine=0.8, hashes=4, probes=81)
    probed_buckets = lsh_config.probe(queries, 0)
    hit_counts = (probed_buckets == lsh_config.buckets(nearby_vectors, 0)[:, None]).sum(
        axis=0
    )
    assert (np.diff(hit_counts[[0, 1, 2, 4, 8, 16, 64]]) < 0).all()
    assert (
        replace(lsh_config, probes=5).probe(queries, 0) == probed_buckets[:, :5]
    ).all()


def test_rejects_invalid_options(spark):
    with pytest.raises(InvalidOption):
        neighbours.fit(make_embeddings(spark, []), make_embeddings(spark, []), k=0)
