"""Tests for near-duplicate clustering, checked against a brute-force pairwise comparison."""

import random
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.errors import InvalidOption
from tallyhouse.llm import components, jobs, near_duplicates, statements
from tallyhouse.llm.forest import LSHForest
from tallyhouse.llm.shingles import build_shingle_sets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    make_dirty,
    words_of,
)
from tests.support import configured


def reference_connected_components(nodes, edges):
    clusters = {node: {node} for node in nodes}
    for src, dst in edges:
        if clusters[src] is not clusters[dst]:
            merged = clusters[src] | clusters[dst]
            clusters.update(dict.fromkeys(merged, merged))
    return {node: min(cluster) for node, cluster in clusters.items()}


def brute_force_clusters(texts, shingle_size=5, threshold_percent=75):
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    edges = [
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in combinations(
            enumerate(shingle_sets), 2
        )
        if (overlap := len(left_set & right_set))
        and 100 * overlap
        >= threshold_percent * (len(left_set) + len(right_set) - overlap)
    ]
    clusters = reference_connected_components(range(len(texts)), edges)
    return {
        doc_id: (doc_id, len(shingle_sets[doc_id]), cluster_id)
        for doc_id, cluster_id in clusters.items()
    }


def mutate_text(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for i in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}.{i}"
    return " ".join(words)


def shuffled(items):
    return random.Random(0).sample(items, len(items))


def test_edge_case_texts_exact_duplicates_and_threshold_boundary(spark):
    long_text = random_text(1, 60_000)
    at_threshold = ["a b c d e f g", "a b c d e f g h"]
    below_threshold = ["k l m n o p q r s", "k l m n o p q r s t u"]
    short_texts = [
        "x y",
        "X\n Y",
        "x y z",
        "y x",
        "r r r r r",
        "r r r r r r r r",
        "r r r r",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        mutate_text(long_text, 500, 0),
        *at_threshold,
        *below_threshold,
    ]
    texts += short_texts
    assert collect_by_id(
        near_duplicates.group(make_dirty(make_documents(spark, texts)))
    ) == brute_force_clusters(texts)


def test_dense_clusters_match_brute_force(spark, many_slices):
    base_text = random_text(2, 150)
    passage = random_text(3, 100)
    words = random_text(4, 900).split()
    variants = [mutate_text(base_text, 1 + seed % 5, seed) for seed in range(200)]
    shared_prefix_texts = [
        f"{passage} {random_text(seed, 8 + seed % 50)}" for seed in range(100, 300)
    ]
    sliding_windows = [
        " ".join(words[start : start + 100]) for start in range(0, 800, 13)
    ]
    texts = shuffled(
        variants + shared_prefix_texts + sliding_windows + [random_text(5, 40)] * 230
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        assert collect_by_id(
            near_duplicates.group(make_documents(spark, texts))
        ) == brute_force_clusters(texts)


def test_exact_pass_alone_matches_brute_force_with_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FIRST_TRIES", 0)
    monkeypatch.setattr(near_duplicates, "CHUNK_BYTES", 8000)
    texts = [
        mutate_text(random_text(seed % 2, 80), seed % 9, seed) for seed in range(80)
    ]
    clusters_df = near_duplicates.group(
        make_documents(spark, texts), words=3, percent=60
    )
    assert collect_by_id(clusters_df) == brute_force_clusters(texts, 3, 60)


def test_comparison_count_is_linear_for_dense_clusters_and_shared_prefixes(
    spark, monkeypatch
):
    input_counts = {}
    for name in ("_confirmed", "meet_in_blocks"):

        def count_input_rows(
            df, *args, name=name, original=getattr(near_duplicates, name)
        ):
            input_counts[name] = df.count()
            return original(df, *args)

        monkeypatch.setattr(near_duplicates, name, count_input_rows)
    variants = [mutate_text(random_text(6, 200), 2, seed) for seed in range(1000)]
    shared_prefix_texts = [
        f"{random_text(7, 100)} {random_text(seed, 50)}" for seed in range(1000, 2000)
    ]
    near_misses = [
        f"{random_text(8, 100)} {random_text(seed, 20)}" for seed in range(2000, 3000)
    ]
    templated_texts = [
        f"{random_text(9, 100)} {random_text(seed, 20)}" for seed in range(3000, 3999)
    ]
    texts = [
        *variants,
        *shared_prefix_texts,
        *near_misses,
        *templated_texts,
        random_text(9, 100),
    ]
    clusters_df = near_duplicates.group(make_documents(spark, texts))
    assert clusters_df.select("component_id").distinct().count() == 2 + len(
        shared_prefix_texts + near_misses
    )
    assert (
        input_counts["_confirmed"] < 5 * len(texts)
        and input_counts["meet_in_blocks"] == 0
    )


def test_job_matches_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(statements.NEAR_DUPLICATE_GROUPS_SQL).fetchall()
    assert sorted(jobs.near_duplicate_groups(spark, data_dir).collect()) == sorted(
        expected
    )


def test_minhash_collision_rate_matches_jaccard_similarity():
    texts = [
        random_text(seed, length, 10**9) for seed in range(300) for length in (154, 204)
    ]
    shingle_sets = build_shingle_sets(pa.array(texts), 5)
    signatures = shingle_sets.min_hashes(256)
    assert (signatures[:, 0::2] == signatures[:, 1::2]).mean() == pytest.approx(
        0.75, abs=0.01
    )
    roots = (
        LSHForest(30)
        .labels(shingle_sets)
        .flatten()
        .field("root")
        .to_numpy()
        .reshape(300, 2, 30)
    )
    collisions = np.sum(roots[:, 0] == roots[:, 1], axis=1)
    collision_prob = 0.75**4
    assert collisions.mean() == pytest.approx(30 * collision_prob, rel=0.05)
    assert collisions.var() == pytest.approx(
        30 * collision_prob * (1 - collision_prob), rel=0.25
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    path = shuffled(list(range(-100, 100)))
    edges = [
        *zip(path, path[1:], strict=False),
        *((1000, leaf) for leaf in range(900, 1000)),
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = components.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    assert sorted(components_df.collect()) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_empty_input_and_invalid_options(spark):
    assert (
        near_duplicates.drop_near_duplicates(make_documents(spark, [])).collect() == []
    )
    with pytest.raises(InvalidOption):
        near_duplicates.group(make_documents(spark, []), percent=0)
