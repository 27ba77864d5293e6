"""Held-out evaluation of the quality classifier and unit tests for its components."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tallyhouse.llm import jobs, network, quality, word_vectors
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    write_data_dir,
    random_text,
    make_dirty,
)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_held_out_accuracy(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    scored_df = jobs.quality_scores(spark, data_dir).join(
        jobs.read(spark, data_dir, "labels"), "doc_id"
    )
    rows = scored_df.filter("held_out").collect()
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            >= 0.95
        )
    assert np.mean([(row.score - row.quality) ** 2 for row in rows]) < 0.02


def test_held_out_labels_and_other_columns_do_not_leak_into_scores(
    spark, data_root, tmp_path
):
    data_dir = f"{data_root}/sf0.001"
    flipped_label = when(jobs.in_fold("doc_id", 2, 4), 1 - col("quality")).otherwise(
        col("quality")
    )
    modified_dir = write_data_dir(
        tmp_path,
        documents=jobs.read(spark, data_dir, "documents")
        .select("doc_id", "text")
        .repartition(5),
        labels=jobs.read(spark, data_dir, "labels").withColumn(
            "quality", flipped_label
        ),
    )
    assert collect_by_id(jobs.quality_scores(spark, modified_dir)) == collect_by_id(
        jobs.quality_scores(spark, data_dir)
    )


def test_handles_edge_case_rows_and_invalid_labels(spark):
    # The low-quality texts are synthetic: a single word, repeated.
    texts = [
        random_text(seed, 50) if seed % 2 else f"w{seed} " * 50 for seed in range(120)
    ]
    docs = make_dirty(
        make_documents(
            spark, [*texts, random_text(0, 100_000, 10**9), *EDGE_CASE_TEXTS]
        )
    )
    label_rows = [(seed, seed % 2) for seed in range(100)] * 2 + [
        (None, 1),
        (0, None),
        (2, 7),
        (999, 0),
    ]
    model = quality.fit(docs, labels(spark, label_rows), max_examples=80)
    rows = quality.score(docs, model).collect()
    assert len(rows) == docs.count() and all(0 < row.score < 1 for row in rows)
    assert len({(row.text or "", row.score) for row in rows}) == len(
        {r.text or "" for r in rows}
    )
    filtered_df = quality.filter_by_quality(docs, model, 0.7)
    assert filtered_df.dtypes == docs.dtypes
    assert {row.doc_id for row in filtered_df.collect()} & set(range(120)) == set(
        range(1, 120, 2)
    )


@pytest.mark.parametrize(("known", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_score_is_constant_when_a_class_is_missing(spark, known, score):
    docs = make_documents(spark, EDGE_CASE_TEXTS)
    scored_df = quality.score(docs, quality.fit(docs, labels(spark, known)))
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [score] * len(EDGE_CASE_TEXTS)
    )


def test_empty_input(spark):
    docs = make_documents(spark, [])
    assert (
        quality.score(docs, quality.fit(docs, labels(spark, [(0, 1)]))).collect() == []
    )


def test_words_in_similar_contexts_have_similar_vectors(spark):
    vectors = word_vectors.train_word_vectors(
        make_documents(spark, ["the cat sat", "the dog sat", "we ran far"])
    )
    pooled = word_vectors.pool_word_vectors(pa.array(["cat", "dog", "ran"]), vectors)
    cat, dog, ran = pooled[:, : word_vectors.DIMENSIONS]
    assert cat @ dog > cat @ ran + 0.2


def test_chunked_pooling_matches_unchunked_pooling(monkeypatch):
    shape = word_vectors.NUM_TERMS, word_vectors.DIMENSIONS
    vectors = np.random.default_rng(0).random(shape)
    texts = pa.array([random_text(0, 101)])
    unchunked = word_vectors.pool_word_vectors(texts, vectors)
    monkeypatch.setattr(word_vectors, "WORDS_AT_ONCE", 10)
    assert word_vectors.pool_word_vectors(texts, vectors) == pytest.approx(unchunked)


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).standard_normal((3000, 2))
    targets = (points[:, 0] * points[:, 1] > 0).astype(int)
    model = network.train(points[:2000], targets[:2000])
    assert np.mean((model.probabilities(points[2000:]) > 0.5) == targets[2000:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    outcomes = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert network.fit_temperature(3 * logits, outcomes) == pytest.approx(3, rel=0.1)
