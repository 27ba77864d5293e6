"""Classify document quality using pooled word vectors and a small calibrated neural network.

Word vectors are trained on all texts, labelled or not. The network is fitted on a bounded sample of
the labelled ones, and a score depends only on the model and the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import DoubleType

from tallyhouse.llm.arrays import matrix_to_list_array
from tallyhouse.llm.network import MLPClassifier, train
from tallyhouse.llm.tables import (
    hash_sample,
    map_texts,
    deduplicate_by_id,
    stage,
    get_document_texts,
)
from tallyhouse.llm.word_vectors import (
    NUM_FEATURES,
    train_word_vectors,
    pool_word_vectors,
)
from tallyhouse.llm.words import split_batches_by_size


@dataclass(frozen=True)
class QualityModel:
    """A fixed-size word vector table and the classifier trained on the pooled vectors."""

    vectors: Broadcast
    network: MLPClassifier


def fit(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000, seed: int = 0
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (1 good, 0 junk) from the texts in ``docs``.

    The network is trained on at most ``max_examples`` labelled documents, sampled by id hash.
    Labels that are null, are neither 0 nor 1, or match no document are ignored, and conflicting
    labels resolve to good. Unless both classes are present, all texts get the same score (0.5 if
    there are no labels). Documents with a null id are dropped, and the rest are deduplicated by id.
    """
    texts_df = get_document_texts(docs)
    vectors = docs.sparkSession.sparkContext.broadcast(train_word_vectors(texts_df))

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches_by_size(batches):
            features = matrix_to_list_array(
                pool_word_vectors(chunk["text"], vectors.value)
            )
            yield chunk.select(["doc_id", "quality"]).append_column(
                "features", features
            )

    labels = labels.filter(col("quality").isin(0, 1))
    labels = deduplicate_by_id(
        labels.select(col("doc_id").cast("long"), col("quality").cast("int"))
    )
    sample_df = hash_sample(
        labels.join(texts_df, "doc_id", "left_semi"), "doc_id", max_examples, seed
    )
    features_df = texts_df.join(broadcast(stage(sample_df)), "doc_id").mapInArrow(
        extract_features, "doc_id long, quality int, features array<double>"
    )
    examples = features_df.toArrow().sort_by("doc_id")
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
    )
    return QualityModel(vectors, train(features, examples["quality"].to_numpy(), seed))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the ``score`` column: the probability that the row's ``text`` is good.

    All rows are kept, including duplicates and null ids, and empty input gives empty output.
    Identical texts get the same score, and a null text is scored as empty. No shuffle is needed.
    """
    return _score_documents(docs.drop("score"), model).select(
        "row.*", col("result").alias("score")
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows whose :func:`score` is at least ``threshold``, without adding columns."""
    return (
        _score_documents(docs, model).filter(col("result") >= threshold).select("row.*")
    )


def _score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(
            model.network.probabilities(pool_word_vectors(texts, model.vectors.value))
        )

    return map_texts(docs, predict, DoubleType())
