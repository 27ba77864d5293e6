"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest
from pyspark.sql.functions import collect_set

import corpus_pipeline
from tallyhouse.llm import jobs
from tallyhouse.llm.tables import stage
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_data_dir,
    random_text,
    make_dirty,
    words_of,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_pipeline_inputs(spark, tmp_path, texts, labels):
    sources = ["a", "b", None]
    rows = [
        (doc_id, text, None, sources[doc_id % 3], None)
        for doc_id, text in enumerate(texts)
    ]
    return write_data_dir(
        tmp_path,
        documents=make_dirty(spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(1)),
        labels=spark.createDataFrame(labels, "doc_id long, quality int"),
    )


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    good_texts = [random_text(seed, 60 + seed) for seed in range(60)]
    # Uppercase some positive examples so the classifier does not learn that capitals imply junk.
    good_texts[5:50:10] = [text.upper() for text in good_texts[5:50:10]]
    duplicates = [good_texts[0], good_texts[1].upper(), good_texts[2] + " w1"]
    # Synthetic low-quality texts: a single uppercase word, repeated.
    junk_texts = [f"W{seed}!! " * 80 for seed in range(40)]
    labels = [(doc_id, 1) for doc_id in range(50)] + [
        (doc_id, 0) for doc_id in range(63, 95)
    ]
    data_dir = write_pipeline_inputs(
        spark, tmp_path, [*good_texts, *duplicates, *junk_texts], labels
    )

    docs = source_df = jobs.read(spark, data_dir, "documents")
    results = {}
    for name, apply in corpus_pipeline.STAGES:
        assert docs.dtypes == source_df.dtypes
        docs = stage(apply(spark, docs, data_dir))
        results[name] = docs.collect()

    assert {row.doc_id for row in results["quality"]} == {None, *range(63)}
    assert sorted(row.doc_id for row in results["near_dedup"]) == list(range(60))
    mixed_word_count = sum(len(words_of(row.text)) for row in results["mix"])
    assert mixed_word_count == pytest.approx(
        1.5 * len(" ".join(good_texts).split()), abs=1.5
    )
    assert all(row.n_chars == len(row.text) for row in results["mix"])
    packed_counts = Counter(row.doc_id for row in results["pack"] if row.piece == 0)
    assert packed_counts == Counter(row.doc_id for row in results["mix"])
    end_to_end_rows = corpus_pipeline.run(spark, data_dir).collect()
    assert sorted(row.ids for row in end_to_end_rows) == sorted(
        row.ids for row in results["pack"]
    )


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_every_stage_handles_edge_case_rows(spark, tmp_path, name, apply):
    texts = [*EDGE_CASE_TEXTS, random_text(0, 50_000)]
    data_dir = write_pipeline_inputs(
        spark, tmp_path, texts, [(doc_id, 1) for doc_id in range(len(texts))]
    )
    result = apply(spark, jobs.read(spark, data_dir, "documents"), data_dir)
    doc_ids = set(result.agg(collect_set("doc_id")).first()[0])
    assert doc_ids == set(range(3 if name == "mix" else 0, len(texts)))


def test_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_pipeline_inputs(spark, tmp_path, [], [])
        ).collect()
        == []
    )
