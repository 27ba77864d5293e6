"""Tests for data mixing, checked against exact rational arithmetic and handwritten cases."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from tallyhouse.errors import InvalidOption
from tallyhouse.llm import jobs, mixing
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    random_text,
    make_dirty,
    words_of,
)

SOURCES = ["hot"] * 6 + ["B", "a", "a10", "a2", "", "￿", "😀", None]


def make_corpus(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return spark.createDataFrame(
        rows_with_ids, "doc_id long, text string, source string"
    ).coalesce(3)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(seed, rng.randrange(60)) for seed in range(300)),
    ]
    edge_cases = [("", "wordless"), (random_text(0, 30_000), "hot")]
    return [(text, rng.choice(SOURCES)) for text in texts] + edge_cases


def compute_exact_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    remaining_budget = Fraction(3, 2) * sum(sizes.values())
    targets = {}
    while True:
        unit_budget = remaining_budget / sum(uncapped_weights.values())
        capped = [
            source
            for source, weight in uncapped_weights.items()
            if unit_budget * weight > 2 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: unit_budget * weight
                for source, weight in uncapped_weights.items()
            }
        for source in capped:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del uncapped_weights[source]


def test_allocation_matches_exact_budget_per_source(spark, rows, many_slices):
    result = collect_by_id(
        mixing.allocate_word_budget(
            make_dirty(make_corpus(spark, rows)), **jobs.MIX_OPTIONS
        )
    )
    sizes = Counter()
    allocated_words = Counter()
    truncated_docs = Counter()
    for doc_id, (text, source) in enumerate(rows):
        row = result[doc_id]
        assert row.size == len(words_of(text)) and 0 <= row.taken <= 2 * row.size
        sizes[source] += row.size
        allocated_words[source] += row.taken
        truncated_docs[source] += bool(row.size and row.taken % row.size)
    targets = compute_exact_targets(sizes)
    for doc_id, (_, source) in enumerate(rows):
        assert result[doc_id].source_size == sizes[source]
        assert result[doc_id].target == pytest.approx(float(targets[source]))
        assert (
            abs(allocated_words[source] - targets[source]) <= 0.5
            and truncated_docs[source] <= 1
        )


def test_allocation_depends_on_seed_but_not_partitioning(spark, rows):
    docs = make_corpus(spark, rows)
    baseline = collect_by_id(mixing.allocate_word_budget(docs, [1], share=0.1))
    assert (
        collect_by_id(mixing.allocate_word_budget(docs.repartition(7), [1], share=0.1))
        == baseline
    )
    assert (
        collect_by_id(mixing.allocate_word_budget(docs, [1], share=0.1, seed=1))
        != baseline
    )


def test_mixture_contains_exactly_the_allocated_words(spark, rows):
    docs = make_dirty(make_corpus(spark, rows))
    mixed_df = mixing.build_mixture(docs, **jobs.MIX_OPTIONS)
    word_counts = Counter()
    assert mixed_df.columns == docs.columns
    for row in mixed_df.collect():
        assert rows[row.doc_id][0].startswith(row.text)
        word_counts[row.doc_id] += len(words_of(row.text))
    allocation = mixing.allocate_word_budget(docs, **jobs.MIX_OPTIONS).collect()
    assert word_counts == {row.doc_id: row.taken for row in allocation if row.taken}


def test_named_weights_with_partial_second_epoch(spark):
    docs = make_corpus(
        spark, [(" a  b\nc d", "x"), ("e f g h", None), ("i j k l", "unnamed")]
    )
    mixed_df = mixing.build_mixture(docs, {"x": 2, None: 1}, share=0.75, max_epochs=3)
    assert sorted(row.text for row in mixed_df.collect()) == [
        " a  b",
        " a  b\nc d",
        "e f g",
    ]


def test_oversized_share_is_capped_at_max_epochs(spark):
    docs = make_corpus(spark, [("a b", "x"), ("c", "y")])
    result = collect_by_id(
        mixing.allocate_word_budget(docs, [1], share=9, max_epochs=2)
    )
    assert (result[0].taken, result[1].taken) == (4, 2)


def test_empty_input_and_invalid_weights(spark):
    assert (
        mixing.build_mixture(make_corpus(spark, []), **jobs.MIX_OPTIONS).collect() == []
    )
    null_text_allocation = mixing.allocate_word_budget(
        make_corpus(spark, [(None, None)]), **jobs.MIX_OPTIONS
    )
    assert [tuple(row) for row in null_text_allocation.collect()] == [(0, 0, 0, 0, 0)]
    with pytest.raises(InvalidOption):
        mixing.allocate_word_budget(make_corpus(spark, []), [1, -1])
