"""Tests for the algebraic properties of the multiset hash."""

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.llm import fingerprints
from tallyhouse.llm.fingerprints import fingerprint
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    uses_python_workers,
    make_dirty,
)


def compute_fingerprints(spark, texts):
    rows = collect_by_id(fingerprints.with_fingerprints(make_documents(spark, texts)))
    return [tuple(rows[doc_id].fingerprint) for doc_id in range(len(texts))]


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def evaluate(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


def test_fingerprint_ignores_paragraph_order_and_blank_lines(spark):
    assert (
        len(
            set(
                compute_fingerprints(spark, ["a\nb\nc", "c\na\nb", "\nb\r\n\n\nc\na\n"])
            )
        )
        == 1
    )
    assert set(compute_fingerprints(spark, [None, "", "\n\n"])) == {
        (0,) * fingerprints.LANES
    }


def test_distinct_multisets_have_distinct_fingerprints(spark):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "a",
        "A",
        "a\na",
        "a\nb",
        "ab",
        "a b",
        "a\n" * 65_536,
    ]
    assert len(set(compute_fingerprints(spark, texts))) == len(texts)


def test_add_and_subtract_update_fingerprint_incrementally(spark):
    whole, rest, part = (
        fingerprint(lit(text)) for text in ("a\nb\nb\nc", "c\nb", "b\na")
    )
    added = fingerprints.add(rest, part)
    subtracted = fingerprints.subtract_fingerprint(whole, part)
    assert evaluate(spark, added == whole, subtracted == rest) == (True, True)


def test_group_total_equals_fingerprint_of_concatenated_text(spark):
    texts = [make_paragraphs(range(start, start + 7)) for start in range(40)]
    df = fingerprints.with_fingerprints(make_documents(spark, [*texts, None]))
    group_total = df.agg(fingerprints.total(col("fingerprint"))).first()[0]
    assert [tuple(group_total)] == compute_fingerprints(spark, ["\n".join(texts)])


@pytest.mark.parametrize("shift", [0, 20, 50, 80, 100])
def test_similarity_approximates_paragraph_overlap(spark, shift):
    first, second = (
        fingerprint(lit(make_paragraphs(range(start, start + 100))))
        for start in (0, shift)
    )
    (similarity,) = evaluate(
        spark, fingerprints.estimate_cosine_similarity(first, second)
    )
    assert 0 <= similarity <= 1
    assert similarity == pytest.approx(1 - shift / 100, abs=0.25 if shift else 0)


def test_empty_text_is_similar_only_to_itself(spark):
    empty = fingerprint(lit(""))
    non_empty = fingerprint(lit("a"))
    similarities = fingerprints.estimate_cosine_similarity(
        empty, empty
    ), fingerprints.estimate_cosine_similarity(empty, non_empty)
    assert evaluate(spark, *similarities, fingerprints.fingerprint_to_hex(empty)) == (
        1,
        0,
        "0" * 1024,
    )


def test_with_fingerprints_preserves_all_rows(spark):
    docs = make_dirty(make_documents(spark, EDGE_CASE_TEXTS)).withColumn(
        "fingerprint", lit("old")
    )
    result = fingerprints.with_fingerprints(docs)
    assert result.columns == docs.columns
    assert [len(row.fingerprint) for row in result.collect()] == [128] * 3 * len(
        EDGE_CASE_TEXTS
    )
    assert compute_fingerprints(spark, []) == []
    assert not uses_python_workers(
        fingerprints.with_fingerprints(spark.range(9).selectExpr("'a' text"))
    )
