"""Tests for the utilities shared by several operators."""

import subprocess
import sys

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from tallyhouse.llm import arrays, bundles, tables, words
from tests.llm.support import words_of
from tests.support import configured

integer_lists = st.lists(
    st.integers(0, 2**64 - 1)
    | st.integers(0, 9)
    | st.integers(2**32 - 2, 2**32)
    | st.integers(2**63, 2**63 + 9)
).map(lambda values: np.array(values, np.uint64))


@settings(max_examples=200)
@given(integer_lists, integer_lists)
def test_sort_and_search_match_reference_implementations(values, lookup_values):
    assert (
        arrays.stable_argsort(values).tolist()
        == np.argsort(values, kind="stable").tolist()
    )
    index_by_value = {
        value: index for index, value in enumerate(np.unique(lookup_values))
    }
    actual = arrays.find_sorted_indices(np.unique(lookup_values), values)
    assert actual.tolist() == [index_by_value.get(value, -1) for value in values]


@settings(max_examples=200)
@given(integer_lists)
def test_matrix_compression_round_trips(values):
    for matrix in (
        np.array([values, values[::-1]]),
        np.array([np.sort(values), values]),
    ):
        assert np.array_equal(
            bundles.decompress_matrix(bundles.compress_matrix(matrix)), matrix
        )
        assert np.array_equal(
            bundles.decompress_matrix(bundles.compress_matrix(matrix / 3), float),
            matrix / 3,
        )


@settings(max_examples=200)
@given(st.lists(st.none() | st.text("aB É\t\n\v\f\r\x1c\x85\xa0"), min_size=1))
def test_chunked_tokenization_matches_reference(texts):
    actual = []
    for chunk in words.split_batches_by_size(
        [pa.record_batch({"text": pa.array(texts, pa.string())})], 9
    ):
        tokenized = words.split_words(chunk["text"])
        tokens = tokenized.distinct.take(tokenized.codes).to_pylist()
        actual += [
            tokens[text_slice]
            for text_slice in arrays.iter_segment_slices(tokenized.counts)
        ]
    assert actual == list(map(words_of, texts))


def test_block_join_bounds_skewed_groups_and_covers_each_pair_once(spark):
    def get_block_sizes(left, right):
        return pa.table({"lefts": [len(left)], "rights": [len(right)]})

    df = spark.range(900).selectExpr(
        "id", "if(id < 300, 0, id div 3) AS group", "1 AS weight"
    )
    block_sizes = tables.meet_in_blocks(
        df, df, get_block_sizes, "lefts long, rights long", 50
    ).collect()
    assert (
        sum(left_size * right_size for left_size, right_size in block_sizes)
        == 300**2 + 200 * 3**2
    )
    assert max(map(max, block_sizes)) < 75


@pytest.mark.parametrize(("limit", "hinted"), [(10, True), (9, False)])
def test_broadcasts_only_tables_within_row_limit(spark, monkeypatch, limit, hinted):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", limit)
    plan = (
        tables.broadcast_if_small(spark.range(10))
        ._jdf.queryExecution()
        .analyzed()
        .toString()
    )
    assert ("broadcast" in plan) == hinted


def test_staging_restores_session_config(spark):
    with configured(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "1000000"}):
        original_conf = [spark.conf.get(name, None) for name in tables.STAGING_CONF]
        assert tables.stage(spark.range(3)).count() == 3
        assert [
            spark.conf.get(name, None) for name in tables.STAGING_CONF
        ] == original_conf


def test_small_buffer_config_survives_staging_and_respects_session_overrides(spark):
    session = spark.newSession()
    overrides = {"parquet.hadoop.vectored.io.enabled": "true"}
    with configured(session, overrides):
        tables.use_small_buffers(session)
        tables.stage(session.range(3))
        actual = {name: session.conf.get(name) for name in tables.SMALL_BUFFER_CONF}
    assert actual == tables.SMALL_BUFFER_CONF | overrides


def test_small_buffer_config_limits_arrow_batch_size_in_later_queries(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    session = spark.newSession()
    tables.use_small_buffers(session)
    texts = session.range(0, 100, 1, 1).selectExpr("repeat('a', 100000) AS text")
    batch_sizes = [
        row.bytes for row in texts.mapInArrow(get_batch_sizes, "bytes long").collect()
    ]
    assert (
        sum(batch_sizes) >= 10_000_000
        and max(batch_sizes) < words.CHUNK_BYTES + 200_000
    )


def test_staging_limits_row_group_size_when_long_rows_follow_short_rows(spark):
    long_text_expr = "array_join(transform(sequence(1, 800), n -> sha2(concat(id, ' ', n), 512)), '')"
    df = spark.range(0, 1400, 1, 1).selectExpr(
        f"if(id < 1000, string(id), {long_text_expr}) AS text"
    )
    (file,) = tables.stage(df).inputFiles()
    footer = pq.read_metadata(file)
    row_group_sizes = [
        footer.row_group(group).total_byte_size
        for group in range(footer.num_row_groups)
    ]
    assert sum(row_group_sizes) > 40e6 and max(row_group_sizes) < 20e6


def test_pickled_task_runs_without_library_installed(tmp_path):
    pickled_task = cloudpickle.dumps((words.split_words, pa.array(["a b", "c"])))
    script = "import pickle, sys; f, texts = pickle.load(sys.stdin.buffer); print(f(texts).counts)"
    command = [sys.executable, "-I", "-B", "-c", script]
    assert (
        subprocess.check_output(command, input=pickled_task, cwd=tmp_path, timeout=60)
        == b"[2 1]\n"
    )
