"""Check that range-partitioned operators match native window functions and split skewed groups."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    first,
    last,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from tallyhouse.operators import ordering
from tests.support import rows

pytestmark = pytest.mark.usefixtures("many_slices")


@pytest.fixture
def events(spark):
    """Return skewed rows with long runs of null values; half share one key, a fifth have a null key."""
    return spark.range(0, 3000, numPartitions=3).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 5 WHEN id % 5 < 2 THEN NULL ELSE id % 13 END AS key",
        "CASE WHEN id % 7 = 0 AND id NOT BETWEEN 300 AND 2500 THEN id - 1000 END AS value",
    )


def test_results_match_native_window_functions(events):
    value = col("value")
    ordered = ordering.range_partition_and_sort(events, "key", desc("id"))
    window = Window.partitionBy("key").orderBy(desc("id"))
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    running_total = F.sum(zeroifnull(value)).over(window)
    cases = [
        (ordering.with_row_number(ordered, ["key"], "x"), row_number().over(window)),
        (ordering.with_running_total(ordered, ["key"], value, "x"), running_total),
        (
            ordering.with_previous_value(ordered, ["key"], value, "x"),
            last(value, True).over(preceding),
        ),
        (
            ordering.with_next_value(ordered, ["key"], value, "x"),
            first(value, True).over(following),
        ),
    ]
    for result, window_expr in cases:
        assert rows(result, "id", "x") == rows(events.select("id", window_expr))


def test_hot_key_is_split_across_partitions(events):
    numbered = ordering.with_row_number(
        ordering.range_partition_and_sort(events, "key", "id"), ["key"]
    )
    by_partition = numbered.withColumn("task", spark_partition_id()).groupBy("task")
    assert (
        max(
            size
            for _, size, _ in by_partition.agg(count("*"), F.max("position")).collect()
        )
        < 750
    )


def test_sequential_ids_are_contiguous_and_follow_sort_order(events):
    numbered = ordering.assign_sequential_ids(
        events, [desc("id")], "number", after=2**40
    )
    assert rows(numbered, "id", "number") == [
        (i, 2**40 + 3000 - i) for i in range(3000)
    ]


def test_sequential_ids_are_stable_after_shuffle_file_loss(spark, events):
    numbered = ordering.assign_sequential_ids(
        events, ["key", "id"], "number"
    ).repartition("value")
    before = sorted(row[:2] for row in numbered.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(row[:2] for row in numbered.collect()) == before


def test_numbering_handles_empty_input(events):
    empty_df = events.filter(col("id") < 0)
    assert ordering.assign_sequential_ids(empty_df, ["id"], "number").count() == 0
    assert (
        ordering.with_row_number(
            ordering.range_partition_and_sort(empty_df, "key", "id"), ["key"]
        ).count()
        == 0
    )
