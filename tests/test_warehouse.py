"""Test that warehouse commits are atomic and idempotent and leave the input tables unchanged."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from tallyhouse.errors import (
    ConcurrentChange,
    NoSharedFolder,
    NotAWarehouse,
    SchemaMismatch,
    UnknownTable,
)
from tallyhouse.plans import runs
from tallyhouse.sources import scratch
from tallyhouse.sources.inputs import InputTables
from tallyhouse.sources.warehouse import MAX_UPSERTS, Append, Create, Replace, Upsert
from tests.support import Shop, rows

STOCK_KEY = ["store_id", "product_id"]


def make_stocks(spark, values: str):
    return spark.sql(
        f"SELECT * FROM VALUES {values} AS stocks(store_id, product_id, quantity)"
    )


def test_unmodified_tables_fall_back_to_inputs_and_logs_start_empty(shop):
    warehouse = shop.add(stocks=[(1, 1, 5)]).warehouse
    assert rows(warehouse["stocks"]) == [(1, 1, 5)]
    assert warehouse["customer_log"].columns == [
        "log_id",
        "customer_id",
        "action",
        "log_date",
    ]
    assert warehouse.last_id("customer_log", "log_id") == 0
    with pytest.raises(UnknownTable, match="stocks"):
        warehouse["stock"]


def test_failed_write_commits_nothing_and_can_be_retried(spark, shop):
    shop.add(stocks=[(1, 1, 5)], staff=[(1, "Ann")])
    valid_write = Replace("stocks", make_stocks(spark, "(1, 1, 6)"))
    failing_df = shop.inputs["staff"].withColumn("staff_name", raise_error("disk full"))
    with pytest.raises(PySparkException, match="disk full"):
        shop.warehouse.apply(
            "step", lambda: [valid_write, Replace("staff", failing_df)]
        )
    assert rows(shop.warehouse["stocks"]) == [(1, 1, 5)]
    assert shop.warehouse.apply("step", lambda: [valid_write])
    assert rows(shop.warehouse["stocks"]) == [(1, 1, 6)]


def test_apply_is_idempotent_per_batch(spark, shop):
    shop.add(stocks=[(1, 1, 5)])

    def append_batch(batch_id: int) -> bool:
        batch_df = make_stocks(spark, f"(2, {batch_id}, 0)")
        return shop.warehouse.apply(
            "step", lambda: [Append("stocks", batch_df)], batch_id
        )

    assert [append_batch(batch_id) for batch_id in (0, 0, 1, 0, 1)] == [
        True,
        False,
        True,
        False,
        False,
    ]
    assert rows(shop.warehouse["stocks"]) == [(1, 1, 5), (2, 0, 0), (2, 1, 0)]


def test_upserts_accumulate_and_are_compacted(spark, shop):
    warehouse = shop.add(stocks=[(1, 1, 5), (1, 2, None)]).warehouse
    for i in range(MAX_UPSERTS + 1):
        updates_df = make_stocks(spark, f"(1, 1, {i}), (2, {i}, {2**40})")
        warehouse.publish([Upsert("stocks", updates_df, STOCK_KEY)])
        inserted = [(2, product_id, 2**40) for product_id in range(i + 1)]
        assert rows(shop.warehouse["stocks"]) == [(1, 1, i), (1, 2, None), *inserted]
    assert all(
        folder.startswith(warehouse.root) for folder in warehouse.folders("stocks")
    )


def test_report_retains_extra_columns_after_table_is_replaced(spark, shop):
    annotated_df = make_stocks(spark, "(1, 1, 6)").withColumn("note", lit("raised"))
    shop.warehouse.publish([Replace("stocks", annotated_df, report="notes")])
    assert rows(shop.warehouse["stocks"]) == [(1, 1, 6)]
    shop.warehouse.publish([Replace("stocks", make_stocks(spark, "(1, 1, 7)"))])
    assert rows(shop.warehouse["notes"]) == [(1, 1, 6, "raised")]


def test_create_starts_empty_and_does_not_truncate_existing_table(spark, shop):
    warehouse = shop.add(stocks=[(1, 1, 5)]).warehouse
    warehouse.publish([Create("stocks")])
    warehouse.publish([Append("stocks", make_stocks(spark, "(2, 2, 2)"))])
    warehouse.publish([Create("stocks")])
    assert rows(warehouse["stocks"]) == [(2, 2, 2)]


def test_last_id_returns_max_across_all_folders(shop):
    warehouse = shop.add(sales_orders=[(90,), (-4,)]).warehouse
    orders_df = shop.inputs["sales_orders"]
    warehouse.publish(
        [Append("sales_orders", orders_df.withColumn("order_id", lit(7)))]
    )
    assert warehouse.last_id("sales_orders", "order_id") == 90
    warehouse.publish([Append("sales_orders", orders_df.limit(0))])
    assert warehouse.last_id("sales_orders", "order_id") == 90


def test_concurrent_write_is_rejected(spark, shop):
    first_writer = shop.warehouse
    second_writer = shop.warehouse
    first_writer.publish([Replace("stocks", make_stocks(spark, "(1, 1, 1)"))])
    with pytest.raises(ConcurrentChange):
        second_writer.publish([Replace("stocks", make_stocks(spark, "(2, 2, 2)"))])
    assert rows(shop.warehouse["stocks"]) == [(1, 1, 1)]


def test_next_day_feed_is_applied_incrementally(spark, shop, tmp_path):
    shop.add(stocks=[(1, 1, 5)], restock_requests=[(1, 1, 1, 10)]).run("restock_upsert")
    next_day = Shop(spark, tmp_path, "next_day").add(
        restock_requests=[(1, 1, 1, 10), (2, 1, 1, 3)]
    )
    assert rows(next_day.run("restock_upsert")) == [(1, 1, 18, "updated")]


def test_reports_can_read_upstream_job_output(shop):
    shop.add(stocks=[(1, 1, 4)], products=[(1, "tent", 1, 1)]).run("top_up_low_stock")
    assert rows(shop.run("reorder_advice")) == [(1, 1, 4, "Reorder 20")]
    shop.data_dir = shop.out_dir
    assert rows(shop.run("reorder_advice")) == [(1, 1, 14, "Sufficient Stock")]


def test_compaction_preserves_rows_and_last_id(spark, shop):
    for customer_id in range(3):
        shop.add(customers=[(customer_id,)])
    log_rows = rows(shop.run("stream_customer_welcome_log"))
    assert (
        rows(runs.compact_table(spark, shop.out_dir, table="customer_log")) == log_rows
    )
    assert len(shop.warehouse.folders("customer_log")) == 1
    assert shop.warehouse.last_id("customer_log", "log_id") == 3
    with pytest.raises(NotAWarehouse):
        runs.compact_table(spark, shop.data_dir, table="customers")


def test_partition_columns_outside_schema_are_dropped(spark, tmp_path):
    inputs = InputTables(spark, str(tmp_path))
    source_df = spark.sql("SELECT 1L AS staff_id, 'Ann' AS staff_name, 5 AS day")
    source_df.write.partitionBy("day", "staff_id").parquet(inputs.path("staff"))
    assert rows(inputs["staff"]) == [(1, "Ann")]


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ("1 AS staff_id, 'Ann' AS staff_name", "staff_id should be bigint but is int"),
        ("1L AS staff_id", "staff_name should be string but is missing"),
        (
            "CAST(NULL AS BIGINT) AS staff_id, 'Ann' AS staff_name",
            "staff_id may not be null",
        ),
    ],
)
def test_inputs_are_validated_against_schema(spark, tmp_path, columns, complaint):
    inputs = InputTables(spark, str(tmp_path))
    spark.sql(f"SELECT {columns}").write.parquet(inputs.path("staff"))
    with pytest.raises(SchemaMismatch, match=complaint):
        inputs.check("staff")


def test_intermediate_results_are_staged_in_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    staged_files = scratch.stage_as_parquet(spark.range(3)).inputFiles()
    assert staged_files and all(
        file.startswith(checkpoint_uri) for file in staged_files
    )


def test_cluster_requires_shared_scratch_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(NoSharedFolder):
        scratch.get_scratch_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
