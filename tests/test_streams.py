"""Test that streaming jobs match their batch equivalents across batches, duplicates and restarts."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import isnull

from tallyhouse.plans import statements
from tallyhouse.plans.registry import JOBS
from tallyhouse.streaming import queries
from tallyhouse.streaming.sources import read_stream
from tests import messy
from tests.plans import executed_plans, count_scanned_rows
from tests.support import query_duckdb, assert_same_result, rows

STATEMENTS = statements.load()

# Streaming jobs that assign IDs in arrival order, mapped to (equivalent batch job, ID column).
JOBS_WITH_GENERATED_IDS = {
    "stream_customer_welcome_log": ("customer_welcome_log", "log_id"),
    "stream_order_audit_log": ("order_audit_log", "audit_id"),
    "stream_price_change_history": ("price_change_history", "history_id"),
    "stream_place_orders": ("place_orders_lenient", "order_id"),
}


def assert_matches_reference(job, result, data_dir):
    if job not in JOBS_WITH_GENERATED_IDS:
        assert_same_result(result, query_duckdb(data_dir, STATEMENTS[job]))
        return
    batch_job, id_column = JOBS_WITH_GENERATED_IDS[job]
    expected = query_duckdb(data_dir, STATEMENTS[batch_job])
    assert result.columns == expected.columns
    assert_same_result(
        result.drop(id_column), expected.select(f"* EXCLUDE ({id_column})")
    )
    assert_same_result(result.select(id_column), expected.select(id_column))


@pytest.mark.parametrize("job", JOBS_WITH_GENERATED_IDS)
def test_streams_with_generated_ids_on_sample_and_empty_tables(
    spark, data_root, shop, job
):
    data_dir = str(data_root / "sf0.01")
    assert_matches_reference(job, JOBS[job](spark, data_dir), data_dir)
    assert shop.run(job).count() == 0


def test_missing_checkpoint_fails_instead_of_skipping_rows(shop):
    warehouse = shop.add(customers=[(1,)]).warehouse
    warehouse.apply(warehouse.step_id("stream_welcome"), list, batch=5)
    with pytest.raises(StreamingQueryException, match="LostCheckpoint"):
        shop.run("stream_customer_welcome_log")


def test_late_rows_get_higher_ids_without_changing_existing_ids(shop):
    shop.add(customers=[(5, None, None, None, "2025-01-02 00:00:00")])
    shop.run("stream_customer_welcome_log")
    shop.add(customers=[(3, None, None, None, "2016-01-01 00:00:00")])
    log_df = shop.run("stream_customer_welcome_log")
    assert rows(log_df, "log_id", "customer_id") == [(1, 5), (2, 3)]


def test_late_update_does_not_overwrite_newer_value(shop):
    newer = (2, 1, ["list_price"], None, None, 5, None, "2025-01-01 00:00:00")
    older = (
        9,
        1,
        ["list_price", "product_name"],
        None,
        "late",
        4,
        5,
        "2020-01-01 00:00:00",
    )
    shop.add(products=[(1, "tent", 1, 1, 4)], product_updates=[newer])
    shop.run("stream_apply_product_updates")
    shop.add(product_updates=[older])
    assert rows(shop.run("stream_apply_product_updates")) == [(1, "late", 1, 1, None)]


def test_order_lines_are_buffered_until_header_arrives(shop):
    def get_pending_amounts() -> list[tuple]:
        amounts_df = shop.warehouse["early_amounts"]
        sellers_df = shop.warehouse["order_sellers"]
        return rows(amounts_df.join(sellers_df, "order_id", "left_anti"))

    shop.add(order_items=[(1, 1, 1, 2, 2000), (2, 1, 1, 1, 7)])
    assert rows(shop.run("stream_staff_bonus")) == []
    assert get_pending_amounts() == [(1, "4000.00"), (2, "7.00")]

    shop.add(sales_orders=[(1, 1, 1, 3, "2025-05-05"), (2, 1, 1, None, "2025-05-05")])
    assert rows(shop.run("stream_staff_bonus")) == [
        (3, "2025-04-01", "4000.00", "80.0000")
    ]
    assert get_pending_amounts() == []

    shop.add(
        order_items=[(1, 1, 1, 1, 1000)], sales_orders=[(1, 1, 1, 3, "2025-05-05")]
    )
    assert rows(shop.run("stream_staff_bonus")) == [
        (3, "2025-04-01", "5000.00", "250.0000")
    ]


def test_orphan_and_late_lines_do_not_trigger_full_header_scan(spark, shop):
    shop.add(order_items=[(-1, 1, 1, 1, 5)])
    for start in range(0, 6000, 1000):
        shop.add(
            sales_orders=[
                (i, 1, 1, 3, "2025-05-05") for i in range(start, start + 1000)
            ]
        )
    shop.run("stream_staff_bonus", batches=6)

    shop.add(order_items=[(5, 1, 1, 1, 10), (5999, 1, 1, 1, 20)])
    with executed_plans(spark) as plans:
        assert rows(shop.run("stream_staff_bonus"), "total_sales") == [("30.00",)]
    assert 0 < count_scanned_rows(plans, "order_sellers") <= 2000


def test_late_request_does_not_trigger_full_id_scan(spark, shop):
    for start in range(0, 6000, 1000):
        shop.add(order_requests=[(i,) for i in range(start, start + 1000) if i != 5])
    shop.run("stream_hourly_order_demand", batches=6)

    shop.add(order_requests=[(5,), (5999,), (6000,)])
    with executed_plans(spark) as plans:
        assert rows(shop.run("stream_hourly_order_demand"), "request_count") == [
            (6001,)
        ]
    assert 0 < count_scanned_rows(plans, "counted_requests") <= 2000


def test_late_restock_corrects_subsequent_results(shop):
    shop.add(stocks=[(1, 1, 10)], restock_requests=[(1, 1, 1, 1), (3, 1, 1, 100)])
    shop.run("stream_restock_existing")
    shop.add(restock_requests=[(2, 1, 1, -5), (3, 1, 1, 100)])
    results = rows(
        shop.run("stream_restock_existing"), "request_id", "old_qty", "new_qty"
    )
    assert results == [(1, 10, 11), (2, 11, 6), (3, 6, 106)]
    assert rows(shop.warehouse["stocks"]) == [(1, 1, 106)]


def test_streamed_orders_update_all_target_tables(shop):
    messy.populate_shop(shop, seed=10)
    placed_df = shop.run("stream_place_orders").filter(isnull("message"))
    warehouse = shop.warehouse
    header_cols = ["order_id", "customer_id", "order_date"]
    line_cols = ["order_id", "product_id", "quantity", "unit_price"]

    new_orders_df = warehouse["sales_orders"].exceptAll(shop.inputs["sales_orders"])
    new_lines_df = warehouse["order_items"].exceptAll(shop.inputs["order_items"])
    assert rows(new_orders_df, *header_cols) == rows(placed_df, *header_cols)
    assert rows(new_lines_df, *line_cols) == rows(placed_df, *line_cols)
    assert rows(warehouse["order_audit"], *header_cols) == rows(placed_df, *header_cols)
    assert rows(warehouse["order_audit"], "audit_id") == [
        (i + 1,) for i in range(placed_df.count())
    ]
    expected_stocks = query_duckdb(shop.data_dir, STATEMENTS["place_orders_strict"])
    assert_same_result(
        warehouse["stocks"], expected_stocks.select("* EXCLUDE (orders_placed)")
    )


def test_concurrent_streams_update_same_stock_table(shop):
    warehouse = shop.add(stocks=[(1, 1, 100)]).complete().warehouse
    active_queries = [
        queries.restock(
            read_stream(warehouse, "restock_requests"), warehouse, every="1 second"
        ),
        queries.reduce_stock(
            read_stream(warehouse, "order_items"), warehouse, every="1 second"
        ),
    ]
    try:
        for i in range(2):
            shop.add(restock_requests=[(i, 1, 1, 10)], order_items=[(i, 1, 1, 3)])
        for query in active_queries:
            query.processAllAvailable()
    finally:
        for query in active_queries:
            query.stop()
    assert rows(shop.warehouse["stocks"]) == [(1, 1, 114)]
