"""Tests that reruns apply each new row exactly once and use the current warehouse tables."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from tallyhouse.plans.registry import JOBS, requires_options
from tallyhouse.sources.warehouse import Warehouse
from tests.support import Shop, rows

# The address is made up for the test.
EMAIL = "noemail@shop.example"


def make_input_batch(batch_id: int) -> dict[str, list[tuple]]:
    """Build one batch of input rows. Batches 1 and 2 sell 1 and 2 units and restock 10 and 20."""
    return {
        "customers": [(batch_id, EMAIL, 7000)],
        "categories": [(batch_id,)],
        "products": [(batch_id, "tent", 5, 1, 10), (10 + batch_id, "unsold")],
        "sales_orders": [(100 * batch_id, batch_id, 1, batch_id, "2025-11-11")],
        "order_items": [(100 * batch_id, 1, 1, batch_id, 10)],
        "order_requests": [(batch_id, batch_id, 1, batch_id, 1)],
        "restock_requests": [(batch_id, 1, 1, 10 * batch_id)],
        "discontinue_requests": [(batch_id, 10 + batch_id)],
        "product_updates": [
            (batch_id, batch_id, ["list_price"], None, None, 10, 10 + batch_id)
        ],
        "product_searches": [(batch_id, None, None, None, None, "no such column")],
    }


BOTH_BATCH_IDS = [1, 2]

# Job -> (output table, column, expected values) after two batches, with an initial stock of 100.
EXPECTED_AFTER_TWO_BATCHES = {
    "incremental_yearly_summary": ("yearly_summary", "total_spent", ["10.00", "20.00"]),
    "assign_loyalty_tier": ("customers", "loyalty_tier", ["Gold", "Gold"]),
    "refresh_spend_and_tiers": ("customers", "total_spent", ["10.00", "20.00"]),
    "place_orders_lenient": ("stocks", "quantity", [97]),
    "place_orders_strict": ("stocks", "quantity", [97]),
    "restock_existing": ("restock_results", "new_qty", [110, 130]),
    "restock_upsert": ("stocks", "quantity", [130]),
    "reduce_stock_on_sale": ("stocks", "quantity", [97]),
    "search_products": ("rejected_searches", "search_id", BOTH_BATCH_IDS),
    "apply_product_updates": ("products", "list_price", [None, None, "11.00", "12.00"]),
    "reprice_products": ("products", "list_price", [None, None, "7.29", "8.10"]),
    "discontinue_unreferenced": ("discontinue_results", "request_id", BOTH_BATCH_IDS),
    "discontinue_with_replacement": ("products", "product_id", BOTH_BATCH_IDS),
    "discontinue_in_sequence": ("retired_products", "product_id", [11, 12]),
    "catalog_cleanup": ("products", "product_id", BOTH_BATCH_IDS),
    "customer_welcome_log": ("customer_log", "customer_id", BOTH_BATCH_IDS),
    "order_audit_log": ("order_audit", "order_id", [100, 200]),
    "price_change_history": ("price_history", "update_id", BOTH_BATCH_IDS),
    "layout_customers_by_email": ("customers_by_email", "customer_id", BOTH_BATCH_IDS),
    "layout_products_by_category_brand": (
        "products_by_category",
        "product_id",
        [1, 2, 11, 12],
    ),
    "layout_orders_by_date": ("orders_by_date", "order_id", [100, 200]),
    "report_script_run": ("loyalty_tier_report", "total_spent", ["10.00", "20.00"]),
    "procedure_batch_run": ("stocks", "quantity", [127]),
    "live_warehouse_runs": ("stocks", "quantity", [97]),
    "weekly_stock_close": ("stock_history", "closing", [109] * 4 + [127] * 2),
    "triggered_bulk_load": ("order_items", "quantity", BOTH_BATCH_IDS),
    "validated_sales_load": ("sales", "quantity", BOTH_BATCH_IDS),
    "stream_customer_welcome_log": ("customer_log", "customer_id", BOTH_BATCH_IDS),
    "stream_order_audit_log": ("order_audit", "order_id", [100, 200]),
    "stream_price_change_history": ("price_history", "update_id", BOTH_BATCH_IDS),
    "stream_reduce_stock_on_sale": ("stocks", "quantity", [97]),
    "stream_restock_upsert": ("stocks", "quantity", [130]),
    "stream_restock_existing": ("restock_results", "new_qty", [110, 130]),
    "stream_place_orders": ("stocks", "quantity", [97]),
    "stream_hourly_order_demand": ("hourly_demand", "units", [3]),
    "stream_apply_product_updates": (
        "products",
        "list_price",
        [None, None, "11.00", "12.00"],
    ),
    "stream_loyalty_tiers": ("customers", "total_spent", ["10.00", "20.00"]),
    "stream_staff_bonus": ("staff_bonuses", "total_sales", ["10.00", "20.00"]),
}

# Jobs without an input feed: the expected stock after a first run (starting from 4 units) and
# after a second run that follows a sale of all but 2 units.
EXPECTED_AFTER_SALE = {
    "top_up_low_stock": (14, 12),
    "replenish_stock": (54, 52),
    "replenish_stock_by_store": (54, 52),
    "replenish_until_stable": (54, 52),
}


@pytest.fixture
def next_day(spark, tmp_path) -> Shop:
    """Return a shop with a separate input directory and the same warehouse as ``shop``."""
    return Shop(spark, tmp_path, "next_day")


def test_every_writer_job_has_a_test_case():
    writer_jobs = {
        name
        for name, job in JOBS.items()
        if "out_dir" in inspect.signature(job).parameters and not requires_options(job)
    }
    assert writer_jobs == {
        *EXPECTED_AFTER_TWO_BATCHES,
        *EXPECTED_AFTER_SALE,
        "guarded_category_delete",
    }


def run_three_times(shop: Shop, job: str) -> Warehouse:
    """Run a job after each of two input batches, then once more with no new data."""
    shop.add(stocks=[(1, 1, 100)], **make_input_batch(1)).run(job)
    shop.add(**make_input_batch(2)).run(job)
    shop.run(job)
    return shop.warehouse


@pytest.fixture(scope="module")
def reused(request, spark, tmp_path_factory):
    """Yield a warehouse future per selected job, run concurrently as each underuses the cores."""
    selected_tests = {test.name for test in request.session.items}
    with ThreadPoolExecutor(4) as pool:
        yield {
            job: pool.submit(
                run_three_times, Shop(spark, tmp_path_factory.mktemp("shop")), job
            )
            for job in EXPECTED_AFTER_TWO_BATCHES
            if f"test_rows_added_to_the_inputs_are_applied_once[{job}]"
            in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXPECTED_AFTER_TWO_BATCHES)
def test_rows_added_to_the_inputs_are_applied_once(reused, job):
    table, column, expected = EXPECTED_AFTER_TWO_BATCHES[job]
    assert [value for (value,) in rows(reused[job].result()[table], column)] == expected


@pytest.mark.parametrize("job", EXPECTED_AFTER_SALE)
def test_rerun_replenishes_stock_after_sale(shop, job):
    first_qty, second_qty = EXPECTED_AFTER_SALE[job]
    assert rows(shop.add(stocks=[(1, 1, 4)]).run(job), "quantity") == [(first_qty,)]
    shop.add(order_items=[(1, 1, 1, first_qty - 2)]).run("reduce_stock_on_sale")
    assert rows(shop.run(job), "quantity") == [(second_qty,)]


def test_guarded_delete_rerun_picks_up_new_categories(shop):
    shop.add(**make_input_batch(1)).run("guarded_category_delete")
    outcomes = shop.add(**make_input_batch(2)).run("guarded_category_delete")
    assert rows(outcomes.filter("deleted"), "delete_set", "category_id") == [
        ("unused", 2)
    ]


def test_report_run_tops_up_stock_sold_since_previous_top_up(shop):
    shop.add(
        stocks=[(1, 1, 4)], products=[(1, "tent", 1, 1)], order_items=[(1, 1, 1, 12)]
    )
    shop.run("top_up_low_stock")
    shop.run("reduce_stock_on_sale")
    report = shop.run("report_script_run")
    assert rows(report, "old_quantity", "quantity", "action") == [
        (2, 12, "Sufficient Stock")
    ]
    assert rows(shop.warehouse["stocks"]) == [(1, 1, 12)]
    assert rows(shop.run("top_up_low_stock", floor=50), "quantity") == [(52,)]


def test_next_run_accepts_new_customers_and_rejects_retired_products(shop, next_day):
    shop.add(**make_input_batch(1)).run("procedure_batch_run")
    next_day.add(**make_input_batch(1)).add(
        customers=[(2,)], products=[(2, "kayak", 1, 1, 99)]
    )
    next_day.add(order_requests=[(2, 2, 2, 1), (3, 2, 11, 1)]).run(
        "procedure_batch_run"
    )
    assert rows(
        shop.warehouse["order_results"], "request_id", "unit_price", "message"
    ) == [
        (1, "10.00", None),
        (2, "99.00", None),
        (3, None, "Error: unknown product"),
    ]


def test_loyalty_spend_accumulates_across_input_directories(shop, next_day):
    shop.add(
        customers=[(1,)], sales_orders=[(1, 1)], order_items=[(1, 1, 1, 1, 12_000)]
    )
    shop.run("stream_loyalty_tiers")
    next_day.add(customers=[(1,), (2, None, 9000)], sales_orders=[(2, 1)])
    tiers = next_day.add(order_items=[(2, 1, 1, 1, 5)]).run("stream_loyalty_tiers")
    assert rows(tiers) == [(1, "12005.00", "Platinum"), (2, "0.00", "Bronze")]


@pytest.mark.parametrize(
    "job", ["apply_product_updates", "stream_apply_product_updates"]
)
def test_replayed_update_is_ignored(shop, next_day, job):
    older = (1, 1, ["list_price"], None, None, 5, 6, "2025-01-01 00:00")
    newer = (2, 1, ["list_price"], None, None, 6, 7, "2025-01-02 00:00")
    shop.add(products=[(1, "tent", 1, 1, 5)], product_updates=[older, newer]).run(job)
    assert rows(next_day.add(product_updates=[older]).run(job), "list_price") == [
        ("7.00",)
    ]
    next_day.run("reprice_products")
    assert rows(next_day.add(product_updates=[newer]).run(job), "list_price") == [
        ("6.30",)
    ]


def test_summary_merges_late_arriving_line_into_its_order(shop):
    shop.add(**make_input_batch(1)).run("incremental_yearly_summary")
    summary = shop.add(order_items=[(100, 1, 1, 2, 10)]).run(
        "incremental_yearly_summary"
    )
    assert rows(summary.drop("last_batch")) == [(1, 2025, 1, "30.00", "15.00")]


@pytest.mark.parametrize(
    ("job", "table", "column", "values"),
    [
        ("layout_customers_by_email", "customers", "customer_id", [2]),
        ("layout_products_by_category_brand", "products", "product_id", [2, 2]),
        ("layout_orders_by_date", "sales_orders", "order_id", [200]),
        ("stream_customer_welcome_log", "customers", "customer_id", BOTH_BATCH_IDS),
    ],
)
def test_overwritten_single_file_input_is_reread(
    spark, new_shop, job, table, column, values
):
    shop = new_shop()
    input_dir = f"{shop.data_dir}/.."
    for batch_id in (1, 2):
        batch_path = new_shop().add(**make_input_batch(batch_id)).inputs.path(table)
        pq.write_table(pq.read_table(batch_path), f"{input_dir}/{table}.parquet")
        result = JOBS[job](spark, input_dir, shop.out_dir)
    assert [value for (value,) in rows(result, column)] == values
