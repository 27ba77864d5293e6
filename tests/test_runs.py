"""Tests that multi-step jobs write all their outputs and recover from failures between steps."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from tallyhouse.errors import SchemaMismatch
from tallyhouse.plans import statements
from tallyhouse.plans.registry import JOBS
from tallyhouse.sources import manifest
from tallyhouse.steps import backfill, triggers
from tests import messy
from tests.plans import executed_plans
from tests.support import query_duckdb, assert_same_result, rows

STATEMENTS = statements.load()

# Multi-step job -> {output table: job whose result the table must match}.
OUTPUT_TABLES_BY_JOB = {
    "report_script_run": {
        "customer_spend_status": "customer_spend_status",
        "products_above_price": "products_above_price",
        "staff_year_sales": "staff_year_sales",
        "stock_level_status": "stock_level_status",
        "top_ups": "top_up_low_stock",
        "product_price_category": "product_price_category",
        "customer_order_count": "customer_order_count",
        "staff_bonus_period": "staff_bonus_period",
        "loyalty_tier_report": "loyalty_tier_report",
    },
    "procedure_batch_run": {"customers": "assign_loyalty_tier"},
    "triggered_bulk_load": {
        "customer_log": "customer_welcome_log",
        "order_audit": "order_audit_log",
        "price_history": "price_change_history",
        "stocks": "stream_reduce_stock_on_sale",
    },
    "incremental_yearly_summary": {},
    "order_audit_log": {},
    "live_warehouse_runs": {},
    "weekly_stock_close": {},
}

# Jobs that, when rerun, start from the stock levels written by their previous run.
RECURRING_JOBS = {"report_script_run", "procedure_batch_run", "weekly_stock_close"}


def test_backfill_resumes_with_different_batch_boundaries(shop):
    messy.populate_shop(shop, seed=6)

    def fail_after_first_batch(warehouse, batch):
        if "order_audit" in warehouse:
            raise OSError("power cut")
        return triggers.audit_orders(warehouse, batch)

    orders = shop.inputs["sales_orders"]
    starts = [date(2025, 3, 9)]
    with pytest.raises(OSError, match="power cut"):
        backfill.run_in_time_batches(
            shop.warehouse, fail_after_first_batch, orders, "created_at", starts
        )
    for starts in (
        [date(2020, 1, 1), date(2025, 7, 1)],
        [date(2026, 1, 1), date(2027, 1, 1)],
    ):
        log = shop.run("order_audit_log", batch_starts=starts)
        assert_same_result(
            log, query_duckdb(shop.data_dir, STATEMENTS["order_audit_log"])
        )


def test_resumed_backfill_processes_rows_added_after_failure(shop, monkeypatch):
    def publish_then_crash(*args, publish=manifest.publish):
        publish(*args)
        raise OSError("power cut")

    old_order = (None, None, None, None, None, "2020-01-01 00:00")
    with monkeypatch.context() as patched, pytest.raises(OSError, match="power cut"):
        patched.setattr(manifest, "publish", publish_then_crash)
        shop.add(sales_orders=[(1, *old_order)]).run("order_audit_log")
    log = shop.add(sales_orders=[(2, *old_order)]).run("order_audit_log")
    assert rows(log, "audit_id", "order_id") == [(1, 1), (2, 2)]


def test_order_in_same_batch_blocks_product_discontinuation(shop):
    shop.add(
        customers=[(1,)],
        products=[(1,), (2,)],
        restock_requests=[(1, 1, 1, 12), (2, 1, 2, 12), (3, None, 1, 12)],
        order_requests=[(1, 1, 1, 3, 1), (2, 9, 2, 1, 1)],
        discontinue_requests=[(1, 1), (2, 2)],
    )
    assert rows(shop.run("procedure_batch_run")) == [(1, 1, 59)]
    warehouse = shop.warehouse
    assert rows(warehouse["products"], "product_id") == [(1,)]
    assert rows(warehouse["order_items"]) == [(1, 1, None, 3, None)]
    assert rows(warehouse["restock_rejects"], "reason") == [("missing store",)]
    assert rows(warehouse["order_rejects"], "message") == [("Error: unknown customer",)]
    assert rows(warehouse["discontinue_results"], "request_id", "line_count") == [
        (1, 1),
        (2, 0),
    ]


def test_weekly_close_carries_forward_previous_closing_stock(shop):
    shop.add(
        customers=[(1,)],
        products=[(1,), (2,)],
        stocks=[(1, 1, 4), (1, 2, None)],
        order_requests=[
            (1, 1, 1, 11, 1, "2026-01-08 00:00"),
            (2, 9, 1, 5, 1, "2026-01-08 00:00"),
        ],
        restock_requests=[(1, 1, 1, 7, "2026-01-21 23:59"), (2, 1, 2, 7), (3, 2, 1, 7)]
        * 2,
    )
    history = shop.run("weekly_stock_close").drop("store_id")
    assert rows(history.filter("product_id = 1").drop("product_id")) == [
        (1, 4, 0, 0, 10, 14),
        (2, 14, 0, 11, 10, 13),
        (3, 13, 7, 0, 0, 20),
        (4, 20, 0, 0, 0, 20),
    ]
    assert (
        rows(history.filter("product_id = 2").drop("run"))
        == [(2, None, 0, 0, 0, None)] * 4
    )

    shop.add(order_requests=[(3, 1, 1, 16, 1, "2026-01-02 00:00")])
    fifth_run = shop.run("weekly_stock_close").filter("run > 4 AND product_id = 1")
    assert rows(fifth_run) == [(5, 1, 1, 20, 0, 16, 10, 14)]
    shop.run("place_orders_lenient")
    assert rows(shop.warehouse["stocks"]) == [(1, 1, 14), (1, 2, None)]


def test_live_runs_use_weekly_prices_and_write_all_logs(shop):
    shop.add(
        customers=[(1,), (2,), (3,)],
        products=[(1, "tent", 1, 1, 10)],
        stocks=[(1, 1, 9)],
        sales_orders=[(40,)],
        product_updates=[(1, 1, ["list_price"], None, None, 10, 12, "2026-01-14 23:00")]
        * 2,
        order_requests=[
            (7, 3, 1, 1, 1),
            (5, 1, 1, 2, 1, "2026-01-08 09:00"),
            (6, 9, 1, 1, 1),
        ]
        * 2,
    )
    assert rows(shop.run("live_warehouse_runs")) == [
        (5, 2, 42, 2, "12.00", None),
        (6, 1, None, None, None, "Error: unknown customer"),
        (7, 1, 41, 1, "10.00", None),
    ]
    warehouse = shop.warehouse
    assert rows(warehouse["customer_log"], "log_id", "customer_id") == [
        (1, 2),
        (2, 3),
        (3, 1),
    ]
    assert rows(warehouse["customers"]) == rows(shop.inputs["customers"])
    assert rows(warehouse["price_history"], "history_id", "new_price") == [(1, "12.00")]
    assert rows(warehouse["order_items"], "order_id", "quantity") == [(41, 1), (42, 2)]
    assert rows(warehouse["order_rejects"], "request_id") == [(6,)]
    assert rows(warehouse["stocks"]) == [(1, 1, 6)]


def test_live_run_scans_each_feed_once_and_catalog_once_per_step(shop):
    weeks = list(enumerate(f"2026-01-{day:02d} 09:00" for day in (1, 8, 15, 22)))
    shop.add(
        customers=[(week,) for week, _ in weeks],
        products=[(week, "tent", 1, 1, 10) for week, _ in weeks],
        product_updates=[
            (week, week, ["list_price"], "", "", 10, 12, ts) for week, ts in weeks
        ],
        order_requests=[(week, week, week, 1, 1, ts) for week, ts in weeks],
    )
    with executed_plans(shop.spark) as plans:
        assert rows(shop.run("live_warehouse_runs"), "unit_price") == [("12.00",)] * 4

    def count_scans(path):
        return sum(any(path in file for file in plan.inputFiles()) for plan in plans)

    # Splitting the backlog into runs scans the requests twice and the updates once.
    assert count_scans(shop.inputs.path("order_requests")) == 2 + len(weeks)
    assert count_scans(shop.inputs.path("product_updates")) == 1 + len(weeks)
    assert count_scans(f"{shop.out_dir}/products/") <= 3 * len(weeks)


def test_live_runs_handle_null_keys_duplicate_ids_and_empty_week(shop):
    week3_ts = "2026-01-20 09:00"
    shop.add(
        customers=[(1,)],
        products=[
            (1, "tent", 1, 1, 10),
            *[(2, "peg", 1, 1, 1)] * 2,
            (None, "lost", 1, 1, 3),
        ],
        product_updates=[
            (update_id, product, ["list_price"], None, None, 1, price, week3_ts)
            for update_id, (product, price) in enumerate(
                [(1, None), (2, 2), (9, 5), (None, 6)]
            )
        ],
        order_requests=[
            (1, None, 1, 1, 1),
            (2, 1, None, 1, 1),
            *[(3, 1, 1, 1, None, week3_ts)] * 2,
        ],
    )
    result = shop.run(
        "live_warehouse_runs", run_starts=[date(2026, 1, 8), date(2026, 1, 15)]
    )
    assert rows(result) == [
        (1, 1, None, None, None, "Error: unknown customer"),
        (2, 1, None, None, None, "Error: unknown product"),
        (3, 3, 1, 1, None, None),
    ]
    warehouse = shop.warehouse
    prices = [("lost", "3.00"), ("peg", "2.00"), ("peg", "2.00"), ("tent", None)]
    assert rows(warehouse["products"], "product_name", "list_price") == prices
    assert rows(warehouse["price_history"], "history_id", "product_id") == [
        (1, 1),
        (2, 2),
    ]


def test_sales_load_rerun_overwrites_previous_output(shop):
    shop.add(
        products=[(1,)],
        sales_orders=[(1, 7, 1, 1, "2020-02-02")],
        order_items=[(1, 1, 1, 2, 5), (1, 1, 1, 2, 5), (2, 1, 1, 1, 5)],
    )
    shop.run("validated_sales_load")
    assert rows(shop.warehouse["sales_quarantine"], "reject_reason") == [
        ("unknown order",)
    ]

    shop.add(sales_orders=[(2, 8, 1, 1, "2021-03-03")]).run("validated_sales_load")
    sales = rows(shop.warehouse["sales"], "order_id", "order_year")
    assert sales == [(1, 2020), (1, 2020), (2, 2021)]
    assert rows(shop.warehouse["sales_quarantine"]) == []


@pytest.mark.parametrize("job", ["validated_sales_load", "triggered_bulk_load"])
def test_load_publishes_nothing_on_schema_mismatch(shop, job):
    shop.add(order_items=[(None, 1, 1, 1, 5)])
    with pytest.raises(SchemaMismatch, match="order_items"):
        shop.run(job)
    assert not Path(shop.out_dir).exists()


def test_spend_refresh_is_idempotent(spark, shop, tmp_path):
    messy.populate_shop(shop, seed=7).run("refresh_spend_and_tiers")
    refreshed = rows(shop.warehouse["customers"])
    other_cols = ["customer_id", "email", "created_at"]
    assert rows(shop.warehouse["customers"], *other_cols) == rows(
        shop.inputs["customers"], *other_cols
    )

    second_out = str(tmp_path / "second")
    rerun_result = JOBS["refresh_spend_and_tiers"](spark, shop.out_dir, second_out)
    assert rerun_result.filter("tier_changed OR old_total <> total_spent").count() == 0
    assert rows(JOBS["read_table"](spark, second_out, table="customers")) == refreshed


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("top_up_low_stock", "stocks"),
        ("replenish_until_stable", "stocks"),
        ("assign_loyalty_tier", "customers"),
        ("apply_product_updates", "products"),
        ("apply_product_updates", "price_history"),
        ("place_orders_lenient", "sales_orders"),
    ],
)
def test_job_is_idempotent_on_its_own_output(spark, shop, tmp_path, job, table):
    messy.populate_shop(shop, seed=7).run(job)
    second_out = str(tmp_path / "second")
    JOBS[job](spark, shop.out_dir, second_out)
    assert rows(JOBS["read_table"](spark, second_out, table=table)) == rows(
        shop.warehouse[table]
    )
