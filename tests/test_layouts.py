"""Check that partitioned and bucketed copies are complete and that lookups prune the scan."""

from __future__ import annotations

from datetime import date

import pytest

from tallyhouse.plans.registry import JOBS
from tallyhouse.sources.warehouse import Warehouse
from tests import messy
from tests.support import configured, get_physical_plan, rows

LAYOUTS = [
    (
        "layout_customers_by_email",
        "customers",
        "customers_by_email",
        "EqualTo(email_key,",
    ),
    (
        "layout_products_by_category_brand",
        "products",
        "products_by_category",
        "EqualTo(brand_id,",
    ),
    (
        "layout_orders_by_date",
        "sales_orders",
        "orders_by_date",
        "LessThanOrEqual(order_date,",
    ),
]


@pytest.mark.parametrize(("job", "table", "copy", "pushed_filter"), LAYOUTS)
def test_copy_is_complete_and_lookup_prunes_scan(
    spark, data_root, tmp_path, job, table, copy, pushed_filter
):
    result = JOBS[job](spark, str(data_root / "sf0.01"), str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path))
    common_columns = [
        column
        for column in warehouse[table].columns
        if column in warehouse[copy].columns
    ]
    assert len(common_columns) == 5
    assert rows(warehouse[copy], *common_columns) == rows(
        warehouse[table], *common_columns
    )

    assert result.collect()
    assert pushed_filter in get_physical_plan(result)
    scans = result._jdf.queryExecution().executedPlan().collectLeaves()
    for index in range(scans.size()):
        rows_read = scans.apply(index).metrics().apply("numOutputRows").value()
        assert rows_read < warehouse[table].count() / 4


def test_subsequent_lookups_reuse_copy(shop):
    messy.populate_shop(shop, seed=5)
    shop.run("layout_customers_by_email")
    folders_before = shop.warehouse.folders("customers_by_email")
    # The email addresses are synthetic test data.
    result = shop.run("layout_customers_by_email", email="Ö@X.example ")
    expected = shop.inputs["customers"].filter(
        "email IN ('Ö@x.example', 'ö@x.example')"
    )
    assert rows(result) == rows(expected) != []
    assert shop.warehouse.folders("customers_by_email") == folders_before


def test_copy_is_refreshed_when_source_table_changes(shop):
    # The email address is synthetic test data.
    shop.add(customers=[(1, "noemail@shop.example", 10_000, "stale")])
    assert rows(shop.run("layout_customers_by_email"), "loyalty_tier") == [("stale",)]
    shop.run("assign_loyalty_tier")
    assert rows(shop.run("layout_customers_by_email"), "loyalty_tier") == [
        ("Platinum",)
    ]


def test_bucketed_sales_are_joined_without_a_shuffle(spark, shop):
    messy.populate_shop(shop, seed=5).run("layout_sales_by_order", buckets=4)
    # Simulate a new session, which sees the files but not this session's catalog tables.
    for table in spark.catalog.listTables():
        if table.tableType == "EXTERNAL":
            spark.sql(f"DROP TABLE {table.name}")

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for job in ("loyalty_tier_report", "staff_bonus_period", "order_invoices"):
            unbucketed, bucketed = shop.run(job), JOBS[job](spark, shop.out_dir)
            assert rows(bucketed) == rows(unbucketed)
            assert "Exchange hashpartitioning(order_id" in get_physical_plan(unbucketed)
            assert "Exchange hashpartitioning(order_id" not in get_physical_plan(
                bucketed
            )

    placed_count = shop.run("place_orders_lenient").filter("message IS NULL").count()
    assert (
        shop.warehouse["order_items"].count()
        == shop.inputs["order_items"].count() + placed_count
    )


def test_date_range_can_span_years(shop):
    days = ["2023-12-30", "2023-12-31", "2024-06-01", "2025-01-01", "2025-01-02", None]
    shop.add(sales_orders=[(i, 1, 1, 1, day) for i, day in enumerate(days)])
    result = shop.run(
        "layout_orders_by_date", start=date(2023, 12, 31), end=date(2025, 1, 1)
    )
    assert rows(result, "order_id") == [(1,), (2,), (3,)]
