"""Test jobs on small datasets against hand-calculated results."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import when

from tallyhouse.operators import pricing
from tests.support import rows

EARLY = "2026-01-01 09:00:00"
NOON = "2026-01-01 12:00:00"


@pytest.fixture
def spenders(shop):
    """Customer 1 spends 6000 and returns 3000.50, customer 2 spends 3000, customer 3 nothing."""
    # The email addresses are synthetic test data.
    return shop.add(
        customers=[
            (1, "a@x.example", 10_000),
            (2, " A@X.example ", 4999),
            (3, "b@x.example"),
        ],
        staff=[(1, "Ann"), (2, "Bo")],
        sales_orders=[(1, 1, 1, 1, "2025-10-01"), (2, 1, 1, 2, "2026-01-01")]
        + [(3, 2, 1, 1, "2025-12-31")],
        order_items=[(1, 1, 1, 2, 3000), (2, 1, 1, -1, "3000.50"), (3, 1, 1, 1, 1500)]
        + [(3, 1, 1, 1, 1500), (3, 1, 1, None, 9), (4, 1, 1, 1, 9)],
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            "loyalty_rule_comparison",
            [
                ("Bronze", "Bronze", 1, "0.00"),
                ("Bronze", "Platinum", 1, "2999.50"),
                ("Gold", "Silver", 1, "3000.00"),
            ],
        ),
        (
            "loyalty_tier_changes",
            [
                (1, "2025-10-01", "6000.00", "Bronze", "Platinum"),
                (1, "2026-01-01", "2999.50", "Platinum", "Bronze"),
                (2, "2025-12-31", "3000.00", "Bronze", "Gold"),
            ],
        ),
        (
            "stream_loyalty_tiers",
            [(1, "2999.50", "Silver"), (2, "3000.00", "Silver"), (3, "0.00", "Bronze")],
        ),
        ("duplicate_customer_emails", [("a@x.example", 2, 1, "5999.50", "VIP")]),
        (
            "staff_bonus_quarter",
            [(1, "Ann", "9000.00", "450.0000"), (2, "Bo", None, None)],
        ),
        (
            "customer_cohort_retention",
            [
                ("2026-01-01", -3, 3, 1, 1 / 3, "6000.00", "6000.00"),
                ("2026-01-01", -1, 3, 1, 1 / 3, "3000.00", "9000.00"),
                ("2026-01-01", 0, 3, 1, 1 / 3, "-3000.50", "5999.50"),
            ],
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_spend_reports(spenders, job, expected):
    assert rows(spenders.run(job)) == expected


def test_bulk_discount_tier_boundaries(shop):
    discounts = {None: 15, -1: 15, 0: 15, 1: 0, 2: 0, 3: 5, 5: 5, 6: 10, 9: 10, 10: 15}
    shop.add(order_items=[(1, 1, 1, quantity) for quantity in discounts])
    assert (
        dict(rows(shop.run("line_bulk_discount"), "quantity", "discount_pct"))
        == discounts
    )


def test_price_range_bounds_are_inclusive(shop):
    prices = ["299.99", 300, 800, "800.01", None]
    shop.add(products=[(i, "", 1, 1, price) for i, price in enumerate(prices)])
    assert rows(shop.run("products_in_price_range"), "product_id") == [(1,), (2,)]


def test_rollup_and_top_products_count_distinct_orders_per_group(shop):
    shop.add(
        products=[(1, "tent", 5, 1), (2, "tarp", 6, 1)],
        sales_orders=[(1, 1, 1, 1, "2024-05-05"), (2, 1, 1, 1, "2024-06-06")],
        order_items=[
            (1, 1, 1, 1, 10),
            (1, 2, 1, 2, 10),
            (1, 9, 1, 1, 1),
            (2, 1, 1, 1, 10),
        ],
    )
    assert rows(shop.run("sales_rollup")) == [
        (0, None, None, None, 2, 5, "41.00"),
        (1, 2024, None, None, 2, 5, "41.00"),
        (2, 2024, None, None, 1, 1, "1.00"),
        (2, 2024, 1, None, 2, 4, "40.00"),
        (3, 2024, None, None, 1, 1, "1.00"),
        (3, 2024, 1, 5, 2, 2, "20.00"),
        (3, 2024, 1, 6, 1, 2, "20.00"),
    ]
    assert rows(shop.run("top_products_by_category")) == [
        (1, 2024, 1, 1, "tent", 2, "20.00"),
        (1, 2024, 2, 2, "tarp", 2, "20.00"),
    ]


def test_best_sellers_have_at_least_one_percent_of_store_order_lines(shop):
    shop.add(
        order_items=[(1, 1, 1)] * 296
        + [(1, 2, 1)] * 3
        + [(1, 3, 1), (1, 3, 2), (1, None, 2)]
    )
    expected = [(1, 1, 300, 296), (1, 2, 300, 3), (2, 3, 1, 1)]
    assert rows(shop.run("approx_store_best_sellers")) == expected


def test_days_of_cover_uses_last_quarter_sales(shop):
    shop.add(
        stocks=[(1, 1, 10), (1, 2, -3), (1, 3, 5)],
        sales_orders=[(1, 1, 1, 1, "2025-10-01"), (2, 1, 1, 1, "2025-09-30")],
        order_items=[
            (1, 1, 1, 46),
            (1, 1, 1, -9),
            (1, 2, 1, 1),
            (2, 1, 1, 7),
            (2, 3, 1, 7),
        ],
    )
    assert rows(shop.run("stock_days_of_cover")) == [
        (1, 1, 10, 46, "2025-10-01", 20),
        (1, 2, -3, 1, "2025-10-01", 0),
        (1, 3, 5, 0, "2025-09-30", None),
    ]


def test_stock_policy_comparison(shop):
    shop.add(
        products=[(1, "", 1, 1, 2), (2, "", 1, 2, None)],
        stocks=[(1, 1, -6), (1, 2, 10), (1, 9, 0), (2, 1, None)],
    )
    assert rows(shop.run("stock_policy_comparison")) == [
        (1, "advice", 2, 25, "40.00"),
        (1, "replenish", 2, 70, "100.00"),
        (1, "top_up", 1, 20, "40.00"),
    ]


@pytest.fixture
def busy_morning(shop):
    """Seed 3 units of stock, orders for 3, 2 and 9 units, and restocks of 1 and 4 units."""
    return shop.add(
        customers=[(1,)],
        products=[(1, "tent", 1, 1, 10)],
        stocks=[(1, 1, 3)],
        order_requests=[
            (9, 1, 1, 3, 1, EARLY),
            (10, 1, 1, 2, 1, EARLY),
            (1, 1, 1, 9, 1, NOON),
        ]
        * 2
        + [(2, 7, 1, 5, 1, "2026-01-01 12:59:59")],
        restock_requests=[
            (1, 1, 1, 1, EARLY),
            (2, 1, 1, 4, NOON),
            (3, 2, 1, 8),
            (4, 1, 1),
        ]
        * 2,
    )


def test_ledger_applies_restocks_first_on_ties_and_flags_overselling(busy_morning):
    ledger_df = busy_morning.run("stock_ledger")
    assert rows(ledger_df, "kind", "request_id", "balance", "oversold") == [
        ("order", 1, -6, True),
        ("order", 9, 1, False),
        ("order", 10, -1, True),
        ("restock", 1, 4, False),
        ("restock", 2, 3, False),
    ]


def test_backorders_are_filled_in_fifo_order(busy_morning):
    fulfilment_df = busy_morning.run("backorder_fulfilment")
    assert rows(fulfilment_df, "request_id", "delivery_id", "filled_at", "status") == [
        (1, None, None, "unfilled"),
        (9, None, EARLY, "immediate"),
        (10, 2, NOON, "waited"),
    ]


def test_restock_and_hourly_demand_streams_deduplicate_requests(busy_morning):
    assert rows(busy_morning.run("stream_restock_upsert")) == [
        (1, 1, 8, 2),
        (2, 1, 8, 1),
    ]
    demand = rows(busy_morning.run("stream_hourly_order_demand"))
    assert demand == [(1, EARLY, 2, 5, "50.00"), (1, NOON, 2, 14, "140.00")]


def test_price_at_sale_uses_end_of_day_list_price(shop):
    shop.add(
        products=[(1, "", 1, 1, 99), (2, "", 1, 1, 7)],
        sales_orders=[(day, 1, 1, 1, f"2024-03-0{day}") for day in (1, 2, 3, 4)],
        order_items=[(day, 1, 1, 1, 11) for day in (1, 2, 3, 4)]
        + [(1, 2, 1, 2, 7), (1, 9, 1, 1, 1)],
        product_updates=[
            (1, 1, ["list_price"], None, None, 10, 50, "2024-03-02 23:59"),
            (2, 1, ["list_price"], None, None, 50, 12, "2024-03-02 23:59"),
            (3, 1, ["list_price"], None, None, 12, None, "2024-03-04 08:00"),
        ],
    )
    expected = [(1, 2024, 3, 2, "33.00", "34.00"), (2, 2024, 1, 0, "14.00", "14.00")]
    assert rows(shop.run("price_at_sale")) == expected


def test_list_prices_with_null_keys_null_prices_and_duplicate_ids(shop):
    shop.add(
        products=[
            (None, "", 1, 1, 9),
            (1,),
            *[(2, "", 1, 1, 9)] * 2,
            (3, "", 1, 1, 9),
            (4,),
        ],
        sales_orders=[(1, 1, 1, 1, "2023-12-31"), (2, 1, 1, 1, "2024-01-01"), (3,)],
        order_items=[
            (i, key, 1, -2, 5) for i in (1, 2, 3) for key in (None, 1, 2, 3, 4, 5)
        ],
        product_updates=[
            (1, 3, ["list_price"], None, None, None, 4, "2024-01-01 23:00"),
            (2, 4, ["list_price"], None, None, 1, 6, "2024-01-01 08:00"),
            (3, 4, ["list_price"], None, None, 2, 7),
            (4, 5, ["list_price"], None, None, 8, 8),
            (5, None, ["list_price"], None, None, 8, 8),
        ]
        * 2,
    )
    updates_df = shop.inputs["product_updates"]
    updates_df = updates_df.withColumn(
        "changed_at", when(updates_df.update_id != 3, updates_df.changed_at)
    )
    input_dfs = [
        shop.inputs[table] for table in ("sales_orders", "order_items", "products")
    ]
    assert rows(pricing.compare_paid_to_list_price(*input_dfs, updates_df)) == [
        (2, 2023, 2, 2, "-20.00", "-36.00"),
        (2, 2024, 2, 2, "-20.00", "-36.00"),
        (3, 2024, 1, 0, "-10.00", "-8.00"),
        (4, 2023, 1, 1, "-10.00", "-14.00"),
        (4, 2024, 1, 1, "-10.00", "-12.00"),
    ]


def test_suggests_closest_priced_active_product_in_category(shop):
    catalog = {1: (1, 10), 2: (1, 10), 3: (1, 13), 4: (1, 7), 5: (2, 10), 6: (1, None)}
    shop.add(
        products=[
            (product_id, "", 1, *attributes)
            for product_id, attributes in catalog.items()
        ],
        discontinue_requests=[
            (product_id, product_id) for product_id in (1, 2, 5, 6, 99)
        ],
    )
    suggestions = rows(
        shop.run("replacement_suggestions"), "product_id", "suggested_id"
    )
    assert suggestions == [(1, 3), (2, 3), (5, None), (6, None)]


def test_integrity_audit_counts_violations_and_ignores_nulls(shop):
    shop.add(
        customers=[(1,)],
        staff=[(1,)],
        categories=[(1,)],
        products=[(1, "", 1, 1), (2, "", 1, 9), (3,)],
        stocks=[(1, 1, -1), (1, 9, -1), (1, 2, None)],
        sales_orders=[(1, 1, 1, 1), (2, 9, None, 9), (3,), (4, 9)],
        order_items=[(1, 1, 2), (1, 1, 2), (1, None, None), (2, 9, 1), (9, 1, 1)],
    )
    assert rows(shop.run("integrity_audit")) == [
        ("line_order", 5, 1),
        ("line_product", 5, 1),
        ("line_store", 5, 2),
        ("order_customer", 4, 2),
        ("order_empty", 4, 2),
        ("order_staff", 4, 1),
        ("product_category", 3, 1),
        ("stock_negative", 3, 2),
        ("stock_product", 3, 1),
    ]


def test_elasticity_is_minus_two_when_doubling_price_quarters_demand(shop):
    shop.add(
        products=[(1, "", 1, 1), (2, "", 1, 1), (3, "", 1, 2)],
        order_items=[
            (1, 1, 1, 8, 1),
            (1, 1, 1, 2, 2),
            (1, 2, 1, 400, 50),
            (1, 2, 1, 100, 100),
        ]
        + [(1, 3, 1, 1, 5), (1, 3, 1, 9, 5), (1, 3, 1, 9, 0)],
    )
    assert rows(shop.run("price_elasticity")) == [
        (1, 4, 2, pytest.approx(-2)),
        (2, 2, 1, None),
    ]


def test_backlog_buckets_open_orders_by_age(shop):
    order_dates = [
        "2026-01-09",
        "2025-12-25",
        "2025-12-24",
        "2025-12-02",
        "2025-12-01",
        None,
    ]
    shop.add(
        sales_orders=[
            (i, 7, 1, 1, order_date, " Pending ")
            for i, order_date in enumerate(order_dates)
        ]
        + [
            (7, None, None, 1, None, "processing"),
            (8, 7, 1, 1, None, "pending\t"),
            (9, 7, 1),
        ],
        order_items=[
            (0, 1, 1, 2, 5),
            (1, 1, 1, -1, 1),
            (4, 1, 1, None, 1),
            (9, 1, 1, 1, 99),
        ],
    )
    assert rows(shop.run("open_order_backlog")) == [
        (None, "processing", "undated", 1, 0, None, "0.00"),
        (1, "pending", "month", 2, 1, "2025-12-02", "0.00"),
        (1, "pending", "older", 1, 1, "2025-12-01", "0.00"),
        (1, "pending", "undated", 1, 1, None, "0.00"),
        (1, "pending", "week", 2, 1, "2025-12-25", "9.00"),
    ]
