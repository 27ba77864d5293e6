"""Tests for reports using handwritten rows and non-default arguments."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.support import get_physical_plan, rows


def test_vip_status_requires_spend_above_threshold(shop):
    shop.add(
        customers=[(1,), (2,), (3,)],
        sales_orders=[(1, 1), (2, 2)],
        order_items=[(1, 1, 1, 2, 2500), (2, 1, 1, 1, "5000.01")],
    )
    assert rows(shop.run("customer_spend_status")) == [
        (1, "5000.00", "Regular", "Customer 1 is Regular"),
        (2, "5000.01", "VIP", "Customer 2 is VIP"),
        (3, None, "Regular", "Customer 3 is Regular"),
    ]
    low_threshold_result = shop.run(
        "customer_spend_status", customer_id=1, threshold=Decimal(100)
    )
    assert rows(low_threshold_result, "message") == [("Customer 1 is VIP",)]


def test_customer_filter_is_pushed_down(shop):
    for job in ("customer_spend_status", "customer_order_count"):
        assert "EqualTo(customer_id,7)" in get_physical_plan(
            shop.run(job, customer_id=7)
        )


@pytest.mark.parametrize(
    "expected",
    [(1, 2, None), (2, 0, None), (8, None, "Customer does not exist")]
    + [(9, None, "Customer does not exist")],
)
def test_order_count_for_single_customer(shop, expected):
    shop.add(customers=[(1,), (2,)], sales_orders=[(1, 1), (2, 1), (3, 8)])
    assert rows(shop.run("customer_order_count", customer_id=expected[0])) == [expected]


def test_mean_line_amount_rounds_half_away_from_zero(shop):
    shop.add(
        sales_orders=[(1, 1), (2, 2)],
        order_items=[(1, 1, 1, 1, price) for price in ("1.00", "1.01")]
        + [(2, 1, 1, -1, price) for price in ("1.00", "1.01")],
    )
    summary = shop.run("customer_yearly_summary")
    assert rows(summary, "customer_id", "avg_order_value") == [
        (1, "1.01"),
        (2, "-1.01"),
    ]


def test_totals_stay_exact_beyond_double_precision(shop):
    shop.add(order_items=[(1, 1, 1, 99_999_999, "99999999.99"), (1, 1, 1, 1, "0.02")])
    assert rows(shop.run("order_shipping_cost")) == [(1, "9999999899000000.03", "0.00")]


def test_staff_year_sales_uses_calendar_year_boundaries(shop):
    shop.add(
        staff=[(2, "Ann"), (3, "Bo")],
        sales_orders=[(1, 1, 1, 2, "2020-12-31"), (2, 1, 1, 2, "2021-01-01")],
        order_items=[(1, 1, 1, -1, "0.75"), (2, 1, 1, 1, 500)],
    )
    result = shop.run("staff_year_sales", year=2020)
    assert rows(result) == [
        (2, 2020, "-0.75", "Staff 2 Total Sales in 2020: -0.75"),
        (3, 2020, None, None),
    ]
    assert "GreaterThanOrEqual(order_date,2020-01-01)" in get_physical_plan(result)
    assert rows(shop.run("staff_year_sales", year=2021, staff_id=2), "total_sales") == [
        ("500.00",)
    ]


def test_tied_sales_share_a_rank(shop, many_slices):
    amounts = [30, *[20] * 20, 10]
    shop.add(
        staff=[(i,) for i in range(len(amounts))],
        sales_orders=[(i, 1, 1, i, "2020-05-05") for i in range(len(amounts))],
        order_items=[(i, 1, 1, 1, amount) for i, amount in enumerate(amounts)],
    )
    ranks = rows(shop.run("staff_bonus_all_quarters"), "sales_rank")
    assert ranks == [(1,), *[(2,)] * 20, (22,)]


def test_order_history_uses_inclusive_bounds_and_drops_orders_without_lines(shop):
    days = [
        "2020-01-01",
        "2020-01-02",
        "2020-01-03",
        "2020-01-03",
        "2020-01-03",
        "2020-01-04",
    ]
    shop.add(
        sales_orders=[(i, 7, 1, 1, day) for i, day in enumerate(days)]
        + [(9, 8, 1, 1, days[1])],
        order_items=[(i, 1, 1, 1, 5) for i in (0, 1, 2, 3, 5, 9)],
    )
    filters = {"customer_id": 7, "start": date(2020, 1, 2), "end": date(2020, 1, 3)}
    oldest_first = rows(
        shop.run("order_history_asc", **filters), "position", "order_id"
    )
    newest_first = rows(
        shop.run("order_history_desc", **filters), "position", "order_id"
    )
    assert oldest_first == [(1, 1), (2, 2), (3, 3)]
    assert newest_first == [(1, 2), (2, 3), (3, 1)]


def test_stock_level_for_single_store_and_product(shop):
    shop.add(stocks=[(1, 1, 21), (1, 2, 3)])
    stocked = shop.run("stock_level_status", store_id=1, product_id=1)
    missing = shop.run("stock_level_status", store_id=2, product_id=1)
    assert rows(stocked) == [(1, 1, 21, "Well stocked")]
    assert rows(missing) == [(2, 1, None, "Low stock - reorder needed")]
    with pytest.raises(ValueError, match="store_id, product_id"):
        shop.run("stock_level_status", store_id=1)


def test_reorder_advice_by_quantity_and_category(shop):
    cases = [
        (4, 1, "Reorder 20"),
        (-1, 2, "Reorder 10"),
        (5, 1, "Reorder 5"),
        (10, None, "Reorder 5"),
        (4, 3, "Sufficient Stock"),
        (11, 1, "Sufficient Stock"),
        (None, 1, "Sufficient Stock"),
    ]
    shop.add(
        stocks=[(1, i, quantity) for i, (quantity, _, _) in enumerate(cases)]
        + [(1, 99, 1)],
        products=[(i, "", 1, category) for i, (_, category, _) in enumerate(cases)],
    )
    advice = rows(shop.run("reorder_advice"), "product_id", "action")
    assert advice == [(i, action) for i, (_, _, action) in enumerate(cases)]


def test_counts_products_above_custom_price_threshold(shop):
    shop.add(products=[(1, "", 1, 1, "19.50"), (2, "", 1, 1, "19.51"), (3,)])
    result = shop.run("products_above_price", threshold=Decimal("19.5"))
    assert rows(result) == [("19.50", 1, "Products above 19.50: 1")]


def test_price_periods_skip_no_op_updates(shop):
    def make_update(update_id, old, new, day):
        return (
            update_id,
            1,
            ["list_price"],
            None,
            None,
            old,
            new,
            f"2020-01-0{day} 00:00:00",
        )

    changes = [
        (5, 5, 1),
        (5, 7, 2),
        (7, 6, 2),
        (6, 8, 3),
        (8, 6, 3),
        (6, None, 4),
        (None, None, 5),
    ]
    shop.add(
        product_updates=[make_update(i, *change) for i, change in enumerate(changes)]
    )
    assert rows(shop.run("price_periods"), "valid_from", "valid_to", "list_price") == [
        (None, "2020-01-02 00:00:00", "5.00"),
        ("2020-01-02 00:00:00", "2020-01-04 00:00:00", "6.00"),
        ("2020-01-04 00:00:00", None, None),
    ]
