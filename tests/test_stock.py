"""Tests for jobs that update stock, checked against row-by-row reference implementations."""

from __future__ import annotations

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tests.support import sort_rows, rows

pytestmark = pytest.mark.usefixtures("many_slices")

small_ids = st.integers(1, 3)
stock_tables = st.dictionaries(
    st.tuples(small_ids, small_ids), st.none() | st.integers(-20, 20)
)
restock_request_lists = st.lists(
    st.tuples(
        *[st.sampled_from([1, 1, 1, 2, 3, None])] * 2,
        st.sampled_from([5, 3, 0, -8, None]),
    ),
    min_size=30,
)
quantities_by_product = st.lists(
    st.lists(
        st.none() | st.integers(-400, 70) | st.sampled_from([-90, 9, 10, 49]),
        max_size=14,
    ),
    min_size=40,
)


def reference_restock(
    stocks: dict, calls: list[tuple], insert: bool
) -> tuple[list, list]:
    stocks, results = dict(stocks), []
    for request_id, (store, product, units) in enumerate(calls):
        old_qty = stocks.get((store, product))
        if None in (store, product, units) or (old_qty is None and not insert):
            results.append((request_id, None, None))
        else:
            stocks[store, product] = (old_qty or 0) + units
            results.append((request_id, old_qty, stocks[store, product]))
    return sort_rows((*key, quantity) for key, quantity in stocks.items()), results


def reference_replenish_pass(quantities: list) -> list:
    for i in range(len(quantities)):
        current_qty = quantities[i]
        units = (
            0
            if current_qty is None or current_qty >= 50
            else 50 if current_qty < 10 else 20
        )
        if units:
            quantities = [None if q is None else q + units for q in quantities]
    return quantities


def populate_stocks(shop, products: list[list]):
    return shop.add(
        stocks=[
            (s, p, q)
            for p, quantities in enumerate(products)
            for s, q in enumerate(quantities)
        ]
    )


@given(stocks=stock_tables, calls=restock_request_lists)
@example(
    stocks={(1, 1): 2**31 - 1, (1, 2): None},
    calls=[(1, 1, 2**31 - 1), (1, 2, 0), (1, 2, 0)],
)
def test_restock_matches_sequential_reference(new_shop, stocks, calls):
    requests = [(i, *call) for i, call in enumerate(calls)]
    tables = {
        "stocks": [(*key, quantity) for key, quantity in stocks.items()],
        "restock_requests": requests[::-1] + requests[::3],
    }
    result_cols = ["request_id", "old_qty", "new_qty"]

    shop = new_shop().add(**tables)
    expected_stocks, expected_results = reference_restock(stocks, calls, insert=False)
    assert rows(shop.run("restock_existing"), *result_cols) == expected_results
    assert rows(shop.warehouse["stocks"]) == expected_stocks

    shop = new_shop().add(**tables)
    expected_stocks, expected_results = reference_restock(stocks, calls, insert=True)
    assert rows(shop.run("restock_upsert_results"), *result_cols) == expected_results
    shop.run("restock_upsert")
    assert rows(shop.warehouse["stocks"]) == expected_stocks
    incomplete_ids = [(i,) for i, call in enumerate(calls) if None in call]
    assert rows(shop.warehouse["restock_rejects"], "request_id") == incomplete_ids


@given(products=quantities_by_product)
@example(
    products=[[5, 8, 60], [12], [None], [-5000, -4990, 30], [-100_000], [-45, -41, -40]]
)
@example(products=[[0] * 1500 + [-300] * 1500, [-60_000] * 1500])
def test_replenishment_matches_sequential_reference(new_shop, products):
    expected_one_pass, expected_stable = [], []
    for product, quantities in enumerate(products):
        expected_one_pass += [
            (store, product, q)
            for store, q in enumerate(reference_replenish_pass(quantities))
        ]
        passes = 0
        while (replenished := reference_replenish_pass(quantities)) != quantities:
            quantities, passes = replenished, passes + 1
        expected_stable += [
            (store, product, q, passes) for store, q in enumerate(quantities)
        ]

    shop = populate_stocks(new_shop(), products)
    shop.run("replenish_stock")
    assert rows(shop.warehouse["stocks"]) == sort_rows(expected_one_pass)
    stable = populate_stocks(new_shop(), products).run("replenish_until_stable")
    assert rows(stable) == sort_rows(expected_stable)


def test_replenishment_handles_min_int_quantity_without_iterating(shop):
    populate_stocks(shop, [[-(2**31)]])
    assert rows(shop.run("replenish_until_stable")) == [(0, 0, 52, 42_949_674)]


def test_top_up_result_is_between_floor_and_floor_plus_step(shop):
    populate_stocks(shop, [[4, 5, -5, -6, None, -(2**31)]])
    topped_up = rows(shop.run("top_up_low_stock"), "store_id", "quantity", "top_ups")
    expected = [(14, 1), (5, 0), (5, 1), (14, 2), (None, 0), (12, 214_748_366)]
    assert topped_up == [(store, *values) for store, values in enumerate(expected)]


def test_top_up_with_custom_floor_and_step(shop):
    populate_stocks(shop, [[0]])
    assert rows(shop.run("top_up_low_stock", floor=7, step=3)) == [(0, 0, 9, 3)]


def test_transfers_fill_largest_deficit_from_largest_surplus(shop):
    populate_stocks(shop, [[-2, 4, 30, 33, None, 9], [0], [99]])
    transfers = rows(shop.run("stock_transfer_plan", keep=24))
    assert transfers == [(0, 2, 0, 3), (0, 2, 1, 3), (0, 3, 0, 9)]


def test_stock_reduction_counts_every_line_and_is_idempotent(shop):
    shop.add(
        stocks=[(1, 1, 10), (1, 2, None)],
        order_items=[
            (1, 1, 1, 6),
            (1, 1, 1, 6),
            (1, 1, 1, None),
            (1, 2, 1, 3),
            (1, 1, 9, 3),
        ],
    )
    for p1_sold, p2_sold in [(12, 3), (0, 0)]:
        assert rows(shop.run("reduce_stock_on_sale")) == [
            (1, 1, -2, p1_sold),
            (1, 2, None, p2_sold),
        ]
        assert rows(shop.warehouse["stocks"]) == [(1, 1, -2), (1, 2, None)]
