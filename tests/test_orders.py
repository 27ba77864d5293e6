"""Tests for the table contents written by order placement."""

from __future__ import annotations

import pytest

from tallyhouse.errors import InvalidOrderBatch
from tests.support import rows

NOON = "2026-01-01 12:00:00"
LATE_TIMESTAMP = "2026-01-03 23:59:59"


@pytest.fixture
def shop(shop):
    valid_request = (30, 1, 1, 5, 1, LATE_TIMESTAMP)
    return shop.add(
        customers=[(1,)],
        products=[(1, "tent", 1, 1, "99.50"), (2, "peg")],
        stocks=[(1, 1, 2), (2, 1, 7)],
        sales_orders=[(100, 1)],
        order_items=[(100, 1, 1, 1, 80)],
        order_requests=[valid_request, (40, 1, 2, 0, None), valid_request]
        + [(10, 9, 9, None, 1), (20, 1, 9, None, 1), (25, 1, 1, None, 1)],
    )


def assert_valid_requests_placed(warehouse):
    assert rows(warehouse["sales_orders"]) == [
        (100, 1, None, None, None, None, NOON),
        (101, 1, None, None, "2026-01-03", None, LATE_TIMESTAMP),
        (102, 1, None, None, "2026-01-01", None, NOON),
    ]
    assert rows(warehouse["order_items"]) == [
        (100, 1, 1, 1, "80.00"),
        (101, 1, None, 5, "99.50"),
        (102, 2, None, 0, None),
    ]
    assert rows(warehouse["stocks"]) == [(1, 1, -3), (2, 1, 7)]


def test_lenient_placement_quarantines_invalid_requests_and_is_idempotent(shop):
    for _ in range(2):
        shop.run("place_orders_lenient")
        assert_valid_requests_placed(shop.warehouse)
        assert rows(shop.warehouse["order_rejects"], "request_id", "message") == [
            (10, "Error: unknown customer"),
            (20, "Error: unknown product"),
            (25, "Error: missing quantity"),
        ]


def test_invalid_request_fails_entire_strict_batch(shop):
    with pytest.raises(
        InvalidOrderBatch, match="Request 10 .*unknown customer.* 3 failed"
    ):
        shop.run("place_orders_strict", resubmit=False)
    for table in ("sales_orders", "order_items", "stocks"):
        assert rows(shop.warehouse[table]) == rows(shop.inputs[table])

    assert rows(shop.run("place_orders_strict")) == [(1, 1, -3, 1), (2, 1, 7, 0)]
    assert_valid_requests_placed(shop.warehouse)


def test_unknown_product_has_null_price_without_key_checks(new_shop):
    shop = new_shop().add(order_requests=[(1, 9, 9, 2, 1), (2, 9, 9, None, 1)])
    result = shop.run("place_orders_lenient", check_keys=False)
    assert rows(result, "request_id", "order_id", "unit_price", "message") == [
        (1, 1, None, None),
        (2, None, None, "Error: missing quantity"),
    ]


@pytest.mark.parametrize(
    "job", ["place_orders_lenient", "place_orders_strict", "procedure_batch_run"]
)
def test_batch_placement_writes_audit_records(shop, job):
    shop.run(job, audit=True)
    assert rows(shop.warehouse["order_audit"]) == [
        (1, 102, 1, None, None, "2026-01-01", NOON),
        (2, 101, 1, None, None, "2026-01-03", LATE_TIMESTAMP),
    ]
