"""Tests for catalog search, product updates and category deletion."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import upper

from tallyhouse.errors import CategoryInUse, InvalidSort
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.steps import procedures
from tests import messy
from tests.support import get_physical_plan, rows

NOW = datetime(2025, 3, 9, 2, 30)


def search_product_ids(shop, **criteria) -> list[int]:
    return [row.product_id for row in shop.run("search_catalog", **criteria).collect()]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("r_d", [1, 2]),
        ("RED%T", [1]),
        ("[a-c]", [3]),
        ("kid's", [4]),
        ("é_ kid", [4]),
        ("🌲%s", [4]),
        ("n\\%", [5]),
        # Synthetic SQL injection attempt.
        ("' or ''='", []),
        ("", [1, 2, 3, 4, 5]),
    ],
)
def test_only_percent_and_underscore_are_wildcards(shop, text, expected):
    names = ["Red tent", "r\nd", "bag [A-C]", "ÉTÉ🌲 kid's", "in\\out", None]
    shop.add(products=list(enumerate(names, start=1)))
    assert search_product_ids(shop, name=text, sort="product_id") == expected


def test_many_wildcards_do_not_hang_on_long_name(shop):
    shop.add(products=[(1, "a" * 20_000), (2, "a" * 20_000 + "b")])
    assert search_product_ids(shop, name="a%" * 25 + "b") == [2]


# The SQL injection attempt is synthetic test data.
@pytest.mark.parametrize(
    "sort", ["", "popularity", "list_price; DROP TABLE x", "brand_id,"]
)
def test_single_search_raises_on_invalid_sort(shop, sort):
    with pytest.raises(InvalidSort):
        shop.run("search_catalog", sort=sort)


def test_single_search_filters_are_pushed_down(shop):
    plan = get_physical_plan(
        shop.run("search_catalog", category_id=3, min_price=Decimal(5))
    )
    assert "EqualTo(category_id,3)" in plan
    assert "GreaterThanOrEqual(list_price,5.00)" in plan


def test_preset_search_lists_tents_by_descending_price(shop):
    prices = {
        "Red TENT": 50,
        "tent peg": "49.99",
        "tents": 800,
        "kayak": 100,
        "big tent": "800.01",
    }
    shop.add(
        products=[
            (i, name, 1, 1, price) for i, (name, price) in enumerate(prices.items())
        ]
    )
    assert [row.product_id for row in shop.run("find_products").collect()] == [2, 0]


def test_saved_searches_match_individual_searches(shop, many_slices):
    messy.populate_shop(shop, seed=2)
    hits = rows(shop.run("search_products"), "search_id", "position", "product_id")
    rejected_ids = {
        row.search_id for row in shop.warehouse["rejected_searches"].collect()
    }
    for search_id, sort in enumerate(messy.SORTS):
        if search_id in rejected_ids:
            with pytest.raises(InvalidSort):
                search_product_ids(shop, sort=sort)
        else:
            assert [
                hit[2] for hit in hits if hit[0] == search_id
            ] == search_product_ids(shop, sort=sort)
    assert rejected_ids and not rejected_ids & {hit[0] for hit in hits}


def test_merging_updates_logs_price_history_for_known_products(shop):
    shop.add(
        products=[(1, "old", 4, 2, 5)],
        product_updates=[
            (1, 1, ["list_price"], "old", "ignored", 5, 6, "2020-01-02 00:00:00"),
            (2, 1, ["product_name"], "old", "new", 6, 7, "2020-01-03 00:00:00"),
            (3, 9, ["list_price"], None, None, 1, 2, "2020-01-01 00:00:00"),
        ],
    )
    shop.run("apply_product_updates")
    assert rows(shop.warehouse["products"]) == [(1, "new", 4, 2, "6.00")]
    assert rows(shop.warehouse["price_history"]) == [
        (1, 1, 1, "5.00", "6.00", "2020-01-02 00:00:00", None)
    ]


def test_repricing_uses_current_prices_and_logs_every_assignment(shop):
    shop.add(products=[(1, "a", 1, 1, 10), (2, "b", 1, 1, 0), (3, "c", 1, 2, 10)])
    for first_id, old, new in [(1, "10.00", "10.25"), (3, "10.25", "10.51")]:
        options = {
            "percent": Decimal("2.5"),
            "category_id": 1,
            "now": NOW,
            "user": "ann",
        }
        assert rows(shop.run("reprice_products", **options)) == [
            (1, 1, new, first_id, old, new, str(NOW), "ann"),
            (2, 1, "0.00", first_id + 1, "0.00", "0.00", str(NOW), "ann"),
            (3, 2, "10.00", None, None, None, None, None),
        ]
    prices = rows(shop.warehouse["products"], "product_name", "list_price")
    assert prices == [("a", "10.51"), ("b", "0.00"), ("c", "10.00")]

    latest_change = (
        shop.run("reprice_products", category_id=2, now=None, user=None)
        .dropna()
        .first()
    )
    assert (
        latest_change.history_id == 5
        and latest_change.change_date > NOW
        and latest_change.changed_by
    )


def test_default_repricing_rounds_half_cents_away_from_zero(shop):
    shop.add(
        products=[
            (i, "", 1, 1, price) for i, price in enumerate(["9.85", "-9.85", None])
        ]
    )
    assert rows(
        shop.run("reprice_products"), "history_id", "new_price", "changed_by"
    ) == [
        (1, "8.87", "svc_repricer"),
        (2, "-8.87", "svc_repricer"),
        (3, None, "svc_repricer"),
    ]


def test_edit_without_price_assignment_is_not_logged(shop):
    warehouse = shop.add(products=[(1, "tent", 1, 1, 10)]).warehouse
    assignments = {"product_name": upper("product_name")}
    warehouse.publish(
        procedures.edit_products(warehouse, warehouse["products"], assignments)
    )
    assert rows(warehouse["products"]) == [(1, "TENT", 1, 1, "10.00")]
    assert rows(warehouse["price_history"]) == []


def test_referenced_category_blocks_entire_delete(shop):
    shop.add(
        categories=[(1, "used"), (2, "bare")], products=[(1, "", 1, 1), (2, "", 1, 77)]
    )
    with pytest.raises(
        CategoryInUse, match="Cannot delete category with associated products."
    ):
        shop.run("delete_categories", category_ids=[1, 2])
    assert rows(shop.warehouse["categories"]) == [(1, "used"), (2, "bare")]
    assert rows(shop.run("delete_categories", category_ids=[2, 77])) == [(1, "used")]


def test_guarded_delete_writes_only_the_accepted_delete(spark, shop):
    shop.add(categories=[(1, "used"), (2, "bare")], products=[(1, "", 1, 1)])
    shop.run("guarded_category_delete")
    assert "categories" not in Warehouse(spark, f"{shop.out_dir}/all")
    assert rows(Warehouse(spark, f"{shop.out_dir}/unused")["categories"]) == [
        (1, "used")
    ]
