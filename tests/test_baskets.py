"""Check basket analyses against brute force, using low limits to exercise the bulk-order paths."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, permutations
from random import Random

import pytest

from tallyhouse.operators import baskets
from tests.support import rows


def random_orders(seed: int) -> list[list[int]]:
    rng = Random(seed)
    orders = [
        rng.sample(range(30), rng.choice([1, 2, 3, 3, 4, 6, 11])) for _ in range(25)
    ]
    wholesale = [list(range(25, 37)), list(range(25, 37)), list(range(33, 44))]
    bundles = [[26, 27, 28, 29, extra] for extra in (1, 2)]
    return [*orders, *orders[:5], *wholesale, *bundles]


def make_order_lines(shop, orders: list[list[int]]):
    valid_lines = [
        (order, product, 1, 1)
        for order, basket in enumerate(orders)
        for product in basket
    ]
    ignored_lines = [
        (0, None, 1, 1),
        (0, 29, 1, 0),
        (1, 29, 1, -1),
        (2, 29, 1, None),
        (999, 1, 1, 0),
    ]
    return shop.add(order_items=valid_lines + valid_lines[::4] + ignored_lines).inputs[
        "order_items"
    ]


@pytest.mark.parametrize(("seed", "basket_limit"), [(1, 1), (2, 3), (3, 6), (4, 100)])
def test_bought_together_is_independent_of_basket_limit(shop, seed, basket_limit):
    orders = random_orders(seed)
    pair_counts = Counter(pair for basket in orders for pair in permutations(basket, 2))
    expected = []
    for product in sorted({product for product, _ in pair_counts}):
        ranked = sorted(
            (-n, other) for (first, other), n in pair_counts.items() if first == product
        )
        expected += [
            (product, i + 1, other, -n) for i, (n, other) in enumerate(ranked[:3])
        ]

    result = baskets.bought_together(
        make_order_lines(shop, orders), limit=3, basket_limit=basket_limit
    )
    assert (
        rows(result, "product_id", "position", "other_id", "shared_orders") == expected
    )


@pytest.mark.parametrize(
    ("seed", "min_orders", "basket_limit"), [(1, 3, 1), (2, 4, 4), (2, 3, 99)]
)
def test_frequent_itemsets_are_independent_of_basket_limit(
    shop, seed, min_orders, basket_limit
):
    orders = random_orders(seed)
    counts = Counter(
        subset
        for basket in orders
        for size in range(2, len(basket) + 1)
        for subset in combinations(sorted(basket), size)
    )
    expected = sorted(
        (list(s), len(s), n) for s, n in counts.items() if n >= min_orders
    )
    assert max(size for _, size, _ in expected) >= 3
    assert (
        rows(
            baskets.find_frequent_itemsets(
                make_order_lines(shop, orders), min_orders, basket_limit
            )
        )
        == expected
    )


@pytest.mark.parametrize("min_orders", [1, 70])
def test_frequent_itemsets_at_extreme_thresholds(shop, min_orders):
    lines = make_order_lines(shop, [[1, 2]] * min_orders + [[2, 3]] * (min_orders - 1))
    result = baskets.find_frequent_itemsets(lines, min_orders, basket_limit=1)
    assert rows(result) == [([1, 2], 2, min_orders)]


def test_bulk_orders_are_not_expanded_into_pairs(spark):
    """Two overlapping orders of 100,000 products would generate twenty billion pairs."""
    lines = spark.range(200_000).selectExpr(
        "id div 100000 AS order_id",
        "id - id div 100000 * 50000 AS product_id",
        "1 AS quantity",
    )
    result = baskets.bought_together(lines, limit=2).filter(
        "product_id IN (0, 77777, 149999)"
    )
    assert rows(result, "product_id", "other_id", "shared_orders") == [
        (0, 1, 1),
        (0, 2, 1),
        (77777, 50000, 2),
        (77777, 50001, 2),
        (149999, 50000, 1),
        (149999, 50001, 1),
    ]
    assert baskets.find_frequent_itemsets(lines, min_orders=3).count() == 0


def test_counts_itemset_found_only_in_bulk_orders(spark):
    """Twelve orders of 30,000 products have only two products in common."""
    lines = spark.range(360_000).selectExpr(
        "id % 12 AS order_id",
        "if(id < 24, id div 12, id) AS product_id",
        "1 AS quantity",
    )
    # Add two single-product orders per product so that each one is individually frequent.
    singletons = lines.selectExpr(
        "explode(array(2, 3)) AS turn", "product_id", "quantity"
    )
    singletons = singletons.selectExpr(
        "turn * 1000000 + product_id AS order_id", "product_id", "quantity"
    )
    assert rows(
        baskets.find_frequent_itemsets(lines.union(singletons), min_orders=3)
    ) == [([0, 1], 2, 12)]
