"""Tests for product discontinuation and replacement chain resolution."""

from __future__ import annotations

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tests.support import sort_rows, rows

pytestmark = pytest.mark.usefixtures("many_slices")

SUCCESS_MESSAGE = "Product discontinued successfully"
REFUSED_MESSAGE = "Cannot discontinue, pending orders exist"
CATALOG_IDS = range(1, 9)

product_ids = st.sampled_from([1, 1, *CATALOG_IDS, 99, None])


def populate_catalog(shop, sold_ids: list, calls: list[tuple]):
    requests = [(i, *call) for i, call in enumerate(calls)]
    return shop.add(
        products=[(p, "", 1, p) for p in CATALOG_IDS],
        stocks=[(store, p, 1) for store in (1, 2) for p in CATALOG_IDS],
        order_items=[(order, p, 1, 2, 5) for order, p in enumerate(sold_ids)],
        discontinue_requests=requests[::-1] + requests[::2],
    )


def assert_tables(warehouse, active_ids: set, sold_ids: list):
    assert rows(warehouse["products"], "product_id") == [
        (p,) for p in sorted(active_ids)
    ]
    assert rows(warehouse["stocks"]) == [
        (s, p, 1) for s in (1, 2) for p in sorted(active_ids)
    ]
    assert rows(warehouse["order_items"]) == [
        (i, p, 1, 2, "5.00") for i, p in enumerate(sold_ids)
    ]


@given(
    sold_ids=st.lists(product_ids, min_size=6, max_size=12),
    calls=st.lists(
        st.tuples(product_ids, product_ids | st.none()), min_size=15, max_size=40
    ),
)
@example(
    sold_ids=[1, 1, 2],
    calls=[(1, None), (1, 1), (1, 2), (2, 1), (2, None), (1, 3), (3, None)],
)
@example(sold_ids=[1, 5], calls=[(p, p + 1) for p in range(1, 70)])
def test_discontinue_in_sequence_matches_sequential_reference(
    new_shop, sold_ids, calls
):
    shop = populate_catalog(new_shop(), sold_ids, calls)
    active_ids, expected = set(CATALOG_IDS), []
    for request_id, (product, replacement) in enumerate(calls):
        line_count = 0 if product is None else sold_ids.count(product)
        refused = line_count > 0 and replacement is None
        expected.append(
            (
                request_id,
                product,
                replacement,
                line_count,
                REFUSED_MESSAGE if refused else SUCCESS_MESSAGE,
            )
        )
        if product is not None and not refused:
            sold_ids = [replacement if p == product else p for p in sold_ids]
            active_ids.discard(product)

    assert rows(shop.run("discontinue_in_sequence")) == expected
    assert_tables(shop.warehouse, active_ids, sold_ids)


def test_batch_reassigns_order_lines_and_rejects_conflicts(shop):
    conflicting = [(4, 4), (5, 99), (6, 3), (7, 8), (7, 8), (None, 8)]
    calls = [(1, 8), (2, None), (3, None), *conflicting, (50, None)]
    populate_catalog(shop, [1, 1, 2, 4, None], calls)
    results = rows(shop.run("discontinue_with_replacement"))
    assert [result[3:] for result in results] == [
        (2, 2, SUCCESS_MESSAGE),
        (0, 0, REFUSED_MESSAGE),
        (0, 2, SUCCESS_MESSAGE),
        *[(0, 0, "Invalid request")] * 6,
        (0, 0, SUCCESS_MESSAGE),
    ]
    assert_tables(shop.warehouse, {2, 4, 5, 6, 7, 8}, [8, 8, 2, 4, None])


def test_only_unsold_products_are_deleted_when_replacements_are_ignored(shop):
    populate_catalog(shop, [1, None], [(1, 8), (2, 8), (None, None)])
    assert rows(shop.run("discontinue_unreferenced")) == [
        (0, 1, 1, "Cannot discontinue product, pending orders exist."),
        (1, 2, 0, "Product discontinued successfully."),
        (2, None, 0, "Product discontinued successfully."),
    ]
    assert_tables(shop.warehouse, set(CATALOG_IDS) - {2}, [1, None])


def test_cleanup_deletes_empty_categories(shop):
    populate_catalog(shop, [1], [(1,), (2,)]).add(
        categories=[(1, "sold"), (2, "unsold"), (40, "bare")]
    )
    shop.run("catalog_cleanup")
    assert rows(shop.warehouse["categories"]) == [(1, "sold")]
    assert_tables(shop.warehouse, set(CATALOG_IDS) - {2}, [1])


def test_resolves_long_chains_and_flags_cycles(shop):
    chain = [(p, p + 1) for p in range(300)]
    cycle = [(1000 + p, 1000 + (p + 1) % 7) for p in range(7)]
    non_terminating = [*cycle, (999, 1003), (2000, 2000)]
    superseded = [(0, 1000), (299, 0)]
    edges = [*superseded, *chain, *non_terminating, (5, None), (None, 5)]
    shop.add(discontinue_requests=[(i, *edge) for i, edge in enumerate(edges)])
    assert rows(shop.run("replacement_chains")) == sort_rows(
        [(p, 300, 300 - p, False) for p, _ in chain]
        + [(p, None, None, True) for p, _ in non_terminating]
    )
