"""Check that approximate aggregates stay within their error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tallyhouse.plans import customers, sales
from tests import messy
from tests.support import Shop, query_duckdb


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, spark, data_root, tmp_path_factory):
    if request.param == "sample":
        return str(data_root / "sf0.1")
    shop = Shop(spark, tmp_path_factory.mktemp("shop"))
    return (
        messy.populate_shop(shop, seed=3)
        if request.param == "awkward"
        else shop.complete()
    ).data_dir


def assert_near_rank(sorted_values: list, estimate, percent: int, tolerance: float):
    lower_rank = bisect_left(sorted_values, estimate)
    upper_rank = bisect_right(sorted_values, estimate)
    assert lower_rank < upper_rank
    assert 100 * lower_rank <= (percent + tolerance) * len(sorted_values)
    assert 100 * upper_rank >= (percent - tolerance) * len(sorted_values)


def test_distinct_buyers(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        """
        SELECT category_id, coalesce(year::VARCHAR, 'all'), count(*), count(DISTINCT customer_id)
        FROM order_items
        JOIN (SELECT *, year(order_date) AS year FROM sales_orders) USING (order_id)
        JOIN products USING (product_id)
        WHERE year IS NOT NULL AND customer_id IS NOT NULL AND category_id IS NOT NULL
        GROUP BY category_id, ROLLUP (year)
        """,
    ).fetchall()
    estimated = sales.approx_distinct_buyers(spark, data_dir).collect()
    for row, (*key_and_line_count, buyers) in zip(
        sorted(estimated), sorted(exact), strict=True
    ):
        assert list(row[:3]) == key_and_line_count
        assert abs(row.buyers - buyers) <= max(2, 0.05 * buyers)


def test_order_total_quantiles(spark, data_dir):
    query = """
        SELECT store_id, list(total ORDER BY total)
        FROM sales_orders
        JOIN (SELECT order_id, sum(quantity * unit_price) AS total FROM order_items GROUP BY ALL)
            USING (order_id)
        WHERE total IS NOT NULL
        GROUP BY ALL
    """
    totals = dict(query_duckdb(data_dir, query).fetchall())
    estimated = sales.approx_order_total_quantiles(spark, data_dir).collect()
    assert len({(row.store_id, row.percent) for row in estimated}) == 6 * len(totals)
    for row in estimated:
        assert row.order_count == len(totals[row.store_id])
        assert_near_rank(totals[row.store_id], row.order_total, row.percent, 0.5)


def test_spend_cutoffs(spark, data_dir):
    query = """
        SELECT coalesce(sum(quantity * unit_price), 0)
        FROM customers
        LEFT JOIN sales_orders USING (customer_id)
        LEFT JOIN order_items USING (order_id)
        GROUP BY customer_id
    """
    spends = sorted(spend for (spend,) in query_duckdb(data_dir, query).fetchall())
    estimated = sorted(customers.approx_spend_cutoffs(spark, data_dir).collect())
    assert [row.percent for row in estimated] == (list(range(1, 100)) if spends else [])
    assert [row.cutoff for row in estimated] == sorted(row.cutoff for row in estimated)
    for row in estimated:
        assert row.customer_count == len(spends)
        assert_near_rank(spends, row.cutoff, row.percent, 0.1)
