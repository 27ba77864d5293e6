"""Test that task count, not task size, scales with order line volume without changing results."""

from __future__ import annotations

import pytest

from tallyhouse.models import recommendations
from tallyhouse.operators import keys, sales
from tallyhouse.plans import statements
from tests.plans import executed_plans, iter_physical_operators
from tests.support import Shop, query_duckdb, assert_same_result, configured, rows

LINES, ROWS_PER_TASK = 6000, 200


@pytest.fixture
def busy_shop(shop, monkeypatch):
    """Simulate a large, skewed dataset with lowered size thresholds and product 1 in every order."""
    monkeypatch.setattr(keys, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)
    monkeypatch.setattr(sales, "SMALL_CATALOG", 100, raising=False)
    shop.add(
        customers=[(i,) for i in range(400)],
        products=[(i, "", i % 7 or None, i % 5 or None, 5) for i in range(1400)],
        sales_orders=[
            (i, i % 401, i % 3, 1, f"{2021 + i % 5}-{1 + i % 12:02}-15")
            for i in range(LINES // 3)
        ],
        order_items=[
            (i // 3, i % 1499 if i % 3 else 1, 1, 1 + i % 4, i) for i in range(LINES)
        ],
    )
    with configured(shop.spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield shop


def run_and_verify(shop: Shop, job: str):
    """Run and collect the job, check it against its reference SQL, and return the DataFrame."""
    result = shop.run(job)
    result.collect()
    assert_same_result(result, query_duckdb(shop.data_dir, statements.load()[job]))
    return result


def find_buffering_operators(df, column: str) -> list:
    """Return the physical operators that buffer rows in memory to sort or group by ``column``."""
    key_getters = {
        "Sort": lambda node: node.sortOrder(),
        "HashAggregate": lambda node: node.groupingExpressions(),
    }
    return [
        node
        for node in iter_physical_operators(df)
        if node.nodeName() in key_getters
        and f"{column}#" in key_getters[node.nodeName()](node).toString()
    ]


def min_task_count(nodes: list) -> int:
    return min(node.outputPartitioning().numPartitions() for node in nodes)


def test_rollup_limits_orders_per_task_and_avoids_sorting_by_product(busy_shop):
    result = run_and_verify(busy_shop, "sales_rollup")
    assert (
        min_task_count(find_buffering_operators(result, "order_id"))
        >= LINES / ROWS_PER_TASK
    )
    assert not find_buffering_operators(result, "product_id")


def test_basket_and_pair_aggregations_limit_rows_per_task(busy_shop):
    with executed_plans(busy_shop.spark) as plans:
        result = run_and_verify(busy_shop, "products_bought_together")
    assert (
        min_task_count(find_buffering_operators(plans[0], "order_id"))
        >= LINES / ROWS_PER_TASK
    )
    agg_nodes = [
        node
        for node in find_buffering_operators(result, "other_id")
        if node.nodeName() == "HashAggregate"
    ]
    assert min_task_count(agg_nodes) >= 2 * LINES / ROWS_PER_TASK


def test_recommendations_for_typical_customers_are_not_shuffled(busy_shop, monkeypatch):
    with configured(busy_shop.spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        result = busy_shop.run("product_recommendations")
        recommended = rows(result)
        shuffles = [
            node
            for node in iter_physical_operators(result)
            if node.nodeName() == "Exchange"
        ]
        records_written = [
            node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles
        ]
        assert len(recommended) == 4000
        assert 0 < sum(records_written) < LINES

        # With RUN_LENGTH this low, every customer is treated as a high-volume buyer.
        monkeypatch.setattr(recommendations, "RUN_LENGTH", 4)
        assert rows(busy_shop.run("product_recommendations")) == recommended


def test_customers_below_and_above_run_length_get_all_recommendations(
    shop, monkeypatch
):
    monkeypatch.setattr(recommendations, "RUN_LENGTH", 6)
    customer_ids = range(1, 9)
    shop.add(
        customers=[(n,) for n in customer_ids],
        products=[(product_id, "", 1, 1) for product_id in range(8)],
        sales_orders=[(n, n, 1, 1, "2024-12-31") for n in customer_ids]
        + [(-n, n, 1, 1, "2025-01-01") for n in customer_ids],
        order_items=[
            (n, product_id, 1, 1) for n in customer_ids for product_id in range(n)
        ]
        + [(-n, product_id, 1, 1) for n in customer_ids for product_id in (0, n)],
    )
    assert rows(shop.run("product_recommendations", count=2)) == [
        (n, offset + 1, n + offset, offset == 0)
        for n in customer_ids
        for offset in (0, 1)
        if n + offset < 8
    ]


def test_monthly_units_aggregation_limits_rows_per_task(busy_shop, monkeypatch):
    with executed_plans(busy_shop.spark) as plans:
        forecasts = rows(busy_shop.run("demand_forecast"))
    assert (
        min_task_count(find_buffering_operators(plans[0], "order_id"))
        >= LINES / ROWS_PER_TASK
    )
    assert not find_buffering_operators(plans[0], "product_id")

    monkeypatch.undo()
    assert forecasts and forecasts == rows(busy_shop.run("demand_forecast"))
