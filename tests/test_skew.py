"""Tests that adaptive query execution (AQE) can split skewed partitions in hot-key joins."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from tallyhouse.models import recommendations
from tallyhouse.operators import (
    chains,
    estimates,
    inventory,
    placement,
    pricing,
    quality,
    replenishment,
    retirement,
    sales,
)
from tallyhouse.sources.inputs import InputTables
from tests.plans import executed_plans, iter_physical_operators, rows_out
from tests.support import Shop, configured, get_physical_plan

# Simulate large-scale joins: disable auto-broadcast and treat a few kilobytes as skew.
SMALL_SCALE_SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_sales_tables(tables: InputTables) -> dict:
    return {
        "orders": tables["sales_orders"],
        "lines": tables["order_items"],
        "products": tables["products"],
    }


OPERATORS = {
    "check_requests": lambda t: placement.check(
        t["order_requests"], t["customers"], t["products"]
    ),
    "check_lines": lambda t: quality.check_lines(**get_sales_tables(t)),
    "rollup": lambda t: sales.rollup(**get_sales_tables(t)),
    "advice": lambda t: inventory.reorder_advice(t["stocks"], t["products"]),
    "replenish": lambda t: replenishment.by_product(t["stocks"]),
    "delete": lambda t: retirement.exclude_retired(
        t["stocks"], t["products"].select("product_id").distinct()
    ),
    "buyers": lambda t: estimates.distinct_buyers(**get_sales_tables(t)),
    "list_prices": lambda t: pricing.compare_paid_to_list_price(
        **get_sales_tables(t), updates=t["product_updates"]
    ),
}


@pytest.fixture(scope="module")
def hot_tables(spark, tmp_path_factory) -> InputTables:
    """Return skewed input tables in which most rows belong to product 1 and customer 1."""
    shop = Shop(spark, tmp_path_factory.mktemp("hot"))
    for file_index in range(8):
        id_key_pairs = [
            (i, 1 if i % 3 else i % 500) for i in range(file_index, 24_000, 8)
        ]
        shop.add(
            sales_orders=[(i, key, 1, 1, "2020-01-01") for i, key in id_key_pairs],
            order_items=[(i, key, 1, i, i) for i, key in id_key_pairs],
            order_requests=[(i, key, key, 1, 1) for i, key in id_key_pairs],
            stocks=[(i, key, i % 70) for i, key in id_key_pairs],
        )
    shop.add(
        customers=[(i,) for i in range(400)],
        products=[(i, "", 1, 1, 5) for i in range(400)],
    )
    return shop.complete().inputs


@pytest.mark.parametrize("name", OPERATORS)
def test_skewed_join_partition_is_split(spark, hot_tables, many_slices, name):
    with configured(spark, SMALL_SCALE_SKEW_CONF):
        result = OPERATORS[name](hot_tables)
        result.collect()
        assert "skew=true" in get_physical_plan(result)


def test_chain_resolution_splits_skewed_successor_join(spark, hot_tables, many_slices):
    edges = hot_tables["sales_orders"].selectExpr(
        "order_id + 2 AS node", "customer_id AS target"
    )
    with configured(spark, SMALL_SCALE_SKEW_CONF), executed_plans(spark) as plans:
        chains.resolve_terminal_nodes(edges)
        first_iteration = plans[1]
        first_iteration.collect()
        assert "skew=true" in get_physical_plan(first_iteration)


def test_recommendations_split_skewed_top_products_join(spark, many_slices):
    ids_df = spark.range(0, 8000, numPartitions=8)
    tables = {
        "customers": ids_df.selectExpr("id AS customer_id"),
        "orders": ids_df.selectExpr(
            "id order_id", "id customer_id", "DATE'2020' order_date"
        ),
        "lines": ids_df.selectExpr(
            "id AS order_id", "id % 50 AS product_id", "1 AS quantity"
        ),
        "products": spark.range(50).selectExpr("id AS product_id", "1L AS category_id"),
    }
    with configured(spark, SMALL_SCALE_SKEW_CONF):
        result = recommendations.recommend(**tables, cutoff=date(2025, 1, 1), count=1)
        assert len(result.collect()) == 8000
        plan_lines = get_physical_plan(result).splitlines()
        joins = [line for line in plan_lines if "Join" in line and "[shelf" in line]
        assert joins and all("skew=true" in join for join in joins)


def test_daily_price_changes_do_not_cause_join_fanout(shop):
    days = [datetime(2024, 1, 1) + timedelta(day) for day in range(366)]
    shop.add(
        products=[(1, "bag", 1, 1, 5)],
        sales_orders=[(i, 1, 1, 1, day.date()) for i, day in enumerate(days)],
        order_items=[(i % 366, 1, 1, 1, i) for i in range(1000)],
        product_updates=[
            (i, 1, ["list_price"], "", "", 0, i, day) for i, day in enumerate(days)
        ],
    )
    result = shop.run("price_at_sale")
    (row,) = result.collect()
    assert (row.line_count, row.list_sales) == (1000, sum(i % 366 for i in range(1000)))
    joins = [
        node
        for node in iter_physical_operators(result)
        if node.nodeName().endswith("Join")
    ]
    # A residual join condition would hide fan-out, as filtered matches don't count as output rows.
    assert joins and all(
        join.condition().isEmpty() or rows_out(join) == 366 for join in joins
    )
    assert max(map(rows_out, joins)) <= 1000


def test_order_lines_are_shuffled_only_for_order_and_price_joins(spark, shop):
    days = [date(2024, 1, 1) + timedelta(day) for day in range(100)]
    shop.add(
        products=[(i, "", 1, 1, 5) for i in range(30)],
        sales_orders=[(i, 1, 1, 1, day) for i, day in enumerate(days)],
        order_items=[(i // 30, i % 30, 1, 1, 4) for i in range(3000)],
        product_updates=[
            (i, i, ["list_price"], "", "", 5, 3, "2024-02-01") for i in range(10)
        ],
    )
    with configured(spark, SMALL_SCALE_SKEW_CONF):
        with executed_plans(spark) as plans:
            plans.append(shop.run("price_at_sale"))
        for plan in plans:
            plan.collect()
    shuffles = [
        node
        for plan in plans
        for node in iter_physical_operators(plan)
        if node.nodeName() == "Exchange"
    ]
    shuffled_rows = sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles
    )
    assert 3000 < shuffled_rows < 2.2 * 3000


def test_top_n_limit_is_applied_before_shuffle(hot_tables):
    best_sellers = sales.rank_top_products(**get_sales_tables(hot_tables))
    for result in (best_sellers, replenishment.by_product(hot_tables["stocks"])):
        plan_lines = get_physical_plan(result).splitlines()
        assert any(
            "WindowGroupLimit" in line and "Partial" in line for line in plan_lines
        )
