"""Boundary tests for the business rules, including values in the gaps between bands."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr, lit

from tallyhouse.functions import dates, rules, sql
from tallyhouse.functions.ladder import Band, BandLookup
from tests.support import get_physical_plan, rows

BOUNDARY_CASES = {
    "REPORTED_TIER": {
        "Platinum": "5000.01",
        "Gold": "3000 5000",
        "Silver": "1000 2999",
        "Bronze": "2999.01 2999.99 999.99 -1 NULL",
    },
    "STORED_TIER": {
        "Platinum": "10000",
        "Gold": "5000 9999.99",
        "Silver": "1000 4999.99",
        "Bronze": "999.99 -1 NULL",
    },
    "PRICE_CATEGORY": {
        "Budget": "-1 0 299.99",
        "Mid-Range": "300 800",
        "Premium": "801 2000",
        "Luxury": "800.01 800.99 2000.01 NULL",
    },
    "SHIPPING": {"0.00": "100.01", "5.99": "50 99", "12.99": "49.99 99.01 100 -5 NULL"},
    "BULK_DISCOUNT": {0: "1 2", 5: "3 5", 10: "6 9", 15: "10 0 -1 NULL"},
    "PERIOD_BONUS_RATE": {
        "0.10": "5000",
        "0.05": "3000 4999",
        "0.02": "2999.99 4999.50 NULL",
    },
    "QUARTER_BONUS_RATE": {
        "0.10": "10000",
        "0.05": "5000 9999.99",
        "0.02": "4999.99 NULL",
    },
    "STOCK_LEVEL": {
        "Well stocked": "21",
        "Moderate stock": "10 20",
        "Low stock - reorder needed": "9 -1 NULL",
    },
    "REPLENISH_UNITS": {50: "-7 9", 20: "10 49", 0: "50 NULL"},
}


@pytest.mark.parametrize("name", BOUNDARY_CASES)
def test_band_lookup_matches_in_python_and_sql(spark, name):
    lookup = getattr(rules, name)
    cases = [
        (n, expected)
        for expected, inputs in BOUNDARY_CASES[name].items()
        for n in inputs.split()
    ]
    values = ", ".join(f"({i}, {number})" for i, (number, _) in enumerate(cases))
    input_df = spark.sql(f"SELECT * FROM VALUES {values} AS numbers(place, n)")
    result = input_df.select("place", lookup("n"), expr(lookup.sql("n")))
    assert rows(result) == [
        (i, expected, expected) for i, (_, expected) in enumerate(cases)
    ]


def test_labels_are_escaped_in_sql(spark):
    lookup = BandLookup(Band("kid's \\ size", under=1), otherwise="")
    assert rows(spark.range(1).selectExpr(lookup.sql("id"))) == [("kid's \\ size",)]


def test_rules_are_callable_from_sql(spark):
    sql.register_rule_functions(spark)
    calls = "fn_shipping_cost(99), fn_shipping_cost(123456789012.50), fn_bulk_discount(NULL)"
    assert rows(spark.sql(f"SELECT {calls}")) == [("5.99", "0.00", 15)]


def test_table_functions_accept_literal_arguments(spark, shop):
    shop.add(
        products=[
            (1, "a", 1, 1, 300),
            (2, "b", 1, 1, 800),
            (3, "c", 1, 1, "800.01"),
            (4, "d"),
        ],
        sales_orders=[(1, 7, 1, 1, "2020-02-02"), (2, 7, 1, 1, "2020-03-03"), (3, 8)],
        order_items=[
            (1, 1, 1, 1, 10),
            (1, 1, 1, 2, 10),
            (2, 1, 1, 1, 60),
            (3, 1, 1, 1, 5),
        ],
    )
    shop.run("fn_products_in_price_range")
    shop.run("fn_customer_yearly_summary")

    def query_range(bounds: str) -> list[tuple]:
        return rows(
            spark.sql(f"SELECT product_id FROM fn_products_in_price_range({bounds})")
        )

    assert query_range("300, 800") == [(1,), (2,)]
    assert (
        query_range("800, 300")
        == query_range("NULL, 800")
        == query_range("300, NULL")
        == []
    )
    summary = spark.sql("SELECT * FROM fn_customer_yearly_summary(7)")
    assert rows(summary) == [(2020, 2, "90.00", "30.00")]
    assert "EqualTo(customer_id,7)" in get_physical_plan(summary)


@pytest.mark.parametrize(
    ("day", "first", "last"),
    [
        (date(2024, 1, 1), date(2024, 1, 1), date(2024, 3, 31)),
        (date(2024, 6, 30), date(2024, 4, 1), date(2024, 6, 30)),
        (date(2025, 11, 15), date(2025, 10, 1), date(2025, 12, 31)),
    ],
)
def test_get_quarter_bounds(day, first, last):
    assert dates.get_quarter_bounds(day) == (first, last)


def test_bonus_keeps_fractions_of_a_cent(spark):
    sales = spark.range(1).withColumn("sales", lit(Decimal("4999.99")))
    assert rows(sales.select(rules.bonus("sales", rules.QUARTER_BONUS_RATE))) == [
        ("99.9998",)
    ]


def test_top_up_step_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        rules.top_ups_needed("quantity", step=0)
