"""Sales jobs: shipping, discounts, invoices, order history, best sellers and basket analysis."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import baskets, estimates, sales
from tallyhouse.plans import defaults
from tallyhouse.sources.warehouse import open_tables


def order_shipping_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total and shipping cost of every order that has at least one line."""
    return sales.compute_shipping_costs(open_tables(spark, data_dir)["order_items"])


def line_bulk_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quantity-based discount percentage for every order line."""
    return sales.compute_bulk_discounts(open_tables(spark, data_dir)["order_items"])


def order_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an invoice per order: gross amount, bulk discounts and shipping on the net amount."""
    tables = open_tables(spark, data_dir)
    return sales.build_invoices(tables["sales_orders"], tables["order_items"])


def order_history_asc(
    spark: SparkSession,
    data_dir: str,
    *,
    customer_id: int | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """List orders and their totals for one or all customers, numbered oldest first."""
    tables = open_tables(spark, data_dir)
    orders, lines = sales.filter_by_customer(
        tables["sales_orders"], tables["order_items"], customer_id
    )
    return sales.build_order_history(orders, lines, start, end)


def order_history_desc(
    spark: SparkSession,
    data_dir: str,
    *,
    customer_id: int | None = None,
    start: date | None = defaults.HISTORY_START,
    end: date | None = defaults.PERIOD_END,
) -> DataFrame:
    """List orders within a date range for one or all customers, numbered newest first."""
    tables = open_tables(spark, data_dir)
    orders, lines = sales.filter_by_customer(
        tables["sales_orders"], tables["order_items"], customer_id
    )
    return sales.build_order_history(orders, lines, start, end, newest_first=True)


def open_order_backlog(
    spark: SparkSession, data_dir: str, *, today: date = defaults.NEXT_YEAR_START
) -> DataFrame:
    """Summarize pending and processing orders by store and age, including customers and value."""
    tables = open_tables(spark, data_dir)
    return sales.summarize_open_orders(
        tables["sales_orders"], tables["order_items"], today
    )


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, units and sales by year, category and brand, with all subtotals."""
    tables = open_tables(spark, data_dir)
    return sales.rollup(
        tables["sales_orders"], tables["order_items"], tables["products"]
    )


def top_products_by_category(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """List the products with the highest sales in each category and year."""
    tables = open_tables(spark, data_dir)
    return sales.rank_top_products(
        tables["sales_orders"], tables["order_items"], tables["products"], limit
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, *, limit: int = 5
) -> DataFrame:
    """List the products most often co-purchased with each product, with confidence and lift."""
    return baskets.bought_together(open_tables(spark, data_dir)["order_items"], limit)


def frequent_product_sets(
    spark: SparkSession, data_dir: str, *, min_orders: int = 20
) -> DataFrame:
    """Find frequent itemsets of products across orders, as candidates for bundles."""
    return baskets.find_frequent_itemsets(
        open_tables(spark, data_dir)["order_items"], min_orders
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct buyer count for each category, per year and across all years."""
    tables = open_tables(spark, data_dir)
    return estimates.distinct_buyers(
        tables["sales_orders"], tables["order_items"], tables["products"]
    )


def approx_order_total_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate order total percentiles per store, to assess the impact of shipping thresholds."""
    tables = open_tables(spark, data_dir)
    totals = sales.with_order_totals(tables["sales_orders"], tables["order_items"])
    return estimates.approx_percentiles(
        totals, ["store_id"], "order_total", percents, count_as="order_count"
    )


def approx_store_best_sellers(
    spark: SparkSession, data_dir: str, *, percent: int = 1
) -> DataFrame:
    """Find the products that account for at least ``percent`` percent of a store's order lines."""
    return estimates.find_store_best_sellers(
        open_tables(spark, data_dir)["order_items"], percent
    )
