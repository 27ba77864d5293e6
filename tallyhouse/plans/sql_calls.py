"""SQL function jobs: each registers a SQL function and applies it to every row of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions import sql
from tallyhouse.operators import customers, sales
from tallyhouse.sources.warehouse import open_tables


def fn_shipping_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call ``fn_shipping_cost`` for every order header, with or without lines."""
    tables = open_tables(spark, data_dir)
    sql.register_rule_functions(spark)
    return spark.sql(
        """
        SELECT order_id, order_total, fn_shipping_cost(order_total) AS shipping
        FROM {orders} LEFT JOIN {totals} USING (order_id)
        """,
        orders=tables["sales_orders"],
        totals=sales.compute_order_totals(tables["order_items"]),
    )


def fn_bulk_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call ``fn_bulk_discount`` to compute the discount for every order request."""
    sql.register_rule_functions(spark)
    return spark.sql(
        """
        SELECT request_id, quantity, fn_bulk_discount(quantity) AS discount_pct
        FROM (SELECT DISTINCT request_id, quantity FROM {requests})
        """,
        requests=open_tables(spark, data_dir)["order_requests"],
    )


def fn_products_in_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call ``fn_products_in_price_range`` with the price bounds of every saved search."""
    tables = open_tables(spark, data_dir)
    sql.register_price_range(tables["products"])
    return spark.sql(
        """
        SELECT saved.search_id, found.*
        FROM {searches} AS saved
        JOIN LATERAL fn_products_in_price_range(saved.min_price, saved.max_price) AS found
        """,
        searches=tables["product_searches"],
    )


def fn_customer_yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call ``fn_customer_yearly_summary`` for every customer."""
    tables = open_tables(spark, data_dir)
    yearly_sums = customers.aggregate_yearly_sums(
        sales.with_order_totals(tables["sales_orders"], tables["order_items"])
    )
    sql.register_yearly_summary(customers.yearly_summary(yearly_sums))
    return spark.sql(
        """
        SELECT account.customer_id, summary.*
        FROM {customers} AS account
        JOIN LATERAL fn_customer_yearly_summary(account.customer_id) AS summary
        """,
        customers=tables["customers"],
    )
