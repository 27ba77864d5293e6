"""Business rules and lookups exposed as SQL functions for use in ``spark.sql``.

They are SQL UDFs, so Catalyst inlines them: no Python runs, filters are still pushed down to the
scan, and a ``LATERAL`` call over a table of arguments becomes an equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions import money, rules


def register_rule_functions(spark: SparkSession) -> None:
    """Register ``fn_shipping_cost(order_total)`` and ``fn_bulk_discount(quantity)``."""
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION fn_shipping_cost(order_total DECIMAL(18,2))
        RETURNS {rules.SHIPPING.returns}
        RETURN {rules.SHIPPING.sql("order_total")}
    """)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION fn_bulk_discount(quantity INT)
        RETURNS {rules.BULK_DISCOUNT.returns}
        RETURN {rules.BULK_DISCOUNT.sql("quantity")}
    """)


def register_price_range(products_df: DataFrame) -> None:
    """Offer the table function ``fn_products_in_price_range(min_price, max_price)``."""
    products_df.createOrReplaceTempView("tallyhouse_products")
    products_df.sparkSession.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION fn_products_in_price_range(
            min_price DECIMAL(10,2), max_price DECIMAL(10,2)
        )
        RETURNS TABLE
        RETURN
            SELECT product_id, product_name, list_price, brand_id, category_id
            FROM (SELECT explode({money.price_buckets_sql("min_price", "max_price")}) AS bucket)
            JOIN tallyhouse_products ON bucket = {money.price_bucket_sql("list_price")}
            WHERE list_price >= min_price AND list_price <= max_price
    """)


def register_yearly_summary(summary_df: DataFrame) -> None:
    """Register the table function ``fn_customer_yearly_summary(customer_id)``.

    ``summary_df`` is the yearly summary of all customers, either materialized or lazy. If it is
    lazy, the customer id filter is pushed through the aggregation down to the orders scan.
    """
    summary_df.createOrReplaceTempView("tallyhouse_yearly_summary")
    summary_df.sparkSession.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION fn_customer_yearly_summary(customer_id BIGINT)
        RETURNS TABLE
        RETURN
            SELECT year, total_orders, total_spent, avg_order_value
            FROM tallyhouse_yearly_summary AS summary
            WHERE summary.customer_id = fn_customer_yearly_summary.customer_id
    """)
