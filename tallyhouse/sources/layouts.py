"""Partitioned and sorted copies of tables, optimized for frequent lookups.

Each layout partitions by its leading column to enable partition pruning, and sorts the rows within
each partition so that Parquet statistics skip most of the remaining data. The table's key is the
last sort column, which spreads a skewed value over many tasks and files.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower, pmod, rtrim, trunc, xxhash64, year

from tallyhouse.sources import schemas
from tallyhouse.sources.warehouse import Replace, Warehouse

# Changing this value requires rewriting customers_by_email.
EMAIL_PARTITION_COUNT = 16
ORDER_COLUMNS = ["order_id", "order_date", "customer_id", "store_id", "order_status"]


def _build_partitioned_write(
    table: str, df: DataFrame, partition_col: str, *sort_cols: str
) -> Replace:
    sorted_df = df.repartitionByRange(partition_col, *sort_cols).sortWithinPartitions(
        partition_col, *sort_cols
    )
    return Replace(table, sorted_df, partition_by=[partition_col])


def _email_key(email: Column) -> Column:
    return lower(rtrim(email))


def _email_partition(email: Column) -> Column:
    return pmod(xxhash64(_email_key(email)), lit(EMAIL_PARTITION_COUNT))


def customers_by_email(customers_df: DataFrame) -> Replace:
    """Build a write that partitions customers by email hash for :func:`find_customers`."""
    email = col("email")
    keyed_df = customers_df.withColumns(
        {"email_key": _email_key(email), "email_folder": _email_partition(email)}
    )
    return _build_partitioned_write(
        "customers_by_email", keyed_df, "email_folder", "email_key", "customer_id"
    )


def find_customers(warehouse: Warehouse, email: str) -> DataFrame:
    """Return the customers with this email address, ignoring case and trailing spaces."""
    target_email = lit(email)
    return (
        warehouse["customers_by_email"]
        .filter(col("email_folder") == _email_partition(target_email))
        .filter(col("email_key") == _email_key(target_email))
        .select(schemas.INPUT_SCHEMAS["customers"].names)
    )


def products_by_category(products_df: DataFrame) -> Replace:
    """Build a write that partitions products by category for :func:`find_products`."""
    return _build_partitioned_write(
        "products_by_category", products_df, "category_id", "brand_id", "product_id"
    )


def find_products(
    warehouse: Warehouse, category_id: int, brand_id: int | None = None
) -> DataFrame:
    """Return the products in a category, optionally filtered by brand."""
    products_df = warehouse["products_by_category"].filter(
        col("category_id") == category_id
    )
    if brand_id is not None:
        products_df = products_df.filter(col("brand_id") == brand_id)
    return products_df.select(schemas.INPUT_SCHEMAS["products"].names)


def orders_by_date(orders_df: DataFrame) -> Replace:
    """Build a write of the orders' ``ORDER_COLUMNS``, partitioned for :func:`find_in_date_range`."""
    projected_df = orders_df.select(
        *ORDER_COLUMNS, year("order_date").alias("order_year")
    )
    return _build_partitioned_write(
        "orders_by_date", projected_df, "order_year", "order_date", "order_id"
    )


def partition_lines_by_date(table: str, lines_df: DataFrame) -> Replace:
    """Build a write that partitions order lines by year for :func:`find_in_date_range`.

    The lines must have an ``order_date``. They have no key to use as the last sort column, so they
    are rebalanced by month, and adaptive query execution splits any month that is too large for
    one task.
    """
    rebalanced_df = (
        lines_df.withColumn("order_month", trunc("order_date", "month"))
        .hint("rebalance", "order_month")
        .select(*lines_df.columns, year("order_date").alias("order_year"))
        .sortWithinPartitions("order_year", "order_date")
    )
    return Replace(table, rebalanced_df, partition_by=["order_year"])


def find_in_date_range(partitioned_df: DataFrame, start: date, end: date) -> DataFrame:
    """Filter a year-partitioned table to order dates from ``start`` to ``end``, inclusive."""
    return (
        partitioned_df.filter(col("order_year").between(start.year, end.year))
        .filter(col("order_date").between(start, end))
        .drop("order_year")
    )


def bucket_sales_by_order(
    orders_df: DataFrame, lines_df: DataFrame, num_buckets: int
) -> list[Replace]:
    """Build writes that replace both sales tables, co-locating orders and lines by bucket."""
    return [
        Replace("sales_orders", orders_df, bucket_by=("order_id", num_buckets)),
        Replace("order_items", lines_df, bucket_by=("order_id", num_buckets)),
    ]
