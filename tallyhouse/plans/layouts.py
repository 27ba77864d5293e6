"""Layout jobs: partitioned and bucketed table copies that serve as indexes.

When rerun with the same ``out_dir``, a job only performs the lookup, unless the source table has
changed and the copy must be rewritten.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.plans import defaults
from tallyhouse.sources import layouts
from tallyhouse.steps.intake import open_synced_warehouse

# Entered at the point of sale when a customer provides no email address.
PLACEHOLDER_EMAIL = "noemail@shop.example"


def layout_customers_by_email(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    email: str = PLACEHOLDER_EMAIL,
) -> DataFrame:
    """Write a copy of the customers partitioned for email lookups, and look up ``email`` in it."""
    warehouse = open_synced_warehouse(spark, data_dir, out_dir)
    warehouse.refresh(layouts.customers_by_email(warehouse["customers"]), "customers")
    return layouts.find_customers(warehouse, email)


def layout_products_by_category_brand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    category_id: int = 1,
    brand_id: int = 5,
) -> DataFrame:
    """Write products partitioned by category, then query by category and by category and brand."""
    warehouse = open_synced_warehouse(spark, data_dir, out_dir)
    warehouse.refresh(layouts.products_by_category(warehouse["products"]), "products")
    category_matches = layouts.find_products(warehouse, category_id)
    brand_matches = layouts.find_products(warehouse, category_id, brand_id)
    return category_matches.select(lit("category").alias("lookup"), "*").union(
        brand_matches.select(lit("category_brand").alias("lookup"), "*")
    )


def layout_orders_by_date(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: date = defaults.PERIOD_START,
    end: date = defaults.PERIOD_END,
) -> DataFrame:
    """Write a date-partitioned projection of the orders, and run a date range scan on it."""
    warehouse = open_synced_warehouse(spark, data_dir, out_dir)
    warehouse.refresh(layouts.orders_by_date(warehouse["sales_orders"]), "sales_orders")
    return layouts.find_in_date_range(warehouse["orders_by_date"], start, end)


def layout_sales_by_order(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, buckets: int
) -> DataFrame:
    """Bucket orders and lines by order ID so reports on ``out_dir`` join them without a shuffle.

    This removes the largest shuffle from most reports. Each bucket is read by a single task, so
    size ``buckets`` for a few hundred megabytes of lines per bucket, and avoid bucketing if a
    single order exceeds that. Appending to a table invalidates its bucketing until this job is
    rerun; it always does a full rewrite. Returns the orders.
    """
    warehouse = open_synced_warehouse(spark, data_dir, out_dir)
    orders = warehouse["sales_orders"]
    lines = warehouse["order_items"]
    warehouse.publish(layouts.bucket_sales_by_order(orders, lines, buckets))
    return warehouse["sales_orders"]
