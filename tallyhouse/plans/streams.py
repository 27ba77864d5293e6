"""Streaming jobs: each processes all available input, then stops and returns the resulting state.

``batches`` is the approximate number of micro-batches to split the current backlog into. When rerun
with the same directories, a job processes only newly added files. For long-running queries, see
:mod:`tallyhouse.streaming.queries`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import inventory, restocking
from tallyhouse.steps.intake import open_synced_warehouse
from tallyhouse.streaming import queries
from tallyhouse.streaming.sources import read_stream

DEFAULT_BATCH_COUNT = 3


def stream_customer_welcome_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Append a welcome record to ``customer_log`` for each incoming customer."""
    warehouse = open_synced_warehouse(spark, data_dir, out_dir)
    customers = read_stream(warehouse, "customers", batches)
    queries.welcome_customers(customers, warehouse).awaitTermination()
    return warehouse["customer_log"]


def stream_order_audit_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Append an audit record to ``order_audit`` for each incoming order."""
    warehouse = open_synced_warehouse(spark, data_dir, out_dir)
    orders = read_stream(warehouse, "sales_orders", batches)
    queries.audit_orders(orders, warehouse).awaitTermination()
    return warehouse["order_audit"]


def stream_price_change_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Append each price update to ``price_history``, deduplicating redelivered events."""
    warehouse = open_synced_warehouse(spark, data_dir, out_dir)
    updates = read_stream(warehouse, "product_updates", batches)
    queries.log_prices(updates, warehouse).awaitTermination()
    return warehouse["price_history"]


def stream_reduce_stock_on_sale(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Decrement ``stocks`` by the quantity of each incoming order line."""
    warehouse = open_synced_warehouse(spark, data_dir, out_dir)
    lines = read_stream(warehouse, "order_items", batches)
    queries.reduce_stock(lines, warehouse).awaitTermination()
    return warehouse.stored("stocks")


def stream_restock_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Upsert incoming restock requests into ``stocks``, and count the requests applied per row."""
    warehouse = open_synced_warehouse(spark, data_dir, out_dir)
    requests = read_stream(warehouse, "restock_requests", batches)
    queries.restock(requests, warehouse).awaitTermination()
    applied_requests = restocking.accepted(warehouse["restock_log"])
    return inventory.with_request_counts(
        warehouse.stored("stocks"), applied_requests, "requests_applied"
    )


def stream_restock_existing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Apply incoming restock requests to existing ``stocks`` rows, and return each result.

    Results match sequential processing in request order: when a request arrives late, the results
    of the requests after it are corrected.
    """
    warehouse = open_synced_warehouse(spark, data_dir, out_dir)
    requests = read_stream(warehouse, "restock_requests", batches)
    queries.restock_existing(requests, warehouse).awaitTermination()
    return warehouse["restock_results"]


def stream_place_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Place and audit each incoming order request exactly once, and return all results."""
    warehouse = open_synced_warehouse(spark, data_dir, out_dir)
    requests = read_stream(warehouse, "order_requests", batches)
    queries.place_orders(requests, warehouse).awaitTermination()
    return warehouse["order_results"].drop("store_id")


def stream_hourly_order_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Aggregate requests, units and list value per store and hour into ``hourly_demand``."""
    warehouse = open_synced_warehouse(spark, data_dir, out_dir)
    requests = read_stream(warehouse, "order_requests", batches)
    queries.track_demand(requests, warehouse).awaitTermination()
    return warehouse["hourly_demand"]


def stream_apply_product_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Apply the latest name and price updates to ``products``, handling out-of-order events."""
    warehouse = open_synced_warehouse(spark, data_dir, out_dir)
    updates = read_stream(warehouse, "product_updates", batches)
    queries.update_products(updates, warehouse).awaitTermination()
    return warehouse["products"]


def stream_loyalty_tiers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Recompute total spend and loyalty tiers in ``customers`` from incoming order lines."""
    warehouse = open_synced_warehouse(spark, data_dir, out_dir)
    lines = read_stream(warehouse, "order_items", batches)
    queries.track_loyalty(lines, warehouse).awaitTermination()
    return warehouse["customers"].select("customer_id", "total_spent", "loyalty_tier")


def stream_staff_bonus(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Maintain quarterly sales and bonuses in ``staff_bonuses`` from the order and line streams."""
    warehouse = open_synced_warehouse(spark, data_dir, out_dir)
    orders = read_stream(warehouse, "sales_orders", batches)
    lines = read_stream(warehouse, "order_items", batches)
    queries.track_bonuses(orders, lines, warehouse).awaitTermination()
    return warehouse["staff_bonuses"]
