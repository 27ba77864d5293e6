"""Side effects of inserts and updates: log records and stock adjustments.

These triggers do not fire automatically. Publish their writes in the same step as the change that
causes them, so that both become visible atomically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.operators import feeds, inventory, logs
from tallyhouse.sources.warehouse import Append, Upsert, Warehouse, Write


def welcome_customers(warehouse: Warehouse, inserted: DataFrame) -> list[Write]:
    """Append a welcome record to ``customer_log`` for each new customer."""
    last_id = warehouse.last_id("customer_log", "log_id")
    return [Append("customer_log", logs.build_welcome_records(inserted, last_id))]


def audit_orders(warehouse: Warehouse, inserted: DataFrame) -> list[Write]:
    """Append a record to ``order_audit`` for each new order."""
    last_id = warehouse.last_id("order_audit", "audit_id")
    return [Append("order_audit", logs.build_audit_records(inserted, last_id))]


def filter_unlogged_customers(
    warehouse: Warehouse, incoming_customers: DataFrame
) -> DataFrame:
    """Return the incoming customers that are not yet in ``customer_log``."""
    return feeds.filter_new_events(
        incoming_customers, warehouse["customer_log"], "customer_id"
    )


def filter_unaudited_orders(
    warehouse: Warehouse, incoming_orders: DataFrame
) -> DataFrame:
    """Return the incoming orders that are not yet in ``order_audit``."""
    return feeds.filter_new_events(
        incoming_orders, warehouse["order_audit"], "order_id"
    )


def log_prices(warehouse: Warehouse, updates: DataFrame) -> list[Write]:
    """Append a record to ``price_history`` for each update that assigns a list price."""
    return log_price_assignments(warehouse, logs.extract_price_assignments(updates))


def log_price_assignments(warehouse: Warehouse, assignments: DataFrame) -> list[Write]:
    """Append the ``assignments`` not yet in ``price_history``. Expects deduplicated input."""
    new_assignments = feeds.filter_new_events(
        assignments, warehouse["price_history"], "update_id"
    )
    last_id = warehouse.last_id("price_history", "history_id")
    return [
        Append(
            "price_history", logs.build_price_history_records(new_assignments, last_id)
        )
    ]


def reduce_stock(warehouse: Warehouse, inserted: DataFrame) -> list[Write]:
    """Deduct the quantities of new order lines from ``stocks``."""
    updated_stocks = inventory.deduct_sales(
        warehouse["stocks"], inserted, touched_only=True
    )
    return [Upsert("stocks", updated_stocks, inventory.STOCK_KEY)]
