"""Streaming queries. Each accepts streams from any source that match the declared input schemas.

``every`` is the trigger interval, such as ``"1 minute"``. If it is omitted, the query stops once
it has processed all available data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators import catalog, keys
from tallyhouse.sources.warehouse import Warehouse, Write
from tallyhouse.steps import procedures, summaries, triggers
from tallyhouse.streaming import sinks


def welcome_customers(
    inserts: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends a welcome record to ``customer_log`` for each new customer."""

    def process_batch(warehouse: Warehouse, batch: DataFrame) -> list[Write]:
        return triggers.welcome_customers(
            warehouse, triggers.filter_unlogged_customers(warehouse, batch)
        )

    projected = inserts.select("customer_id", "created_at")
    return sinks.start(projected, warehouse, "stream_welcome", process_batch, every)


def audit_orders(
    inserts: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends a record to ``order_audit`` for each new order."""

    def process_batch(warehouse: Warehouse, batch: DataFrame) -> list[Write]:
        return triggers.audit_orders(
            warehouse, triggers.filter_unaudited_orders(warehouse, batch)
        )

    return sinks.start(
        inserts.drop("order_status"), warehouse, "stream_audit", process_batch, every
    )


def log_prices(
    updates: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends product price updates to ``price_history``."""
    projected = updates.drop("old_name", "new_name")
    return sinks.start(
        projected, warehouse, "stream_prices", triggers.log_prices, every
    )


def reduce_stock(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that deducts incoming order lines from ``stocks``."""
    projected = lines.select("store_id", "product_id", "quantity")
    return sinks.start(
        projected, warehouse, "stream_sales", triggers.reduce_stock, every
    )


def restock(
    requests: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts deliveries into ``stocks``."""
    return sinks.start(requests, warehouse, "stream_restock", procedures.restock, every)


def restock_existing(
    requests: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that restocks existing rows of ``stocks`` and maintains ``restock_results``."""
    return sinks.start(
        requests, warehouse, "stream_existing", procedures.restock_existing, every
    )


def place_orders(
    requests: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that places and audits orders, quarantining invalid requests."""

    def process_batch(warehouse: Warehouse, batch: DataFrame) -> list[Write]:
        validated_requests = procedures.validate_new_orders(warehouse, batch)
        return procedures.place_orders(warehouse, validated_requests, audit=True)

    return sinks.start(requests, warehouse, "stream_orders", process_batch, every)


def track_demand(
    requests: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains ``hourly_demand``, updating past hours for late requests."""
    return sinks.start(
        requests, warehouse, "stream_demand", summaries.add_hourly_demand, every
    )


def update_products(
    updates: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that applies name and price updates to ``products``.

    Spark's state store holds one row per product with its latest values from this stream, and the
    warehouse tracks updates from other sources, so a late update never overwrites a newer value.
    """
    latest_values = catalog.get_latest_values(updates)
    process_batch = procedures.merge_latest_values
    return sinks.start(
        latest_values, warehouse, "stream_catalog", process_batch, every, stateful=True
    )


def track_loyalty(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the spend and tier in ``customers``.

    A customer's spend is reset to 0.00 the first time a loyalty query finds them in the warehouse.
    It accumulates from then on, regardless of which directory the order lines come from.
    """
    if reset_writes := summaries.start_tracking_spend(warehouse):
        warehouse.publish(reset_writes)
    projected = lines.select("order_id", "quantity", "unit_price")
    return sinks.start(
        projected, warehouse, "stream_loyalty", summaries.add_customer_spend, every
    )


def track_bonuses(
    orders: DataFrame, lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains ``staff_bonuses``; headers and lines may arrive in any order."""
    order_events = keys.union_by_name(
        orders.select(
            "order_id", "staff_id", "order_date", lit(True).alias("is_header")
        ),
        lines.select(
            "order_id", "quantity", "unit_price", lit(False).alias("is_header")
        ),
    )
    return sinks.start(
        order_events, warehouse, "stream_bonuses", summaries.credit_staff, every
    )
