"""Log jobs: sequentially numbered records of new customers, new orders and price updates.

These jobs backfill a log from a full input table. Rows are appended in time-based batches, with a
new batch starting on each date in ``batch_starts``. Rows that are already logged are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import defaults
from tallyhouse.sources.warehouse import open_warehouse
from tallyhouse.steps import backfill, triggers


def customer_welcome_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_starts: Sequence[date] = (defaults.LATEST_YEAR_START,),
) -> DataFrame:
    """Append a welcome record for every customer to ``customer_log`` and return the log."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    customers = triggers.filter_unlogged_customers(
        warehouse, warehouse.inputs["customers"]
    )
    backfill.run_in_time_batches(
        warehouse,
        triggers.welcome_customers,
        customers,
        "created_at",
        batch_starts,
        "customers",
    )
    return warehouse["customer_log"]


def order_audit_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_starts: Sequence[date] = (defaults.LATEST_YEAR_START,),
) -> DataFrame:
    """Append an audit record for every order to ``order_audit`` and return the log."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    orders = triggers.filter_unaudited_orders(
        warehouse, warehouse.inputs["sales_orders"]
    )
    backfill.run_in_time_batches(
        warehouse,
        triggers.audit_orders,
        orders,
        "created_at",
        batch_starts,
        "sales_orders",
    )
    return warehouse["order_audit"]


def price_change_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_starts: Sequence[date] = (defaults.LATEST_YEAR_START,),
) -> DataFrame:
    """Append every update that sets a list price to ``price_history`` and return the log."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    updates = warehouse.inputs["product_updates"]
    backfill.run_in_time_batches(
        warehouse,
        triggers.log_prices,
        updates,
        "changed_at",
        batch_starts,
        "product_updates",
    )
    return warehouse["price_history"]
