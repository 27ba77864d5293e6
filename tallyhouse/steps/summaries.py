"""Aggregate tables that are updated incrementally, without reprocessing earlier batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.operators import customers, demand, feeds, staff
from tallyhouse.sources.scratch import pin
from tallyhouse.sources.warehouse import Append, Upsert, Warehouse, Write


def merge_yearly_summary(warehouse: Warehouse, changed: DataFrame) -> list[Write]:
    """Merge new or increased orders into ``yearly_summary`` and record them as summarised."""
    merged_summary = customers.merge_yearly_sums(warehouse["yearly_summary"], changed)
    return [
        Upsert("yearly_summary", merged_summary, customers.YEAR_KEY),
        Upsert("summarised_orders", changed, ["order_id"]),
    ]


def start_tracking_spend(warehouse: Warehouse) -> list[Write]:
    """Reset the spend of untracked customers to 0.00 and add them to ``tracked_customers``."""
    untracked_customers = feeds.filter_new_events(
        warehouse["customers"], warehouse["tracked_customers"], "customer_id"
    )
    if untracked_customers.isEmpty():
        return []
    reset_customers = customers.assign_tiers(
        untracked_customers.withColumn("total_spent", lit(0))
    )
    return [
        Upsert("customers", reset_customers, ["customer_id"]),
        Append("tracked_customers", untracked_customers),
    ]


def add_customer_spend(warehouse: Warehouse, lines: DataFrame) -> list[Write]:
    """Add new order lines to the spend stored in ``customers`` and update the tiers."""
    orders = feeds.prune_history(warehouse["sales_orders"], lines, "order_id")
    updated_customers = customers.increment_spend(
        warehouse["customers"], customers.spend(orders, lines)
    )
    return [Upsert("customers", updated_customers, ["customer_id"])]


def add_hourly_demand(warehouse: Warehouse, requests: DataFrame) -> list[Write]:
    """Aggregate the requests that are not yet in ``counted_requests`` into ``hourly_demand``."""
    new_requests = pin(
        feeds.deduplicate_events(
            feeds.filter_new_events(
                requests, warehouse["counted_requests"], "request_id"
            )
        )
    )
    hourly_totals = demand.aggregate_hourly(new_requests, warehouse["products"])
    return [
        Upsert(
            "hourly_demand",
            demand.merge(warehouse["hourly_demand"], hourly_totals),
            demand.HOUR_KEY,
        ),
        Append("counted_requests", new_requests),
    ]


def credit_staff(warehouse: Warehouse, batch: DataFrame) -> list[Write]:
    """Update ``staff_bonuses`` from new order headers and lines, which may arrive separately."""
    credit_result = staff.credit_sales(
        warehouse["staff_bonuses"],
        warehouse["order_sellers"],
        warehouse["early_amounts"],
        batch,
    )
    return [
        Upsert("staff_bonuses", credit_result.bonuses, staff.QUARTER_KEY),
        Append("order_sellers", credit_result.sellers),
        Append("early_amounts", credit_result.early),
    ]
