"""Build records for the customer log, order audit and price history tables.

Each builder takes a batch of changed rows and the log's last id. New ids continue from there
without gaps, in chronological order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.operators import catalog, feeds, ordering

# The action recorded for a new customer.
WELCOME_MESSAGE = "Welcome record added"


def build_welcome_records(new_customers_df: DataFrame, last_id: int = 0) -> DataFrame:
    """Build one ``customer_log`` row for each inserted customer."""
    records_df = new_customers_df.select(
        "customer_id", col("created_at").alias("log_date")
    )
    numbered_df = ordering.assign_sequential_ids(
        records_df, ["log_date", "customer_id"], "log_id", last_id
    )
    return numbered_df.select(
        "log_id", "customer_id", lit(WELCOME_MESSAGE).alias("action"), "log_date"
    )


def build_audit_records(new_orders_df: DataFrame, last_id: int = 0) -> DataFrame:
    """Build one ``order_audit`` row for each inserted order."""
    records_df = new_orders_df.select(
        "order_id",
        "customer_id",
        "store_id",
        "staff_id",
        "order_date",
        col("created_at").alias("audit_timestamp"),
    )
    return ordering.assign_sequential_ids(
        records_df, ["audit_timestamp", "order_id"], "audit_id", last_id
    )


def extract_price_assignments(updates_df: DataFrame) -> DataFrame:
    """Return deduplicated history entries for updates that set a list price, even if unchanged."""
    assignments_df = updates_df.filter(catalog.is_column_assigned("list_price")).select(
        "update_id",
        "product_id",
        "old_price",
        "new_price",
        col("changed_at").alias("change_date"),
        "changed_by",
    )
    return feeds.deduplicate_events(assignments_df)


def build_price_history_records(
    assignments_df: DataFrame, last_id: int = 0
) -> DataFrame:
    """Build one ``price_history`` row for each row from :func:`extract_price_assignments`."""
    order_by = ["change_date", "update_id", "product_id"]
    return ordering.assign_sequential_ids(
        assignments_df, order_by, "history_id", last_id
    )
