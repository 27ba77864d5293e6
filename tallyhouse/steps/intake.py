"""Incremental ingestion of new records from an input directory into a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, unix_millis

from tallyhouse.operators import feeds
from tallyhouse.sources import files
from tallyhouse.sources.warehouse import Append, Warehouse, Write, open_warehouse
from tallyhouse.steps import triggers


def open_synced_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> Warehouse:
    """Open a warehouse for writing and append any new customers and products from the inputs.

    Once a warehouse has modified one of these tables it reads its own version, so new input
    records would otherwise not be visible.
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)
    appends = [
        Append(table, filter_new(warehouse, warehouse.inputs[table]))
        for table, filter_new in {
            "customers": new_customers,
            "products": new_products,
        }.items()
        if table in warehouse and files.exists(spark, warehouse.inputs.path(table))
    ]
    if appends := [write for write in appends if not write.rows.isEmpty()]:
        warehouse.publish(appends)
    return warehouse


def load_customers(warehouse: Warehouse, delivered: DataFrame) -> list[Write]:
    """Build writes that append new customers to ``customers`` and log their welcome entries."""
    welcome_writes = triggers.welcome_customers(
        warehouse, triggers.filter_unlogged_customers(warehouse, delivered)
    )
    return [Append("customers", new_customers(warehouse, delivered)), *welcome_writes]


def load_orders(warehouse: Warehouse, delivered: DataFrame) -> list[Write]:
    """Build writes that append new orders to ``sales_orders`` and log their audit entries."""
    new_orders_df = feeds.filter_new_events(
        delivered, warehouse["sales_orders"], "order_id"
    )
    audit_writes = triggers.audit_orders(
        warehouse, triggers.filter_unaudited_orders(warehouse, delivered)
    )
    return [Append("sales_orders", new_orders_df), *audit_writes]


def load_lines(warehouse: Warehouse) -> list[Write]:
    """Build writes that append lines from new files to ``order_items`` and reduce ``stocks``."""
    sold_lines_df, sold_files_write = read_new_lines(warehouse, "files_sold")
    writes = [*triggers.reduce_stock(warehouse, sold_lines_df), sold_files_write]
    # If placed orders were appended on top of the input path, the table already reads these lines.
    if warehouse.inputs.path("order_items") not in warehouse.folders("order_items"):
        new_lines_df, loaded_files_write = read_new_lines(warehouse, "files_loaded")
        writes += [Append("order_items", new_lines_df), loaded_files_write]
    return writes


def new_customers(warehouse: Warehouse, delivered: DataFrame) -> DataFrame:
    """Return the customers in ``delivered`` that are not yet in the warehouse."""
    return feeds.filter_new_events(delivered, warehouse["customers"], "customer_id")


def new_products(warehouse: Warehouse, delivered: DataFrame) -> DataFrame:
    """Return the products in ``delivered`` that are neither in the warehouse nor retired."""
    known_ids_df = (
        warehouse["products"].select("product_id").union(warehouse["retired_products"])
    )
    return feeds.filter_new_events(delivered, known_ids_df, "product_id")


def read_new_lines(
    warehouse: Warehouse, tracking_table: str
) -> tuple[DataFrame, Append]:
    """Return order lines from files not in ``tracking_table``, and a write recording those files.

    Identical lines all count, so only the source file determines whether a line is new. A
    rewritten file is treated as a new file.
    """
    metadata = col("_metadata")
    modified_at = unix_millis(metadata["file_modification_time"])
    file_id = concat_ws(
        " ", metadata["file_path"], metadata["file_size"], modified_at
    ).alias("file")
    lines_df = warehouse.inputs["order_items"].select(
        "*", file_id, metadata["row_index"].alias("place")
    )
    lines_df = lines_df.join(warehouse[tracking_table], "file", "left_anti")
    return lines_df.drop("file", "place"), Append(
        tracking_table, lines_df.filter(col("place") == 0)
    )
