"""Scheduled jobs: loads, data quality checks and multi-stage batch pipelines."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, isnull, lit

from tallyhouse.errors import NotAWarehouse
from tallyhouse.functions import dates
from tallyhouse.operators import (
    catalog,
    customers,
    inventory,
    keys,
    quality,
    replenishment,
    staff,
)
from tallyhouse.operators.inventory import STOCK_KEY
from tallyhouse.plans import defaults
from tallyhouse.sources import layouts
from tallyhouse.sources.scratch import stage_as_parquet
from tallyhouse.sources.warehouse import (
    Create,
    Replace,
    Warehouse,
    Write,
    open_tables,
    open_warehouse,
)
from tallyhouse.steps import backfill, intake, live, procedures, triggers

LOG_ID_COLUMNS = {
    "customer_log": "log_id",
    "order_audit": "audit_id",
    "price_history": "history_id",
}


def report_script_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: int = defaults.SALES_YEAR,
    start: date = defaults.PERIOD_START,
    end: date = defaults.PERIOD_END,
) -> DataFrame:
    """Publish the standard reports, topping up low stock between the stock and reorder reports.

    Each report is written to a table named after its job. The top-up is committed atomically with
    the reports that follow it. Returns every stock row with its stock level status before the
    top-up and its reorder recommendation after it.
    """
    warehouse = intake.open_synced_warehouse(spark, data_dir, out_dir)
    source_tables = [
        "customers",
        "staff",
        "products",
        "stocks",
        "sales_orders",
        "order_items",
    ]
    customers_df, staff_df, products, stocks, orders, lines = (
        warehouse[table] for table in source_tables
    )

    def build_initial_reports() -> list[Write]:
        customer_spend = customers.spend(orders, lines)
        return [
            Replace(
                "customer_spend_status",
                customers.get_vip_status(customers_df, customer_spend),
            ),
            Replace("products_above_price", catalog.count_above_price(products)),
            Replace(
                "staff_year_sales",
                staff.compute_year_sales(staff_df, orders, lines, year),
            ),
            Replace(
                "stock_level_status",
                inventory.rate_stock_levels(stocks, warehouse["order_requests"]),
            ),
        ]

    def top_up_and_build_final_reports() -> list[Write]:
        customer_spend = warehouse["customer_spend_status"].withColumnRenamed(
            "total_spent", "spend"
        )
        updated_stocks = inventory.top_up(stocks)
        return [
            Replace("stocks", updated_stocks, report="top_ups"),
            Replace("product_price_category", catalog.with_price_band(products)),
            Replace(
                "customer_order_count", customers.count_orders(customers_df, orders)
            ),
            Replace(
                "staff_bonus_period",
                staff.compute_period_bonuses(orders, lines, start, end),
            ),
            Replace(
                "reorder_advice", inventory.reorder_advice(updated_stocks, products)
            ),
            Replace(
                "loyalty_tier_report",
                customers.build_tier_report(customers_df, customer_spend),
            ),
        ]

    run_key = year, start, end, warehouse.fingerprint(*source_tables, "order_requests")
    warehouse.run(
        "report_script",
        [build_initial_reports, top_up_and_build_final_reports],
        *run_key,
    )
    return (
        warehouse["stock_level_status"]
        .withColumnRenamed("quantity", "old_quantity")
        .join(warehouse["top_ups"].drop("top_ups"), STOCK_KEY)
        .join(warehouse["reorder_advice"].drop("quantity"), STOCK_KEY, "left")
    )


def procedure_batch_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    audit: bool = False,
) -> DataFrame:
    """Run the nightly batch: restock, place orders, replenish, assign tiers, discontinue.

    Each stage is committed atomically. An interrupted run resumes at the stage it had reached; once
    a run completes, the next call starts a new one. Rejected requests are written to
    ``restock_rejects``, ``order_rejects`` and ``discontinue_results``. If ``audit`` is set, the new
    orders are logged. Returns the final stocks.
    """
    warehouse = intake.open_synced_warehouse(spark, data_dir, out_dir)
    stages = [
        lambda: procedures.restock(warehouse, warehouse["restock_requests"]),
        lambda: procedures.place_orders(
            warehouse,
            procedures.validate_new_orders(warehouse, warehouse["order_requests"]),
            audit,
        ),
        lambda: procedures.rewrite_stocks(
            warehouse, replenishment.by_product, "replenishment"
        ),
        lambda: procedures.assign_tiers(warehouse),
        lambda: procedures.retire_unsold(warehouse),
    ]
    warehouse.run("nightly_batch", stages)
    return warehouse["stocks"]


def live_warehouse_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_starts: Sequence[date] = defaults.WEEK_STARTS,
) -> DataFrame:
    """Ingest customers, products and price changes, then place and audit orders, in weekly runs.

    The backlog is split into runs, with a new one starting on each date in ``run_starts``, so every
    order uses the price in effect during its run. After the backfill, each call performs one
    incremental run on new data. Returns the result of every request processed so far.
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)
    if create_ops := [
        Create(table) for table in ("customers", "products") if table not in warehouse
    ]:
        warehouse.publish(create_ops)
    get_inputs_for_runs = live.split_backlog_into_runs(warehouse.inputs, run_starts)
    last_run = 0
    for run_number in backfill.get_pending_runs(
        warehouse.last_id("live_runs", "run"), run_starts
    ):
        live.run(warehouse, run_number, get_inputs_for_runs(last_run + 1, run_number))
        last_run = run_number
    return (
        warehouse["request_runs"]
        .join(warehouse["order_results"], "request_id")
        .join(
            warehouse["order_audit"].select("order_id", "audit_id"), "order_id", "left"
        )
        .select("request_id", "run", "order_id", "audit_id", "unit_price", "message")
    )


def weekly_stock_close(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_starts: Sequence[date] = defaults.WEEK_STARTS,
) -> DataFrame:
    """Apply deliveries and sales, top up low stock and snapshot the balances, in weekly runs.

    A new run starts on each date in ``run_starts``. After the backfill, each call performs one
    incremental close on new data. Atomically writes ``stocks`` and ``stock_history``, and returns
    the history.
    """
    warehouse = intake.open_synced_warehouse(spark, data_dir, out_dir)
    for run_number in backfill.get_pending_runs(
        max(warehouse.last_batch("stock_closes"), 0), run_starts
    ):
        is_due = dates.period_number("requested_at", run_starts) <= run_number
        deliveries = warehouse["restock_requests"].filter(is_due)
        sales = warehouse["order_requests"].filter(is_due)
        close_period = partial(
            procedures.close_stock_books, warehouse, run_number, deliveries, sales
        )
        warehouse.apply("stock_closes", close_period, run_number)
    return warehouse["stock_history"]


def triggered_bulk_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Bulk load customers, orders, order lines and product updates, applying their triggers.

    Input schemas are validated first. The load is incremental: only rows missing from the warehouse
    are loaded, so an interrupted load resumes and a rerun picks up newly added rows. Returns
    control totals for the seven tables, read back from the warehouse.
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)
    base_tables = ["customers", "sales_orders", "order_items"]
    warehouse.inputs.check(*base_tables, "stocks", "product_updates")
    stages = [
        lambda: [Create(table) for table in [*base_tables, *LOG_ID_COLUMNS]],
        lambda: intake.load_customers(warehouse, warehouse.inputs["customers"]),
        lambda: intake.load_orders(warehouse, warehouse.inputs["sales_orders"]),
        lambda: intake.load_lines(warehouse),
        lambda: triggers.log_prices(warehouse, warehouse["product_updates"]),
    ]
    warehouse.run("bulk_load", stages, warehouse.inputs.fingerprint(*base_tables))
    return keys.union_by_name(
        *[
            _compute_control_totals(warehouse, t)
            for t in [*base_tables, "stocks", *LOG_ID_COLUMNS]
        ]
    )


def validated_sales_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate order lines against their headers and the catalog, and quarantine invalid rows.

    Every run atomically overwrites ``sales`` (partitioned by date) and ``sales_quarantine``.
    Returns the union of both tables.
    """
    warehouse = intake.open_synced_warehouse(spark, data_dir, out_dir)
    warehouse.inputs.check("order_items", "sales_orders", "products")
    validated = stage_as_parquet(
        quality.check_lines(
            warehouse["order_items"], warehouse["sales_orders"], warehouse["products"]
        )
    )
    valid_lines = validated.filter(isnull("reject_reason")).drop("reject_reason")
    warehouse.publish(
        [
            layouts.partition_lines_by_date("sales", valid_lines),
            Replace("sales_quarantine", validated.filter(isnotnull("reject_reason"))),
        ]
    )
    all_lines = keys.union_by_name(warehouse["sales"], warehouse["sales_quarantine"])
    return all_lines.drop("store_id", "order_year")


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned foreign keys, empty orders, store mismatches and negative stock."""
    tables = open_tables(spark, data_dir)
    return quality.run_quality_checks(
        customers=tables["customers"],
        staff=tables["staff"],
        categories=tables["categories"],
        products=tables["products"],
        stocks=tables["stocks"],
        orders=tables["sales_orders"],
        lines=tables["order_items"],
    )


def read_table(spark: SparkSession, data_dir: str, *, table: str) -> DataFrame:
    """Return the current contents of a table, for inspection or export from a warehouse."""
    return open_tables(spark, data_dir)[table]


def compact_table(spark: SparkSession, data_dir: str, *, table: str) -> DataFrame:
    """Compact a warehouse table written in many small batches, sorting it by its first column.

    Run this periodically, while no stream is writing, to keep reads fast.
    """
    warehouse = open_tables(spark, data_dir)
    if not isinstance(warehouse, Warehouse):
        raise NotAWarehouse(f"No job has published to {data_dir}.")
    df = warehouse[table]
    sorted_df = df.repartitionByRange(*df.columns).sortWithinPartitions(df.columns[0])
    warehouse.publish([Replace(table, sorted_df)])
    return warehouse[table]


def _compute_control_totals(warehouse: Warehouse, table: str) -> DataFrame:
    df = warehouse[table]
    null_bigint = lit(None).cast("bigint")
    return df.agg(
        lit(table).alias("table_name"),
        count("*").alias("row_count"),
        (
            F.max(LOG_ID_COLUMNS[table]) if table in LOG_ID_COLUMNS else null_bigint
        ).alias("last_id"),
        (F.sum("quantity") if "quantity" in df.columns else null_bigint).alias(
            "total_quantity"
        ),
    )
