"""Inventory jobs: stock levels, reorder quantities, deliveries, top-ups and replenishment."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions import rules
from tallyhouse.operators import (
    feeds,
    fulfilment,
    inventory,
    placement,
    replenishment,
    restocking,
    transfers,
)
from tallyhouse.operators.keys import resolve_report_keys, only
from tallyhouse.plans import defaults
from tallyhouse.sources.warehouse import Replace, Warehouse, open_tables, open_warehouse
from tallyhouse.steps import intake, procedures


def stock_level_status(
    spark: SparkSession,
    data_dir: str,
    *,
    store_id: int | None = None,
    product_id: int | None = None,
) -> DataFrame:
    """Classify the stock level of one store and product, or of all stocked or requested pairs."""
    tables = open_tables(spark, data_dir)
    key_filters = {"store_id": store_id, "product_id": product_id}
    return inventory.rate_stock_levels(
        only(tables["stocks"], **key_filters),
        resolve_report_keys(tables["order_requests"], **key_filters),
    )


def reorder_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reorder quantity for each stock row from its quantity and category."""
    tables = open_tables(spark, data_dir)
    return inventory.reorder_advice(tables["stocks"], tables["products"])


def stock_days_of_cover(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = defaults.PERIOD_START,
    end: date = defaults.PERIOD_END,
) -> DataFrame:
    """Compute each stock row's days of cover at the period's sales rate, and its last sale date."""
    tables = open_tables(spark, data_dir)
    return inventory.compute_days_of_cover(
        tables["stocks"], tables["sales_orders"], tables["order_items"], start, end
    )


def stock_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare order quantities per store under the top-up, reorder and replenishment policies."""
    tables = open_tables(spark, data_dir)
    return inventory.compare_restock_policies(tables["stocks"], tables["products"])


def stock_transfer_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    fill_to: int = rules.SCARCE,
    keep: int = rules.AMPLE,
) -> DataFrame:
    """Plan transfers from stores with surplus stock to stores with low stock, before reordering."""
    return transfers.plan(open_tables(spark, data_dir)["stocks"], fill_to, keep)


def stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock row's running balance over deliveries and orders, and flag overselling."""
    tables = open_tables(spark, data_dir)
    return restocking.build_stock_ledger(
        tables["stocks"],
        feeds.deduplicate_events(tables["restock_requests"]),
        feeds.deduplicate_events(tables["order_requests"]),
        tables["customers"],
        tables["products"],
    )


def backorder_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate stock and deliveries to orders in FIFO order, and report when each can be filled.

    Order placement never checks stock, so this shows which orders are backordered or left unfilled.
    """
    tables = open_tables(spark, data_dir)
    requests, deliveries = (
        feeds.deduplicate_events(tables[t])
        for t in ("order_requests", "restock_requests")
    )
    checked_requests = placement.check(
        requests, tables["customers"], tables["products"]
    )
    return fulfilment.compute_backorders(
        tables["stocks"], deliveries, placement.filter_valid_requests(checked_requests)
    )


def restock_existing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add deliveries to existing stock rows, and report the old and new quantity per request.

    Writes ``stocks``, ``restock_results`` and ``restock_log`` atomically.
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)
    warehouse.publish(
        procedures.restock_existing(warehouse, warehouse["restock_requests"])
    )
    return warehouse["restock_results"]


def restock_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert deliveries into the stock table, and report the outcome for each row.

    Writes ``stocks``, ``restock_rejects`` and ``restock_log`` atomically.
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)
    requests = warehouse["restock_requests"]
    warehouse.publish(
        procedures.restock(warehouse, requests, report="restock_outcomes")
    )
    return warehouse["restock_outcomes"]


def restock_upsert_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the old and new quantity for each ``restock_upsert`` request, without writing."""
    tables = open_tables(spark, data_dir)
    return restocking.build_upsert_results(
        tables["stocks"], feeds.deduplicate_events(tables["restock_requests"])
    )


def reduce_stock_on_sale(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduct the order lines in new input files from their stores' stock. Writes ``stocks``."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    lines, checkpoint_update = intake.read_new_lines(warehouse, "files_sold")
    updated_stocks = inventory.deduct_sales(warehouse["stocks"], lines)
    warehouse.publish(
        [Replace("stocks", updated_stocks, report="stock_sales"), checkpoint_update]
    )
    return warehouse["stock_sales"]


def top_up_low_stock(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    floor: int = rules.TOP_UP_FLOOR,
    step: int = rules.TOP_UP_STEP,
) -> DataFrame:
    """Raise low stock to at least ``floor`` in multiples of ``step``. Writes ``stocks``."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    return _rewrite_stocks(
        warehouse, "top_ups", partial(inventory.top_up, floor=floor, step=step)
    )


def replenish_stock(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """For each low-stock row, replenish all stores that carry its product. Writes ``stocks``."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    return _rewrite_stocks(warehouse, "replenishment", replenishment.by_product)


def replenish_stock_by_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """For each low-stock row, replenish only its own store. Writes ``stocks``."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    return _rewrite_stocks(warehouse, "store_replenishment", replenishment.by_store)


def replenish_until_stable(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repeat ``replenish_stock`` until no row is low, and count the passes. Writes ``stocks``."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    return _rewrite_stocks(warehouse, "full_replenishment", replenishment.until_stable)


def _rewrite_stocks(
    warehouse: Warehouse, report: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Overwrite ``stocks`` with the output of ``transform``; return it with its report columns."""
    warehouse.publish(procedures.rewrite_stocks(warehouse, transform, report))
    return warehouse[report]
