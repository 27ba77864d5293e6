"""Order jobs: validate order requests and create orders from them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import InvalidOrderBatch
from tallyhouse.operators import inventory, placement
from tallyhouse.sources.scratch import pin
from tallyhouse.steps import procedures
from tallyhouse.steps.intake import open_synced_warehouse

log = logging.getLogger(__name__)


def place_orders_lenient(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    check_keys: bool = True,
    audit: bool = False,
) -> DataFrame:
    """Place all valid order requests, and report invalid ones with a rejection reason.

    Atomically writes ``sales_orders``, ``order_items``, ``stocks``, ``order_results``,
    ``order_rejects`` and, if ``audit`` is set, ``order_audit``. Returns the result of each request.
    """
    warehouse = open_synced_warehouse(spark, data_dir, out_dir)
    validated = procedures.validate_new_orders(
        warehouse, warehouse["order_requests"], check_keys
    )
    warehouse.publish(procedures.place_orders(warehouse, validated, audit))
    return warehouse["order_results"].drop("store_id")


def place_orders_strict(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    resubmit: bool = True,
    audit: bool = False,
) -> DataFrame:
    """Place the order requests atomically: any invalid request fails the whole batch.

    A failed batch leaves all tables unchanged. If ``resubmit`` is set, its valid requests are then
    retried as a separate batch; otherwise ``InvalidOrderBatch`` is raised. If ``audit`` is set, the
    new orders are logged. Returns the updated stocks with the number of orders placed per row.
    """
    warehouse = open_synced_warehouse(spark, data_dir, out_dir)
    validated = pin(
        procedures.validate_new_orders(warehouse, warehouse["order_requests"])
    )
    try:
        writes = procedures.place_orders_atomically(warehouse, validated, audit)
    except InvalidOrderBatch as error:
        if not resubmit:
            raise
        log.warning("%s Submitting the valid requests alone.", error)
        writes = procedures.place_orders_atomically(
            warehouse, placement.filter_valid_requests(validated), audit
        )
    warehouse.publish(writes)
    placed_orders = placement.filter_valid_requests(warehouse["order_results"])
    return inventory.with_request_counts(
        warehouse["stocks"], placed_orders, "orders_placed"
    )
