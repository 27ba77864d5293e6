"""Base table writes: restocking, order placement, tiers, catalog edits and product retirement."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tallyhouse.operators import (
    catalog,
    customers,
    feeds,
    fulfilment,
    logs,
    placement,
    restocking,
    retirement,
)
from tallyhouse.operators.inventory import STOCK_KEY
from tallyhouse.sources import schemas
from tallyhouse.sources.scratch import pin
from tallyhouse.sources.warehouse import Append, Replace, Upsert, Warehouse, Write
from tallyhouse.steps import triggers

PRODUCT_KEY = ["product_id"]


def restock(
    warehouse: Warehouse, requests: DataFrame, report: str | None = None
) -> list[Write]:
    """Upsert deliveries into ``stocks``.

    Requests are recorded in ``restock_log``, and those already logged are skipped. Incomplete
    requests are also appended to ``restock_rejects``. Only the affected stock rows are written,
    unless a ``report`` of every row's outcome is requested.
    """
    new_requests = _deduplicate_restock_requests(warehouse, requests)
    stocks = warehouse["stocks"]
    if report is None:
        stock_write = Upsert(
            "stocks",
            restocking.upsert_stocks(
                _filter_restocked_rows(stocks, new_requests), new_requests
            ),
            STOCK_KEY,
        )
    else:
        stock_write = Replace(
            "stocks", restocking.upsert_stocks(stocks, new_requests), report
        )
    return [
        stock_write,
        Append("restock_log", new_requests),
        Append("restock_rejects", restocking.rejected(new_requests)),
    ]


def restock_existing(warehouse: Warehouse, requests: DataFrame) -> list[Write]:
    """Add deliveries to existing rows of ``stocks`` and record outcomes in ``restock_results``.

    Requests are recorded in ``restock_log``, and those already logged are skipped. When a request
    arrives late, the results of the requests that follow it are recomputed.
    """
    new_requests = _deduplicate_restock_requests(warehouse, requests)
    affected_stocks = _filter_restocked_rows(warehouse["stocks"], new_requests)
    results = restocking.recompute_existing_results(
        affected_stocks, warehouse["restock_results"], new_requests
    )
    return [
        Upsert(
            "stocks",
            restocking.add_to_existing(affected_stocks, new_requests),
            STOCK_KEY,
        ),
        Upsert("restock_results", results, ["request_id"]),
        Append("restock_log", new_requests),
    ]


def close_stock_books(
    warehouse: Warehouse,
    run: int,
    restock_requests: DataFrame,
    order_requests: DataFrame,
) -> list[Write]:
    """Apply unprocessed requests to ``stocks``, replenish, and append to ``stock_history``."""
    deliveries = _deduplicate_restock_requests(warehouse, restock_requests)
    unbooked_requests = feeds.filter_new_events(
        order_requests, warehouse["booked_sales"], "request_id"
    )
    sales = pin(
        placement.filter_valid_requests(
            validate_new_orders(warehouse, unbooked_requests)
        )
    )
    closing_stock = pin(
        fulfilment.compute_closing_stock(warehouse["stocks"], deliveries, sales)
    )
    return [
        Replace("stocks", closing_stock.withColumnRenamed("closing", "quantity")),
        Append("stock_history", closing_stock.withColumn("run", lit(run))),
        Append("restock_log", deliveries),
        Append("booked_sales", sales),
    ]


def rewrite_stocks(
    warehouse: Warehouse, transform: Callable[[DataFrame], DataFrame], report: str
) -> list[Write]:
    """Overwrite ``stocks`` with the output of ``transform``, saving its details as ``report``."""
    return [Replace("stocks", transform(warehouse["stocks"]), report)]


def validate_new_orders(
    warehouse: Warehouse, requests: DataFrame, check_keys: bool = True
) -> DataFrame:
    """Deduplicate and validate the requests that are not yet in ``order_results``."""
    new_requests = feeds.deduplicate_events(
        feeds.filter_new_events(requests, warehouse["order_results"], "request_id")
    )
    return placement.check(
        new_requests, warehouse["customers"], warehouse["products"], check_keys
    )


def place_orders(
    warehouse: Warehouse, validated_requests: DataFrame, audit: bool = False
) -> list[Write]:
    """Insert an order and an order line for each valid request, and deduct the stock.

    Expects the output of :func:`validate_new_orders`. Every outcome is recorded in
    ``order_results``, and failures also in ``order_rejects``. With ``audit``, the new orders are
    logged in ``order_audit``. Sales already deducted by :func:`close_stock_books` are not deducted
    again.
    """
    requests_with_ids = placement.assign_order_ids(
        validated_requests, warehouse.last_id("sales_orders", "order_id")
    )
    orders = placement.build_order_headers(requests_with_ids)
    unbooked_sales = feeds.filter_new_events(
        placement.filter_valid_requests(requests_with_ids),
        warehouse["booked_sales"],
        "request_id",
    )
    return [
        Append("sales_orders", orders),
        Append("order_items", placement.build_order_lines(requests_with_ids)),
        Append("order_results", requests_with_ids),
        Append("order_rejects", placement.filter_rejected_requests(requests_with_ids)),
        *triggers.reduce_stock(warehouse, unbooked_sales),
        *(triggers.audit_orders(warehouse, orders) if audit else []),
    ]


def place_orders_atomically(
    warehouse: Warehouse, validated_requests: DataFrame, audit: bool = False
) -> list[Write]:
    """Like :func:`place_orders`, but raise ``InvalidOrderBatch`` if any request is invalid."""
    placement.require_all_valid(validated_requests)
    return place_orders(warehouse, validated_requests, audit)


def assign_tiers(warehouse: Warehouse) -> list[Write]:
    """Recompute the tiers in ``customers`` from each customer's stored spend."""
    return [Replace("customers", customers.assign_tiers(warehouse["customers"]))]


def update_products(
    warehouse: Warehouse, updates: DataFrame, named: DataFrame | None = None
) -> list[Write]:
    """Merge a change feed into ``products`` and log price assignments for existing products.

    Pass the ``products`` rows referenced by the feed as ``named`` to avoid reading the catalog.
    """
    products = warehouse["products"] if named is None else named
    price_assignments = pin(
        logs.extract_price_assignments(updates).join(
            products, "product_id", "left_semi"
        )
    )
    return [
        *merge_latest_values(warehouse, catalog.get_latest_values(updates), products),
        *triggers.log_price_assignments(warehouse, price_assignments),
    ]


def merge_latest_values(
    warehouse: Warehouse, latest: DataFrame, named: DataFrame | None = None
) -> list[Write]:
    """Merge the ``latest`` values into ``products`` where they are newer than the stored ones.

    ``product_versions`` records when each column was assigned, so a late or redelivered update
    never overwrites a newer value. See :func:`update_products` for ``named``.
    """
    products = warehouse["products"] if named is None else named
    matched_values = latest.join(products, "product_id", "left_semi")
    newer_values = pin(
        catalog.mask_stale_values(matched_values, warehouse["product_versions"])
    )
    updated_products = catalog.apply_product_updates(products, newer_values)
    return [
        Upsert("products", updated_products, PRODUCT_KEY),
        _build_version_upsert(newer_values),
    ]


def edit_products(
    warehouse: Warehouse,
    target_products: DataFrame,
    assignments: Mapping[str, Column],
    now: datetime | None = None,
    user: str | None = None,
) -> list[Write]:
    """Apply column assignments to the target rows of ``products`` and log any price assignment."""
    edited_products = schemas.conform_to_schema(
        target_products.withColumns(dict(assignments)),
        schemas.WAREHOUSE_SCHEMAS["products"],
    )
    updates = catalog.to_change_feed(
        target_products, edited_products, list(assignments), now, user
    )
    newer_values = catalog.mask_stale_values(
        catalog.get_latest_values(updates), warehouse["product_versions"]
    )
    price_log_writes = triggers.log_prices(warehouse, updates)
    return [
        Upsert("products", edited_products, PRODUCT_KEY),
        _build_version_upsert(newer_values),
        *price_log_writes,
    ]


def get_pending_retirements(warehouse: Warehouse, report: str) -> DataFrame:
    """Return the product retirement requests that have no result in ``report`` yet."""
    return feeds.filter_new_events(
        warehouse["discontinue_requests"], warehouse[report], "request_id"
    )


def apply_retirement(
    warehouse: Warehouse, decision: retirement.RetirementResult, report: str
) -> list[Write]:
    """Apply a product retirement decision and append its results to ``report``.

    The products are recorded in ``retired_products`` so that a later delivery cannot restore them.
    """
    products = warehouse["products"]
    writes = [
        Append(report, decision.results),
        Append(
            "retired_products",
            products.join(decision.retired, PRODUCT_KEY, "left_semi"),
        ),
        Replace("products", retirement.exclude_retired(products, decision.retired)),
        Replace(
            "stocks", retirement.exclude_retired(warehouse["stocks"], decision.retired)
        ),
    ]
    if decision.moves is not None:
        reassigned_lines = retirement.reassign_lines(
            warehouse["order_items"], decision.moves
        )
        writes.append(Replace("order_items", reassigned_lines))
    return writes


def retire_unsold(warehouse: Warehouse) -> list[Write]:
    """Retire requested products with no sales and record outcomes in ``discontinue_results``."""
    requests = get_pending_retirements(warehouse, "discontinue_results")
    decision = retirement.retire_if_unsold(requests, warehouse["order_items"])
    return apply_retirement(warehouse, decision, "discontinue_results")


def delete_categories(warehouse: Warehouse, targets: DataFrame) -> list[Write]:
    """Delete all of the target categories, or raise ``CategoryInUse`` and delete none."""
    remaining_categories = catalog.delete_categories(
        warehouse["categories"], warehouse["products"], targets
    )
    return [Replace("categories", remaining_categories)]


def _deduplicate_restock_requests(
    warehouse: Warehouse, requests: DataFrame
) -> DataFrame:
    return pin(
        feeds.deduplicate_events(
            feeds.filter_new_events(requests, warehouse["restock_log"], "request_id")
        )
    )


def _filter_restocked_rows(stocks: DataFrame, deliveries: DataFrame) -> DataFrame:
    restocked_keys = restocking.accepted(deliveries).select(STOCK_KEY).distinct()
    return stocks.join(restocked_keys, STOCK_KEY, "left_semi")


def _build_version_upsert(newer_values: DataFrame) -> Upsert:
    return Upsert(
        "product_versions", newer_values.select("product_id", "version.*"), PRODUCT_KEY
    )
