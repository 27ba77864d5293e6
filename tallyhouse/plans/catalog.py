"""Catalog jobs: prices, searches, product updates and categories."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.errors import CategoryInUse
from tallyhouse.functions import rules
from tallyhouse.operators import catalog, keys, pricing, search
from tallyhouse.plans import defaults
from tallyhouse.sources.scratch import new_scratch_path, pin
from tallyhouse.sources.warehouse import Replace, Tables, Warehouse, open_tables
from tallyhouse.steps import procedures
from tallyhouse.steps.intake import open_synced_warehouse

log = logging.getLogger(__name__)


def products_above_price(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: Decimal = rules.HIGH_PRICE_THRESHOLD,
) -> DataFrame:
    """Count the products that cost more than the threshold."""
    return catalog.count_above_price(
        open_tables(spark, data_dir)["products"], threshold
    )


def product_price_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product as Budget, Mid-Range, Premium or Luxury."""
    return catalog.with_price_band(open_tables(spark, data_dir)["products"])


def products_in_price_range(
    spark: SparkSession,
    data_dir: str,
    *,
    min_price: Decimal = Decimal(300),
    max_price: Decimal = Decimal(800),
) -> DataFrame:
    """List the products priced from ``min_price`` to ``max_price``, inclusive."""
    return catalog.filter_by_price_range(
        open_tables(spark, data_dir)["products"], min_price, max_price
    )


def search_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str | None = None,
    category_id: int | None = None,
    min_price: Decimal | None = None,
    max_price: Decimal | None = None,
    sort: str = search.DEFAULT_SORT,
) -> DataFrame:
    """Search the catalog and return sorted results, or all products if no filter is given."""
    products = open_tables(spark, data_dir)["products"]
    return search.find(products, name, category_id, min_price, max_price, sort)


def find_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preset storefront search: tents priced from 50 to 800, by descending price."""
    price_bounds = {"min_price": Decimal(50), "max_price": Decimal(800)}
    return search_catalog(
        spark, data_dir, name="tent", sort="list_price desc", **price_bounds
    )


def search_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all saved catalog searches, numbering the results of each in its own sort order.

    A search with an invalid sort returns no results and is written to ``rejected_searches``.
    """
    warehouse = open_synced_warehouse(spark, data_dir, out_dir)
    searches = warehouse["product_searches"]
    warehouse.publish(
        [Replace("rejected_searches", search.filter_rejected_searches(searches))]
    )
    return search.run_saved_searches(warehouse["products"], searches)


def apply_product_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the catalog, keeping the latest value assigned to each column.

    Writes ``products`` and ``price_history`` atomically, and returns the products with their count
    of logged price assignments. A late update never overwrites a newer one from an earlier feed.
    """
    warehouse = open_synced_warehouse(spark, data_dir, out_dir)
    warehouse.publish(
        procedures.update_products(warehouse, warehouse["product_updates"])
    )
    assignment_counts = keys.count_rows_by_key(
        "product_id", price_assignments=warehouse["price_history"]
    )
    return (
        warehouse["products"]
        .join(assignment_counts, "product_id", "left")
        .fillna(0, ["price_assignments"])
    )


def reprice_products(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    percent: Decimal = defaults.SALE_PERCENT,
    category_id: int | None = defaults.SALE_CATEGORY,
    now: datetime | None = defaults.SALE_START_TIME,
    user: str | None = defaults.SALE_USER,
) -> DataFrame:
    """Adjust list prices by a percentage for one or all categories, and log each change.

    The defaults apply the New Year sale. If ``now`` or ``user`` is ``None``, the session's current
    time or user is used. Each call applies to the current prices. Writes ``products`` and
    ``price_history`` atomically, and returns the catalog with the history entries from this call.
    """
    warehouse = open_synced_warehouse(spark, data_dir, out_dir)
    target_products = keys.only(warehouse["products"], category_id=category_id)
    assignments = {"list_price": col("list_price") * (1 + Decimal(percent) / 100)}
    is_new = col("history_id") > warehouse.last_id("price_history", "history_id")
    warehouse.publish(
        procedures.edit_products(warehouse, target_products, assignments, now, user)
    )
    new_entries = warehouse["price_history"].filter(is_new).drop("update_id")
    prices = warehouse["products"].select("product_id", "category_id", "list_price")
    return prices.join(new_entries, "product_id", "left")


def price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each product's price history into periods with a constant list price."""
    return pricing.build_price_periods(open_tables(spark, data_dir)["product_updates"])


def price_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices paid with the list price as of the order date, per product and year."""
    tables = open_tables(spark, data_dir)
    return pricing.compare_paid_to_list_price(
        tables["sales_orders"],
        tables["order_items"],
        tables["products"],
        tables["product_updates"],
    )


def delete_categories(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    category_ids: Sequence[int],
) -> DataFrame:
    """Delete the given categories, or none of them if any is still referenced by a product.

    Writes ``categories`` and returns it, or raises ``CategoryInUse``.
    """
    warehouse = open_synced_warehouse(spark, data_dir, out_dir)
    targets = warehouse["categories"].filter(
        col("category_id").isin(list(category_ids))
    )
    warehouse.publish(procedures.delete_categories(warehouse, targets))
    return warehouse["categories"]


def guarded_category_delete(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Try deleting all categories, and separately the unused ones, and report both outcomes.

    A delete is rejected entirely if any of its categories has a product. Both start from the input
    tables, and a successful delete writes ``categories`` to the ``all`` or ``unused`` directory.
    """
    tables = open_tables(spark, data_dir)
    output_root = out_dir or new_scratch_path(spark, "deletes")
    category_counts = pin(
        catalog.with_product_counts(tables["categories"], tables["products"])
    )
    delete_sets = {
        "all": category_counts,
        "unused": category_counts.filter(col("product_count") == 0),
    }
    outcomes = []
    for name, targets in delete_sets.items():
        error_message = _try_delete_categories(
            tables, Warehouse(spark, f"{output_root}/{name}", data_dir), targets
        )
        outcome = targets.select(
            lit(name).alias("delete_set"),
            "category_id",
            "product_count",
            lit(error_message is None).alias("deleted"),
            lit(error_message).cast("string").alias("message"),
        )
        outcomes.append(outcome)
    return keys.union_by_name(*outcomes)


def _try_delete_categories(
    tables: Tables, warehouse: Warehouse, targets: DataFrame
) -> str | None:
    """Delete the categories; return the error message if any is in use, otherwise ``None``."""
    try:
        remaining = catalog.delete_categories(
            tables["categories"], tables["products"], targets
        )
    except CategoryInUse as error:
        log.warning("Delete in %s refused: %s", warehouse.root, error)
        return str(error)
    warehouse.publish([Replace("categories", remaining)])
    return None
