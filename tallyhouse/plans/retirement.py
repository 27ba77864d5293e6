"""Product retirement jobs: discontinue products and resolve their replacements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators import catalog, retirement
from tallyhouse.sources.scratch import pin
from tallyhouse.sources.warehouse import Replace, open_tables
from tallyhouse.steps import procedures
from tallyhouse.steps.intake import open_synced_warehouse


def discontinue_unreferenced(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retire the requested products that no order line references, and reject other requests.

    Atomically writes ``products`` and ``stocks``. Returns the result of each request.
    """
    warehouse = open_synced_warehouse(spark, data_dir, out_dir)
    warehouse.publish(procedures.retire_unsold(warehouse))
    return warehouse["discontinue_results"]


def discontinue_with_replacement(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retire products as one batch, reassigning their order lines to their replacements.

    Requests that conflict with each other or with the catalog are rejected. Atomically writes
    ``order_items``, ``products`` and ``stocks``. Returns the result of each request.
    """
    warehouse = open_synced_warehouse(spark, data_dir, out_dir)
    decision = retirement.retire_with_replacement(
        procedures.get_pending_retirements(warehouse, "replacement_results"),
        warehouse["products"],
        warehouse["stocks"],
        warehouse["order_items"],
    )
    warehouse.publish(
        procedures.apply_retirement(warehouse, decision, "replacement_results")
    )
    return warehouse["replacement_results"]


def discontinue_in_sequence(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retire products as if the requests ran sequentially, without validation.

    An order line may be reassigned multiple times. Atomically writes ``order_items``, ``products``
    and ``stocks``. Returns the result of each request with the number of lines it matched.
    """
    warehouse = open_synced_warehouse(spark, data_dir, out_dir)
    requests = procedures.get_pending_retirements(warehouse, "sequence_results")
    decision = retirement.retire_sequentially(requests, warehouse["order_items"])
    warehouse.publish(
        procedures.apply_retirement(warehouse, decision, "sequence_results")
    )
    return warehouse["sequence_results"]


def catalog_cleanup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retire the requested products that have no sales, then delete empty categories.

    Atomically writes ``products``, ``stocks`` and ``categories``. Returns each category with its
    product count before and after the cleanup.
    """
    warehouse = open_synced_warehouse(spark, data_dir, out_dir)
    requests = procedures.get_pending_retirements(warehouse, "discontinue_results")
    decision = retirement.retire_if_unsold(requests, warehouse["order_items"])
    products = warehouse["products"]
    remaining_products = retirement.exclude_retired(products, decision.retired)
    counts = catalog.with_product_counts(
        warehouse["categories"], products, "products_before"
    )
    counts = catalog.with_product_counts(counts, remaining_products, "products_after")
    report = pin(counts.withColumn("deleted", col("products_after") == 0))
    warehouse.publish(
        [
            *procedures.apply_retirement(warehouse, decision, "discontinue_results"),
            Replace("categories", report.filter(~col("deleted"))),
            Replace("category_cleanup", report),
        ]
    )
    return warehouse["category_cleanup"]


def replacement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each replaced product to its final replacement, and detect cycles."""
    return retirement.resolve_final_replacements(
        open_tables(spark, data_dir)["discontinue_requests"]
    )


def replacement_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product to retire, suggest the closest-priced remaining product in its category."""
    tables = open_tables(spark, data_dir)
    return retirement.suggest_replacements(
        tables["discontinue_requests"], tables["products"]
    )
