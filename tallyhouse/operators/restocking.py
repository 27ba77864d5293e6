"""Apply restock requests and build the stock movement ledger.

Requests must be deduplicated (see ``feeds.deduplicate_events``), and behave as if applied
sequentially in ``request_id`` order. There are two variants: update-only, which adds to existing
rows, and upsert, which also inserts missing ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when, zeroifnull

from tallyhouse.operators import keys, ordering, placement
from tallyhouse.operators.inventory import STOCK_KEY

# Result statuses for the update-only variant.
STATUS_SUCCESS = "Success"
STATUS_NOT_FOUND = "Product not found"
STATUS_INVALID = "Invalid request"


def _reject_reason() -> Column:
    return (
        when(isnull("store_id"), "missing store")
        .when(isnull("product_id"), "missing product")
        .when(isnull("restock_qty"), "missing quantity")
    )


def rejected(requests_df: DataFrame) -> DataFrame:
    """Return the requests missing a store, product or quantity, with the rejection ``reason``."""
    return requests_df.withColumn("reason", _reject_reason()).filter(
        isnotnull("reason")
    )


def accepted(requests_df: DataFrame) -> DataFrame:
    """Return the requests with a non-null store, product and quantity."""
    return requests_df.dropna(subset=[*STOCK_KEY, "restock_qty"])


def add_to_existing(stocks_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Add deliveries to existing stock rows. No rows are inserted, and null quantities stay null."""
    deliveries_df = (
        accepted(requests_df)
        .groupBy(STOCK_KEY)
        .agg(F.sum("restock_qty").alias("delivered"))
    )
    return stocks_df.join(deliveries_df, STOCK_KEY, "left").select(
        *STOCK_KEY, (col("quantity") + zeroifnull("delivered")).alias("quantity")
    )


def build_existing_results(stocks_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return the old quantity, new quantity and ``status`` of each :func:`add_to_existing` request."""
    new_qty = when(isnotnull("restock_qty"), col("quantity") + col("delivered"))
    status = when(isnull("restock_qty"), STATUS_INVALID).when(
        isnull("quantity"), STATUS_NOT_FOUND
    )
    return (
        _with_cumulative_deliveries(requests_df)
        .join(stocks_df, STOCK_KEY, "left")
        .select(
            "request_id",
            *STOCK_KEY,
            (new_qty - col("restock_qty")).alias("old_qty"),
            new_qty.alias("new_qty"),
            status.otherwise(STATUS_SUCCESS).alias("status"),
        )
    )


def recompute_existing_results(
    stocks_df: DataFrame, prior_results_df: DataFrame, requests_df: DataFrame
) -> DataFrame:
    """Run :func:`build_existing_results` for new requests and any processed ones they precede.

    ``stocks_df`` already reflects the requests in ``prior_results_df``. Those that should have
    followed a late-arriving request are rolled back and replayed after it.
    """
    earliest_df = (
        accepted(requests_df)
        .groupBy(STOCK_KEY)
        .agg(F.min("request_id").alias("earliest"))
    )
    is_after_batch_start = (
        col("request_id") > requests_df.agg(F.min("request_id")).scalar()
    )
    replay_df = (
        keys.lookup(
            prior_results_df.filter(
                is_after_batch_start & (col("status") == STATUS_SUCCESS)
            ),
            earliest_df,
            STOCK_KEY,
        )
        .filter(col("request_id") > col("earliest"))
        .withColumn("restock_qty", col("new_qty") - col("old_qty"))
    )
    rolled_back_df = add_to_existing(
        stocks_df, replay_df.withColumn("restock_qty", -col("restock_qty"))
    )
    return build_existing_results(
        rolled_back_df, keys.union_by_name(requests_df, replay_df)
    )


def upsert_stocks(stocks_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Upsert deliveries into the stocks, adding each row's ``outcome``.

    Missing rows are inserted. A delivery to a new row or a null quantity starts from 0.
    """
    deliveries_df = accepted(requests_df).withColumnRenamed("restock_qty", "quantity")
    outcome = (
        when(count("request_id") == 0, "untouched")
        .when(count("request_id") == count("*"), "inserted")
        .otherwise("updated")
    )
    return (
        keys.union_by_name(stocks_df, deliveries_df)
        .groupBy(STOCK_KEY)
        .agg(F.sum("quantity").alias("quantity"), outcome.alias("outcome"))
    )


def build_upsert_results(stocks_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return the old quantity, new quantity and ``success`` of each :func:`upsert_stocks` request."""
    is_success = _reject_reason().isNull()
    running_totals_df = ordering.with_running_total(
        _with_cumulative_deliveries(requests_df),
        STOCK_KEY,
        is_success.cast("int"),
        "successes",
    )
    new_qty = when(is_success, zeroifnull("quantity") + col("delivered"))
    has_old_qty = isnotnull("quantity") | (col("successes") > 1)
    return running_totals_df.join(stocks_df, STOCK_KEY, "left").select(
        "request_id",
        *STOCK_KEY,
        when(has_old_qty, new_qty - col("restock_qty")).alias("old_qty"),
        new_qty.alias("new_qty"),
        is_success.alias("success"),
    )


def build_stock_ledger(
    stocks_df: DataFrame,
    restock_requests_df: DataFrame,
    order_requests_df: DataFrame,
    customers_df: DataFrame,
    products_df: DataFrame,
) -> DataFrame:
    """Build a chronological ledger of deliveries and orders, with a running ``balance`` per stock row.

    Deliveries come first on timestamp ties. An order is ``oversold`` if it takes stock below zero.
    """

    def to_movements(requests_df: DataFrame, kind: str, delta: Column) -> DataFrame:
        return requests_df.select(
            lit(kind).alias("kind"),
            "request_id",
            *STOCK_KEY,
            "requested_at",
            delta.alias("delta"),
        )

    valid_orders_df = placement.filter_valid_requests(
        placement.check(order_requests_df, customers_df, products_df)
    )
    movements_df = keys.union_by_name(
        to_movements(
            accepted(restock_requests_df), "restock", col("restock_qty").cast("bigint")
        ),
        to_movements(valid_orders_df, "order", -col("quantity").cast("bigint")),
    )
    is_order = col("kind") == "order"
    sorted_df = ordering.range_partition_and_sort(
        movements_df, *STOCK_KEY, "requested_at", is_order, "request_id"
    )
    balance = col("quantity") + col("moved")
    return (
        ordering.with_running_total(sorted_df, STOCK_KEY, col("delta"), "moved")
        .join(stocks_df.filter(isnotnull("quantity")), STOCK_KEY)
        .select(
            *movements_df.columns,
            balance.alias("balance"),
            (is_order & (col("delta") < 0) & (balance < 0)).alias("oversold"),
        )
    )


def _with_cumulative_deliveries(requests_df: DataFrame) -> DataFrame:
    """Add the running total of units ``delivered`` per stock row, including the current request."""
    deliveries_df = requests_df.select("request_id", *STOCK_KEY, "restock_qty")
    sorted_df = ordering.range_partition_and_sort(
        deliveries_df, *STOCK_KEY, "request_id"
    )
    return ordering.with_running_total(
        sorted_df, STOCK_KEY, col("restock_qty"), "delivered"
    )
