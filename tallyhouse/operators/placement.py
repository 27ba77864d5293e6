"""Convert order requests into single-line orders.

Run :func:`check`, then :func:`assign_order_ids`, then :func:`build_order_headers` and
:func:`build_order_lines`. Stock is not checked: an order is placed even if it makes stock negative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, struct, when

from tallyhouse.errors import InvalidOrderBatch
from tallyhouse.operators import ordering

# Validation error messages, in the order the checks are applied.
UNKNOWN_CUSTOMER = "Error: unknown customer"
UNKNOWN_PRODUCT = "Error: unknown product"
MISSING_QUANTITY = "Error: missing quantity"


def check(
    requests_df: DataFrame,
    customers_df: DataFrame,
    products_df: DataFrame,
    check_keys: bool = True,
) -> DataFrame:
    """Validate deduplicated requests, adding ``list_price`` and an error ``message`` (null if valid).

    If ``check_keys`` is false, unknown customers and products pass, the latter with a null price.
    """
    accounts_df = customers_df.select("customer_id", lit(True).alias("has_account"))
    prices_df = products_df.select(
        "product_id", "list_price", lit(True).alias("is_listed")
    )
    message = (
        when(lit(check_keys) & isnull("has_account"), UNKNOWN_CUSTOMER)
        .when(lit(check_keys) & isnull("is_listed"), UNKNOWN_PRODUCT)
        .when(isnull("quantity"), MISSING_QUANTITY)
    )
    return (
        requests_df.join(accounts_df, "customer_id", "left")
        .join(prices_df, "product_id", "left")
        .select(*requests_df.columns, "list_price", message.alias("message"))
    )


def filter_valid_requests(checked_df: DataFrame) -> DataFrame:
    """Return the requests that passed validation."""
    return checked_df.filter(isnull("message"))


def filter_rejected_requests(checked_df: DataFrame) -> DataFrame:
    """Return the requests that failed validation."""
    return checked_df.filter(isnotnull("message"))


def require_all_valid(checked_df: DataFrame) -> None:
    """Raise :class:`InvalidOrderBatch`, reporting the first failure, if any request is invalid."""
    failure_count, first_failure = (
        filter_rejected_requests(checked_df)
        .agg(count("*"), F.min(struct("request_id", "message")))
        .first()
    )
    if failure_count:
        raise InvalidOrderBatch(
            f"Request {first_failure.request_id} failed ({first_failure.message}); {failure_count} failed in all."
        )


def assign_order_ids(checked_df: DataFrame, last_order_id: int) -> DataFrame:
    """Add ``order_id``, ``order_date`` and ``unit_price``, which are null for rejected requests.

    Ids continue from ``last_order_id`` without gaps, in ``request_id`` order.
    """
    is_rejected = isnotnull("message")
    numbered_df = ordering.assign_sequential_ids(
        checked_df, [is_rejected, "request_id"], "order_id", last_order_id
    )
    return numbered_df.withColumns(
        {
            "order_id": when(~is_rejected, col("order_id")),
            "order_date": when(~is_rejected, col("requested_at").cast("date")),
            "unit_price": when(~is_rejected, col("list_price")),
        }
    )


def build_order_headers(numbered_df: DataFrame) -> DataFrame:
    """Build the order headers to insert. Requests have no staff id, and the store is not recorded."""
    return filter_valid_requests(numbered_df).select(
        "order_id",
        "customer_id",
        lit(None).cast("bigint").alias("store_id"),
        lit(None).cast("bigint").alias("staff_id"),
        "order_date",
        lit(None).cast("string").alias("order_status"),
        col("requested_at").alias("created_at"),
    )


def build_order_lines(numbered_df: DataFrame) -> DataFrame:
    """Build the order lines to insert. A null ``store_id`` stops later jobs deducting stock again."""
    return filter_valid_requests(numbered_df).select(
        "order_id",
        "product_id",
        lit(None).cast("bigint").alias("store_id"),
        "quantity",
        "unit_price",
    )
