"""Price bands and ranges, the product change feed, and referential checks on category deletes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    count,
    current_user,
    greatest,
    lit,
    localtimestamp,
    nullif,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.errors import CategoryInUse
from tallyhouse.functions import rules
from tallyhouse.functions.ladder import BandLookup, Number
from tallyhouse.sources.schemas import PRICE

# Error message for a rejected category delete.
CATEGORY_IN_USE_MESSAGE = "Cannot delete category with associated products."

# Maps each tracked catalog column to the change feed column that contains its new value.
FEED_COLUMN_MAP = {"product_name": "new_name", "list_price": "new_price"}


def count_above_price(
    products: DataFrame, threshold: Number = rules.HIGH_PRICE_THRESHOLD
) -> DataFrame:
    """Return a single row with the number of products priced strictly above ``threshold``."""
    threshold_price = lit(threshold).cast(PRICE)
    message = concat(
        lit("Products above "), threshold_price, lit(": "), "product_count"
    )
    return (
        products.filter(col("list_price") > threshold_price)
        .agg(count("*").alias("product_count"))
        .select(
            threshold_price.alias("threshold"),
            "product_count",
            message.alias("message"),
        )
    )


def with_price_band(
    products: DataFrame, bands: BandLookup = rules.PRICE_CATEGORY
) -> DataFrame:
    """Return every product with its price band."""
    return products.select(
        "product_id",
        "product_name",
        "list_price",
        bands("list_price").alias("price_category"),
    )


def filter_by_price_range(
    products: DataFrame, min_price: Number | None, max_price: Number | None
) -> DataFrame:
    """Return products in an inclusive price range; empty if a bound is null or they are reversed."""
    return products.filter(
        col("list_price").between(lit(min_price), lit(max_price))
    ).select("product_id", "product_name", "list_price", "brand_id", "category_id")


def is_column_assigned(column: str) -> Column:
    """Return whether an update assigned ``column``, even if its value did not change."""
    return array_contains("updated_columns", column)


def get_latest_values(updates: DataFrame) -> DataFrame:
    """Return the latest assignment of each column per product, or null if there is none.

    The max aggregate is unaffected by duplicates and arrival order, so this also works on streams.
    """

    def latest_assignment(column: str, feed_column: str) -> Column:
        versioned_value = struct(
            "changed_at", "update_id", col(feed_column).alias("value")
        )
        return F.max(when(is_column_assigned(column), versioned_value)).alias(
            feed_column
        )

    return updates.groupBy("product_id").agg(
        *[latest_assignment(*pair) for pair in FEED_COLUMN_MAP.items()]
    )


def mask_stale_values(latest_values: DataFrame, versions: DataFrame) -> DataFrame:
    """Null out the ``latest_values`` that are no newer than those in ``versions``.

    Both inputs have the schema returned by :func:`get_latest_values`. The output's ``version``
    struct contains the newest assignment of each column.
    """
    applied = versions.select(
        "product_id", struct(*FEED_COLUMN_MAP.values()).alias("applied")
    )
    newest = {
        name: greatest(name, f"applied.{name}") for name in FEED_COLUMN_MAP.values()
    }
    return latest_values.join(applied, "product_id", "left").select(
        "product_id",
        *[
            nullif(value, col("applied")[name]).alias(name)
            for name, value in newest.items()
        ],
        struct(*[value.alias(name) for name, value in newest.items()]).alias("version"),
    )


def apply_product_updates(products: DataFrame, latest_values: DataFrame) -> DataFrame:
    """Apply the output of :func:`get_latest_values` and return only the matched products.

    An explicitly assigned null also overwrites the existing value.
    """
    updated_values = {
        column: when(col(feed_column).isNull(), col(column)).otherwise(
            col(feed_column)["value"]
        )
        for column, feed_column in FEED_COLUMN_MAP.items()
    }
    return (
        products.join(latest_values, "product_id")
        .withColumns(updated_values)
        .select(products.columns)
    )


def to_change_feed(
    before: DataFrame,
    after: DataFrame,
    updated_columns: Sequence[str],
    now: datetime | None = None,
    user: str | None = None,
) -> DataFrame:
    """Build change feed rows for one statement from the product snapshots before and after it.

    ``update_id`` is null. ``now`` and ``user`` default to the session's current time and user.
    """
    old = before.select("product_id", *FEED_COLUMN_MAP).toDF(
        "product_id", "old_name", "old_price"
    )
    new = after.select("product_id", *FEED_COLUMN_MAP).withColumnsRenamed(
        FEED_COLUMN_MAP
    )
    changed_at = localtimestamp() if now is None else lit(now.isoformat())
    return old.join(new, "product_id").withColumns(
        {
            "update_id": lit(None).cast("bigint"),
            "updated_columns": lit(list(updated_columns)).cast("array<string>"),
            "changed_at": changed_at.cast("timestamp_ntz"),
            "changed_by": current_user() if user is None else lit(user),
        }
    )


def with_product_counts(
    categories: DataFrame, products: DataFrame, count_col: str = "product_count"
) -> DataFrame:
    """Add each category's number of products as ``count_col``."""
    counts = products.groupBy("category_id").agg(count("*").alias(count_col))
    return categories.join(counts, "category_id", "left").withColumn(
        count_col, zeroifnull(count_col)
    )


def delete_categories(
    categories: DataFrame, products: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return the categories that remain after deleting ``targets``.

    Raises :class:`CategoryInUse` if any targeted category has a product. Ids missing from
    ``categories`` are ignored, even if a product references them.
    """
    to_delete = categories.join(
        targets.select("category_id"), "category_id", "left_semi"
    )
    if (
        not with_product_counts(to_delete, products)
        .filter(col("product_count") > 0)
        .isEmpty()
    ):
        raise CategoryInUse(CATEGORY_IN_USE_MESSAGE)
    return categories.join(targets.select("category_id"), "category_id", "left_anti")
