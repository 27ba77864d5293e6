"""Requested units per store and hour, whether or not the requests became orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from tallyhouse.functions import dates, money
from tallyhouse.operators import feeds

HOUR_KEY = ["store_id", "hour_start"]


def aggregate_hourly(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Return the count, units and list value of already deduplicated ``requests`` per store and hour."""
    return _sum_by_store_hour(
        requests.join(products, "product_id", "left").select(
            "store_id",
            dates.truncate_to_hour("requested_at").alias("hour_start"),
            lit(1).alias("request_count"),
            col("quantity").alias("units"),
            (col("quantity") * col("list_price")).alias("list_value"),
        )
    )


def merge(stored: DataFrame, increments: DataFrame) -> DataFrame:
    """Add a batch's ``increments`` to the stored hourly totals and return the rows to upsert."""
    return _sum_by_store_hour(feeds.union_with_stored(increments, stored, HOUR_KEY))


def _sum_by_store_hour(df: DataFrame) -> DataFrame:
    return df.groupBy(HOUR_KEY).agg(
        F.sum("request_count").alias("request_count"),
        zeroifnull(F.sum("units")).alias("units"),
        money.zero_if_null(F.sum("list_value")).alias("list_value"),
    )
