"""Stock transfers between stores to reduce reordering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, greatest, struct, when

from tallyhouse.errors import InvalidOption
from tallyhouse.functions import rules
from tallyhouse.operators import ordering

PRODUCT_KEY = ["product_id"]


def plan(
    stocks: DataFrame, fill_to: int = rules.SCARCE, keep: int = rules.AMPLE
) -> DataFrame:
    """Plan transfers that raise low stock to ``fill_to`` using other stores' stock above ``keep``.

    For each product, the largest shortage is filled first, from the largest surplus. Running totals
    turn surpluses and shortages into two sequences of intervals. Each segment between adjacent
    boundaries has one source and one destination and becomes one transfer, which avoids a pairwise
    join of stores.
    """
    if fill_to > keep:
        raise InvalidOption("A store cannot be filled beyond what it would give away.")
    quantity = col("quantity").cast("bigint")
    imbalances = stocks.select(
        "product_id",
        "store_id",
        (quantity > keep).alias("gives"),
        greatest(quantity - keep, fill_to - quantity).alias("units"),
    ).filter(col("units") > 0)
    sorted_imbalances = ordering.range_partition_and_sort(
        imbalances, "product_id", "gives", desc("units"), "store_id"
    )
    interval = struct("store_id", (col("end") - col("units")).alias("start"))
    boundaries = (
        ordering.with_running_total(
            sorted_imbalances, ["product_id", "gives"], col("units"), "end"
        )
        .groupBy("product_id", "end")
        .agg(
            F.max(when(col("gives"), interval)).alias("giver"),
            F.max(when(~col("gives"), interval)).alias("taker"),
        )
    )
    segments = ordering.with_next_values(
        ordering.range_partition_and_sort(boundaries, "product_id", "end"),
        PRODUCT_KEY,
        next_giver=col("giver"),
        next_taker=col("taker"),
    )
    source = coalesce("giver", "next_giver")
    destination = coalesce("taker", "next_taker")
    return segments.select(
        "product_id",
        source["store_id"].alias("from_store_id"),
        destination["store_id"].alias("to_store_id"),
        (col("end") - greatest(source["start"], destination["start"])).alias("units"),
    ).dropna()
