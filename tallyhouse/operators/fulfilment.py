"""Match orders against stock and deliveries to compute backorders and closing stock.

Requests must be deduplicated (see ``feeds.deduplicate_events``), and ``placed_orders`` contains the
valid order requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions import rules
from tallyhouse.operators import keys, ordering
from tallyhouse.operators.inventory import STOCK_KEY


def compute_backorders(
    stocks: DataFrame, deliveries: DataFrame, placed_orders: DataFrame
) -> DataFrame:
    """Allocate each stock row to its orders in FIFO order and compute each order's ``filled_at``.

    Running totals over time give each row a ``level``: the cumulative shortfall for an order, and
    the cumulative supply for a delivery. With both sorted by level, an order is filled by the next
    delivery. This avoids joining each order to all deliveries and spreads a hot key over many tasks.
    """
    request_cols = ["request_id", *STOCK_KEY, "requested_at"]
    deliveries = deliveries.withColumnRenamed("restock_qty", "quantity")
    movements = keys.union_by_name(
        placed_orders.select(*request_cols, "quantity", lit(False).alias("delivers")),
        deliveries.select(*request_cols, "quantity", lit(True).alias("delivers")),
    )
    on_hand = stocks.dropna().withColumnRenamed("quantity", "on_hand")
    movements = movements.filter(col("quantity") > 0).join(on_hand, STOCK_KEY)

    group_cols = [*STOCK_KEY, "delivers"]
    sorted_by_time = ordering.range_partition_and_sort(
        movements, *group_cols, "requested_at", "request_id"
    )
    running_totals = ordering.with_running_total(
        sorted_by_time, group_cols, col("quantity"), "level"
    )
    level = col("level") - when(col("delivers"), 0).otherwise(col("on_hand"))
    levels = running_totals.select(
        *request_cols, "quantity", "delivers", level.alias("level")
    )
    sorted_by_level = ordering.range_partition_and_sort(
        levels, *STOCK_KEY, "level", "delivers"
    )
    delivery = when(col("delivers"), struct("request_id", "requested_at"))
    allocations = ordering.with_next_value(
        sorted_by_level, STOCK_KEY, delivery, "next"
    ).filter("NOT delivers")

    in_stock = col("level") <= 0
    filled_at = when(in_stock, col("requested_at")).when(
        isnotnull("next"), greatest("requested_at", "next.requested_at")
    )
    has_waited = filled_at > col("requested_at")
    status = (
        when(has_waited, "waited").when(~has_waited, "immediate").otherwise("unfilled")
    )
    return allocations.select(
        "request_id",
        *STOCK_KEY,
        "quantity",
        "requested_at",
        when(~in_stock, col("next.request_id")).alias("delivery_id"),
        filled_at.alias("filled_at"),
        status.alias("status"),
    )


def compute_closing_stock(
    stocks: DataFrame, deliveries: DataFrame, placed_orders: DataFrame
) -> DataFrame:
    """Compute ``closing`` stock from ``opening``: add deliveries, subtract sales, then top up if low.

    Requests without a stock row are ignored, and no movements apply to rows with a null quantity.
    """
    movements = (
        keys.union_by_name(deliveries, placed_orders)
        .groupBy(STOCK_KEY)
        .agg(F.sum("restock_qty").alias("delivered"), F.sum("quantity").alias("sold"))
    )
    opening = col("quantity").cast("bigint")
    has_quantity = opening.isNotNull()
    movement_cols = {
        name: zeroifnull(when(has_quantity, col(name)))
        for name in ("delivered", "sold")
    }
    top_up_units = rules.top_ups_needed("balance") * rules.TOP_UP_STEP
    return (
        stocks.join(movements, STOCK_KEY, "left")
        .withColumns(movement_cols)
        .withColumn("balance", opening + col("delivered") - col("sold"))
        .select(
            *STOCK_KEY,
            opening.alias("opening"),
            *movement_cols,
            top_up_units.alias("topped_up"),
            (col("balance") + top_up_units).alias("closing"),
        )
    )
