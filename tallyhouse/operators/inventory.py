"""Stock reports, and stock updates that depend only on a row's own quantity and sales."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, lit, when, zeroifnull

from tallyhouse.functions import dates, money, rules
from tallyhouse.functions.ladder import BandLookup
from tallyhouse.operators import keys, sales

STOCK_KEY = ["store_id", "product_id"]


def rate_stock_levels(
    stocks: DataFrame,
    requested_keys: DataFrame,
    ratings: BandLookup = rules.STOCK_LEVEL,
) -> DataFrame:
    """Rate each store and product in ``stocks`` or ``requested_keys``; missing stock rates lowest."""
    return (
        keys.union_by_name(stocks, requested_keys.select(STOCK_KEY).dropna())
        .groupBy(STOCK_KEY)
        .agg(F.max("quantity").alias("quantity"))
        .withColumn("status", ratings("quantity"))
    )


def reorder_advice(stocks: DataFrame, products: DataFrame) -> DataFrame:
    """Return the reorder recommendation for each stock row of a known product."""
    units = rules.reorder_units("quantity", "category_id")
    action = when(units > 0, concat(lit("Reorder "), units)).otherwise(
        "Sufficient Stock"
    )
    return stocks.join(products, "product_id").select(
        *STOCK_KEY, "quantity", action.alias("action")
    )


def top_up(
    stocks: DataFrame, floor: int = rules.TOP_UP_FLOOR, step: int = rules.TOP_UP_STEP
) -> DataFrame:
    """Raise each quantity to at least ``floor`` in increments of ``step``, counted in ``top_ups``."""
    top_ups = rules.top_ups_needed("quantity", floor, step)
    return stocks.select(
        *STOCK_KEY,
        (col("quantity") + top_ups * step).alias("quantity"),
        top_ups.alias("top_ups"),
    )


def deduct_sales(
    stocks: DataFrame, lines: DataFrame, touched_only: bool = False
) -> DataFrame:
    """Subtract the quantities in ``lines`` from stock and add each row's ``units_sold``.

    Stock may go negative, null quantities stay null, and lines without a stock row are ignored.
    """
    sales_totals = lines.groupBy(STOCK_KEY).agg(F.sum("quantity").alias("units_sold"))
    units_sold = zeroifnull("units_sold")
    return stocks.join(
        sales_totals, STOCK_KEY, "inner" if touched_only else "left"
    ).select(
        *STOCK_KEY,
        (col("quantity") - units_sold).alias("quantity"),
        units_sold.alias("units_sold"),
    )


def with_request_counts(
    stocks: DataFrame, requests: DataFrame, count_col: str
) -> DataFrame:
    """Add each stock row's number of matching ``requests`` as ``count_col``."""
    counts = requests.groupBy(STOCK_KEY).agg(count("*").alias(count_col))
    return stocks.join(counts, STOCK_KEY, "left").fillna(0, [count_col])


def compute_days_of_cover(
    stocks: DataFrame, orders: DataFrame, lines: DataFrame, start: date, end: date
) -> DataFrame:
    """Return each stock row's days of cover at the period's sales rate, and its last sale date."""
    period_quantity = when(
        dates.in_date_range("order_date", start, end), col("quantity")
    )
    sales_totals = (
        sales.join_order_headers(
            lines.filter(col("quantity") > 0), orders, "order_date"
        )
        .groupBy(STOCK_KEY)
        .agg(
            F.sum(period_quantity).alias("units_sold"),
            F.max("order_date").alias("last_sale_date"),
        )
    )
    on_hand = when(col("quantity") < 0, 0).otherwise(col("quantity")).cast("bigint")
    period_days = (end - start).days + 1
    return stocks.join(sales_totals, STOCK_KEY, "left").select(
        *STOCK_KEY,
        "quantity",
        zeroifnull("units_sold").alias("units_sold"),
        "last_sale_date",
        (on_hand * period_days / col("units_sold")).alias("days_of_cover"),
    )


def compare_restock_policies(stocks: DataFrame, products: DataFrame) -> DataFrame:
    """Return the row count, units and list value that each restock policy would order per store."""
    policies = {
        "top_up": rules.top_ups_needed("quantity") * rules.TOP_UP_STEP,
        "advice": rules.reorder_units("quantity", "category_id"),
        "replenish": rules.REPLENISH_UNITS("quantity"),
    }
    return (
        stocks.filter(col("quantity").isNotNull())
        .join(products, "product_id")
        .withColumns(policies)
        .unpivot(["store_id", "list_price"], list(policies), "policy", "units")
        .groupBy("store_id", "policy")
        .agg(
            count_if(col("units") > 0).alias("rows_ordered"),
            F.sum("units").alias("units"),
            money.zero_if_null(F.sum(col("units") * col("list_price"))).alias(
                "list_value"
            ),
        )
    )
