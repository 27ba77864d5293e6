"""Order totals, shipping, invoices, order history and sales by product."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    grouping_id,
    lag,
    lit,
    lower,
    row_number,
    trim,
    when,
    year,
)

from tallyhouse.functions import dates, money, rules
from tallyhouse.functions.ladder import BandLookup
from tallyhouse.operators import keys, ordering
from tallyhouse.sources.schemas import TOTAL

# The ids of this many products fit within Spark's default broadcast threshold.
SMALL_CATALOG = 250_000


def compute_order_totals(lines: DataFrame) -> DataFrame:
    """Aggregate lines into an ``order_total`` and a ``priced_lines`` count per order."""
    return lines.groupBy("order_id").agg(
        money.sum_line_amounts().alias("order_total"),
        count_if(money.has_amount()).alias("priced_lines"),
    )


def with_order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Join orders to their totals, dropping orders that have no lines.

    Lines are aggregated before the join to reduce the shuffle and avoid skew from large orders.
    """
    return orders.join(compute_order_totals(lines), "order_id")


def filter_by_customer(
    orders: DataFrame, lines: DataFrame, customer_id: int | None
) -> tuple[DataFrame, DataFrame]:
    """Filter orders and lines to one customer, if given, to avoid aggregating the rest."""
    if customer_id is None:
        return orders, lines
    customer_orders = orders.filter(col("customer_id") == customer_id)
    return customer_orders, lines.join(customer_orders, "order_id", "left_semi")


def join_order_headers(
    lines: DataFrame,
    orders: DataFrame,
    *header_columns: str,
    line_count: int | None = None,
) -> DataFrame:
    """Inner join ``lines`` to ``orders``, adding the given header columns to each line.

    Join parallelism scales with the number of lines: the headers are repartitioned, and Spark
    shuffles the lines to match unless it can broadcast. Pass an upper bound as ``line_count``
    when counting is expensive.
    """
    headers = orders.select("order_id", *header_columns)
    line_count = lines.count() if line_count is None else line_count
    if keys.needs_repartition(lines, line_count):
        headers = keys.spread(headers, line_count, "order_id")
    return lines.drop(*header_columns).join(headers, "order_id")


def build_product_lookup(products: DataFrame, *columns: str) -> DataFrame:
    """Select catalog columns as a lookup table for joining to a large table on ``product_id``.

    A catalog too large to broadcast gets a shuffle hash join hint. A sort-merge join would also
    sort the other side, buffering all lines of a best seller in one task.
    """
    lookup = products.select("product_id", *columns)
    return lookup if lookup.count() <= SMALL_CATALOG else lookup.hint("shuffle_hash")


def with_categories(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``category_id`` to each row, dropping rows whose product has no category."""
    categorized = products.dropna(subset=["product_id", "category_id"])
    return rows.join(build_product_lookup(categorized, "category_id"), "product_id")


def compute_shipping_costs(
    lines: DataFrame, shipping_bands: BandLookup = rules.SHIPPING
) -> DataFrame:
    """Compute the total and shipping charge for each order that has lines."""
    return compute_order_totals(lines).select(
        "order_id", "order_total", shipping_bands("order_total").alias("shipping")
    )


def compute_bulk_discounts(
    lines: DataFrame, discount_bands: BandLookup = rules.BULK_DISCOUNT
) -> DataFrame:
    """Compute the discount percentage for each line from that line's quantity."""
    return lines.select(
        "order_id",
        "product_id",
        "quantity",
        discount_bands("quantity").alias("discount_pct"),
    )


def build_invoices(
    orders: DataFrame,
    lines: DataFrame,
    discount_bands: BandLookup = rules.BULK_DISCOUNT,
    shipping_bands: BandLookup = rules.SHIPPING,
) -> DataFrame:
    """Build an invoice per order: apply line discounts in whole cents, then shipping on the net."""
    line_discount = (
        money.line_amount() * (discount_bands("quantity") * money.CENT)
    ).cast(TOTAL)
    order_amounts = (
        lines.filter(money.has_amount())
        .groupBy("order_id")
        .agg(
            money.sum_line_amounts().alias("gross"),
            money.total(line_discount).alias("discount"),
        )
    )
    return (
        orders.select("order_id", "customer_id")
        .join(order_amounts, "order_id")
        .withColumn("net", (col("gross") - col("discount")).cast(TOTAL))
        .withColumn("shipping", shipping_bands("net"))
        .withColumn("invoice_total", (col("net") + col("shipping")).cast(TOTAL))
    )


def build_order_history(
    orders: DataFrame,
    lines: DataFrame,
    start: date | None = None,
    end: date | None = None,
    newest_first: bool = False,
) -> DataFrame:
    """Return each customer's orders with their totals, within optional inclusive date bounds.

    ``position`` is the row number within each customer. Null dates sort as oldest, and ties on
    date are broken by ascending order id in either sort direction.
    """
    filtered_orders = orders.filter(
        col("customer_id").isNotNull() & dates.in_date_range("order_date", start, end)
    )
    history = with_order_totals(filtered_orders, lines).select(
        "customer_id", "order_id", "order_date", "order_total"
    )
    date_order = desc("order_date") if newest_first else asc("order_date")
    sorted_history = ordering.range_partition_and_sort(
        history, "customer_id", date_order, "order_id"
    )
    return ordering.with_row_number(sorted_history, ["customer_id"]).select(
        "customer_id", "position", "order_id", "order_date", "order_total"
    )


def summarize_open_orders(
    orders: DataFrame,
    lines: DataFrame,
    today: date,
    age_bands: BandLookup = rules.ORDER_AGE_BANDS,
) -> DataFrame:
    """Aggregate open orders by store, status and age band. Statuses are trimmed and lowercased.

    Few orders are open, so their lines are filtered with a semi join before aggregation.
    """
    normalized_orders = orders.withColumn("status", lower(trim("order_status")))
    open_orders = normalized_orders.filter(col("status").isin(*rules.OPEN_STATUSES))
    totals = compute_order_totals(lines.join(open_orders, "order_id", "left_semi"))
    age_band = age_bands(datediff(lit(today), "order_date")).alias("age_band")
    return (
        open_orders.join(totals, "order_id", "left")
        .groupBy("store_id", "status", age_band)
        .agg(
            count("*").alias("order_count"),
            count_distinct("customer_id").alias("customer_count"),
            F.min("order_date").alias("oldest_order_date"),
            money.zero_if_null(F.sum("order_total")).alias("open_value"),
        )
    )


def rollup(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up orders, units and sales by year, category and brand, with subtotals and grand total.

    ``depth`` is the number of grouping columns a row uses. A distinct count of orders would
    shuffle every line once per rollup level. Instead, the first row of each order and of each
    category within it is flagged, so that summing the flags gives the distinct counts.
    """
    product_lookup = build_product_lookup(products, "category_id", "brand_id")
    priced_lines = lines.filter(money.has_amount()).join(
        product_lookup, "product_id", "left"
    )
    # Few lines share an order and a brand, so map-side aggregation would only use up memory.
    brand_sales = (
        keys.spread(priced_lines, lines.count(), "order_id")
        .groupBy("order_id", "category_id", "brand_id")
        .agg(F.sum("quantity").alias("units"), money.sum_line_amounts().alias("sales"))
        .join(orders.select("order_id", year("order_date").alias("year")), "order_id")
    )
    # An order has at most one row per category and brand here, however many lines it has.
    order_window = Window.partitionBy("order_id").orderBy("category_id", "brand_id")
    is_first_row = row_number().over(order_window) == 1
    is_same_category = (
        lag("category_id").over(order_window).eqNullSafe(col("category_id"))
    )
    rollup_columns = ["year", "category_id", "brand_id"]
    base_aggregates = (
        brand_sales.withColumns(
            {"opens_order": is_first_row, "same_category": is_same_category}
        )
        .groupBy(rollup_columns)
        .agg(
            count_if("opens_order").alias("orders"),
            count_if(col("opens_order") | ~col("same_category")).alias(
                "category_orders"
            ),
            count("*").alias("brand_orders"),
            F.sum("units").alias("units"),
            money.total("sales").alias("sales"),
        )
    )
    depth = len(rollup_columns) - bit_count(grouping_id())
    order_count = (
        when(depth == 3, F.sum("brand_orders"))
        .when(depth == 2, F.sum("category_orders"))
        .otherwise(F.sum("orders"))
    )
    return (
        base_aggregates.rollup(rollup_columns)
        .agg(
            depth.alias("depth"),
            order_count.alias("order_count"),
            F.sum("units").alias("units"),
            money.total("sales").alias("total_sales"),
        )
        .select("depth", *rollup_columns, "order_count", "units", "total_sales")
    )


def rank_top_products(
    orders: DataFrame, lines: DataFrame, products: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top products by sales per category and year; ties go to the lower product id."""
    dated_orders = orders.filter(col("order_date").isNotNull())
    yearly_sales = (
        join_order_headers(lines.filter(money.has_amount()), dated_orders, "order_date")
        .groupBy("product_id", year("order_date").alias("year"))
        .agg(
            F.sum("quantity").alias("units"),
            money.sum_line_amounts().alias("total_sales"),
        )
        .join(products.filter(col("category_id").isNotNull()), "product_id")
    )
    top_products = ordering.top_n_per_group(
        yearly_sales,
        ["category_id", "year"],
        [desc("total_sales"), "product_id"],
        limit,
    )
    return top_products.select(
        "category_id",
        "year",
        "position",
        "product_id",
        "product_name",
        "units",
        "total_sales",
    )
