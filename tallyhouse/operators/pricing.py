"""List price history and point-in-time price lookups, derived from the product change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    year,
)

from tallyhouse.functions import money
from tallyhouse.operators import catalog, keys, ordering, sales
from tallyhouse.sources.scratch import stage_as_parquet

PRODUCT_KEY = ["product_id"]


def build_price_periods(updates: DataFrame) -> DataFrame:
    """Build each product's periods of constant list price, from ``valid_from`` up to ``valid_to``.

    A product's first period has a null start and its last has a null end. A null price is treated
    as a regular value.
    """
    sorted_df = ordering.range_partition_and_sort(
        _aggregate_price_changes(updates, col("changed_at")), "product_id", "at"
    )
    # The struct distinguishes "no previous change" from "a previous change set the price to null".
    sorted_df = ordering.with_previous_value(
        sorted_df, PRODUCT_KEY, struct("closing"), "previous"
    )
    is_first = col("previous").isNull()
    previous_price = when(is_first, col("opening")).otherwise(col("previous.closing"))
    is_change = ~previous_price.eqNullSafe(col("closing"))
    change_time = when(is_change, col("at"))
    sorted_df = ordering.with_next_value(
        sorted_df, PRODUCT_KEY, change_time, "next_change"
    )
    return _explode_periods(
        sorted_df,
        when(
            is_first,
            _period_struct(lit(None), coalesce(change_time, "next_change"), "opening"),
        ),
        when(is_change, _period_struct(col("at"), col("next_change"), "closing")),
    )


def compare_paid_to_list_price(
    orders: DataFrame, lines: DataFrame, products: DataFrame, updates: DataFrame
) -> DataFrame:
    """Compare paid prices with the end-of-day list price on the order date, per product and year.

    Each line is joined to a single row holding its product's entire price history, which is then
    searched by date. Lines are therefore shuffled only for that join and the order header join.
    """
    dated_orders_df = orders.filter(col("order_date").isNotNull())
    sales_df = sales.join_order_headers(
        lines.filter(money.has_amount()), dated_orders_df, "order_date"
    )
    priced_df = _with_list_price(
        sales_df, stage_as_parquet(_build_price_lookup(products, updates))
    )
    paid_price = when(col("list_price").isNotNull(), col("unit_price"))
    return (
        priced_df.withColumn("paid", paid_price)
        .groupBy("product_id", year("order_date").alias("year"))
        .agg(
            count("list_price").alias("line_count"),
            count_if(col("paid") < col("list_price")).alias("lines_below_list"),
            money.sum_line_amounts("paid").alias("paid_sales"),
            money.sum_line_amounts("list_price").alias("list_sales"),
        )
        .filter(col("line_count") > 0)
    )


def _aggregate_price_changes(updates: DataFrame, time_bucket: Column) -> DataFrame:
    """Return the ``opening`` and ``closing`` list price per product and ``time_bucket``."""
    return (
        updates.filter(catalog.is_column_assigned("list_price"))
        .groupBy("product_id", time_bucket.alias("at"))
        .agg(
            F.min(struct("changed_at", "update_id", "old_price"))["old_price"].alias(
                "opening"
            ),
            F.max(struct("changed_at", "update_id", "new_price"))["new_price"].alias(
                "closing"
            ),
        )
    )


def _build_price_lookup(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Collect the ``days`` with a price assignment and their closing ``prices`` per catalog row.

    Both arrays are sorted by date descending, and ``prices`` ends with the price before the first
    day. With at most one entry per day, their length is bounded by the date range.
    """
    daily_changes_df = _aggregate_price_changes(updates, col("changed_at").cast("date"))
    # The struct stops collect_list from dropping a null catalog price.
    entries_df = keys.union_by_name(
        products.select("product_id", struct("list_price").alias("listed")),
        daily_changes_df.select(
            "product_id", struct("at", "opening", "closing").alias("step")
        ),
    )
    history_df = entries_df.groupBy("product_id").agg(
        collect_list("listed").alias("listed"),
        sort_array(collect_list("step"), asc=False).alias("steps"),
    )
    opening_price = element_at("steps", -1)["opening"]
    initial_price = when(size("steps") > 0, opening_price).otherwise(col("list_price"))
    return history_df.select("product_id", "steps", inline("listed")).select(
        "product_id",
        col("steps.at").alias("days"),
        array_append("steps.closing", initial_price).alias("prices"),
    )


def _with_list_price(sales_df: DataFrame, price_lookup_df: DataFrame) -> DataFrame:
    """Return lines that have a product id, with the ``list_price`` as of the order date if known.

    Do not filter on that price: Spark would inline the entire binary search into the predicate.
    """
    max_days = price_lookup_df.agg(F.max(size("days"))).first()[0] or 0
    line_cols = ["order_date", "quantity", "unit_price"]
    lines_df = sales_df.dropna(subset=PRODUCT_KEY).select(
        col("product_id").alias("sold_id"), *line_cols
    )
    # A hash join streams a hot product's lines instead of sorting them. Keep the lookup side's id:
    # grouping by the line's id would reuse the join's partitioning and prevent skew splitting.
    df = lines_df.join(
        price_lookup_df.hint("shuffle_hash"),
        col("sold_id") == col("product_id"),
        "left",
    )
    # Binary search for the number of entries in `days` that are after the order date.
    df = df.withColumn("later", lit(0))
    for power in reversed(range(max_days.bit_length())):
        probe_index = col("later") + 2**power
        is_later = try_element_at("days", probe_index) > col("order_date")
        df = df.withColumn("later", when(is_later, probe_index).otherwise(col("later")))
    return df.select(
        "product_id", *line_cols, get("prices", "later").alias("list_price")
    )


def _period_struct(start: Column, end: Column, price_col: str) -> Column:
    return struct(
        start.alias("valid_from"),
        end.alias("valid_to"),
        col(price_col).alias("list_price"),
    )


def _explode_periods(changes_df: DataFrame, *periods: Column) -> DataFrame:
    return changes_df.select("product_id", inline(array_compact(array(*periods))))
