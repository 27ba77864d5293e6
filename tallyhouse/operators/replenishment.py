"""Replenishment passes over the stock table.

A product-wide pass processes a product's rows in ascending store order. A low-stock row triggers a
reorder, and the units are immediately added to that product in every store, so each row sees the
earlier reorders. All rows of a product gain the same amount, so it is computed once per product.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    call_function,
    ceil,
    col,
    collect_list,
    greatest,
    inline,
    isnotnull,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from tallyhouse.functions.rules import (
    AMPLE,
    LARGE_ORDER,
    REPLENISH_UNITS,
    SCARCE,
    SMALL_ORDER,
)
from tallyhouse.operators import keys, ordering
from tallyhouse.operators.inventory import STOCK_KEY


def by_store(stocks: DataFrame) -> DataFrame:
    """Replenish each row independently in one pass, returning stocks with the units ``added``."""
    return _apply_added_quantity(
        stocks.withColumn("added", REPLENISH_UNITS("quantity"))
    )


def by_product(stocks: DataFrame) -> DataFrame:
    """Run one product-wide pass, returning stocks with the units ``added`` to each row."""
    added = _run_replenish_pass(col("visits"), lit(0).cast("bigint"))
    increments_df = _collect_candidate_quantities(stocks).select(
        "product_id", added.alias("added")
    )
    return _apply_added_quantity(keys.lookup(stocks, increments_df, "product_id"))


def until_stable(stocks: DataFrame) -> DataFrame:
    """Run product-wide passes to convergence, returning stocks with the number of ``passes``."""
    quantities = col("visits")
    # Every three iterations, at least one more row permanently reaches the AMPLE threshold.
    iterations = sequence(lit(1), 3 * size(quantities))
    zero = lit(0).cast("bigint")
    final_state = aggregate(
        iterations, _state(quantities, zero, zero), _fast_forward_passes
    )
    increments_df = (
        _collect_candidate_quantities(stocks)
        .select("product_id", inline(array(final_state)))
        .drop("low")
    )
    passes = zeroifnull("passes").alias("passes")
    return _apply_added_quantity(
        keys.lookup(stocks, increments_df, "product_id"), passes
    ).drop("added")


def _apply_added_quantity(stocks: DataFrame, *extra_cols: Column) -> DataFrame:
    """Increase ``quantity`` by ``added``. A null ``added`` counts as 0; a null quantity stays null."""
    added = when(isnotnull("quantity"), zeroifnull("added"))
    quantity = col("quantity") + added
    return stocks.select(
        *STOCK_KEY, quantity.alias("quantity"), added.alias("added"), *extra_cols
    )


def _collect_candidate_quantities(stocks: DataFrame) -> DataFrame:
    """Collect each product's quantities, in store order, for rows that could trigger a reorder.

    Rows with equal quantity increase together, so only the first few can still be low when they are
    processed: one for each ``SMALL_ORDER`` needed to reach ``AMPLE``. The array size is therefore
    bounded by the shortfall, regardless of the number of stores: with no quantity below -200 it has
    fewer than 1,700 entries.
    """
    max_reorders = ceil((AMPLE - col("quantity").cast("bigint")) / SMALL_ORDER)
    # A row whose max_reorders exceeds the window limit gets its own group, so it is not truncated.
    low_stock_df = stocks.filter(col("quantity") < AMPLE).withColumn(
        "apart",
        when(max_reorders > ordering.WINDOW_GROUP_LIMIT_THRESHOLD, col("store_id")),
    )
    group_keys = ["product_id", "quantity", "apart"]
    quantities = sort_array(collect_list(struct("store_id", "quantity")))["quantity"]
    quantities = quantities.cast("array<bigint>")
    return (
        ordering.top_n_per_group(
            low_stock_df,
            group_keys,
            ["store_id"],
            ordering.WINDOW_GROUP_LIMIT_THRESHOLD,
        )
        .filter(col("position") <= max_reorders)
        .groupBy("product_id")
        .agg(quantities.alias("visits"))
    )


def _run_replenish_pass(quantities: Column, added: Column) -> Column:
    return aggregate(
        quantities, added, lambda acc, quantity: acc + REPLENISH_UNITS(quantity + acc)
    )


def _state(low_quantities: Column, added: Column, passes: Column) -> Column:
    return struct(
        low_quantities.alias("low"), added.alias("added"), passes.alias("passes")
    )


def _fast_forward_passes(state: Column, _: Column) -> Column:
    """Fast-forward over passes in which every low row stays below ``SCARCE``, then run one more.

    Those passes all add the same amount, so the cost does not depend on how negative a quantity is.
    Rows that reach ``AMPLE`` are dropped from the state and not evaluated again.
    """
    added = state["added"]

    def advance_state(low_quantities: Column) -> Column:
        units_per_pass = size(low_quantities).cast("bigint") * LARGE_ORDER
        headroom = greatest(SCARCE - 1 - (array_max(low_quantities) + added), lit(0))

        def run_next_pass(skipped_passes: Column) -> Column:
            total_added = _run_replenish_pass(
                low_quantities, added + skipped_passes * units_per_pass
            )
            return _state(
                low_quantities, total_added, state["passes"] + skipped_passes + 1
            )

        next_state = _evaluate_once(
            call_function("div", headroom, units_per_pass), run_next_pass
        )
        return when(units_per_pass > 0, next_state).otherwise(
            _state(low_quantities, added, state["passes"])
        )

    still_low = _evaluate_once(
        AMPLE - added,
        lambda threshold: F.filter(state["low"], lambda qty: qty < threshold),
    )
    return _evaluate_once(still_low, advance_state)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func``, evaluating ``value`` once. Inside a lambda, Spark re-evaluates every reference."""
    return transform(array(value), func)[0]
