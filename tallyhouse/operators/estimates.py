"""Approximate aggregations for metrics that tolerate a bounded error.

The sketches are small and are merged across tasks, so no single task needs all of a group's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    year,
)

from tallyhouse.operators import keys, sales

# 2**14 HyperLogLog buckets give a standard error of 0.8%.
HLL_PRECISION_BITS = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def distinct_buyers(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Estimate distinct buyers per category, for each year and overall (period ``all``)."""
    valid_orders = orders.filter(isnotnull("customer_id") & isnotnull("order_date"))
    categorised_lines = sales.with_categories(lines, products)
    purchases = sales.join_order_headers(
        categorised_lines,
        valid_orders,
        "customer_id",
        "order_date",
        line_count=lines.count(),
    )
    yearly_sketches = purchases.groupBy(
        "category_id", year("order_date").alias("year")
    ).agg(
        count("*").alias("line_count"),
        hll_sketch_agg("customer_id", HLL_PRECISION_BITS).alias("sketch"),
    )
    return (
        yearly_sketches.withColumn(
            "period", explode(array(col("year").cast("string"), lit("all")))
        )
        .groupBy("category_id", "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
        )
    )


def approx_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percents: Sequence[int],
    count_as: str,
) -> DataFrame:
    """Return the approximate percentile and exact count of ``value_col`` per group and ``percent``."""
    quantiles = [percent / 100 for percent in percents]
    return (
        df.filter(isnotnull(value_col))
        .groupBy(*group_cols)
        .agg(
            count("*").alias(count_as),
            percentile_approx(value_col, quantiles, PERCENTILE_ACCURACY).alias(
                value_col
            ),
        )
        .withColumn("percent", lit(list(percents)))
        .select(*group_cols, count_as, inline(arrays_zip("percent", value_col)))
        .select(*group_cols, "percent", count_as, value_col)
    )


def find_store_best_sellers(lines: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return the products that appear on at least ``min_percent`` per cent of a store's lines.

    The counts are exact: partial aggregation before the shuffle is as fast as a
    frequent-items sketch and leaves at most one row per store and product.
    """
    valid_lines = lines.select("store_id", "product_id").dropna()
    product_counts = valid_lines.groupBy("store_id", "product_id").agg(
        count("*").alias("line_estimate")
    )
    store_counts = product_counts.groupBy("store_id").agg(
        F.sum("line_estimate").alias("store_lines")
    )
    return (
        keys.lookup(product_counts, store_counts, "store_id")
        .filter(col("line_estimate") * 100 >= col("store_lines") * min_percent)
        .select("store_id", "product_id", "store_lines", "line_estimate")
    )
