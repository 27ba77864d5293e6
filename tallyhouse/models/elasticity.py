"""Estimate price elasticity of demand from order line quantities and unit prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, ln, regr_sxx, regr_sxy, try_divide, when

from tallyhouse.operators import sales


def estimate_by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Regress log quantity on log price per category, using OLS with product fixed effects.

    The slope is a ratio of per-product centred sums, computed in a single pass over the lines. It
    is null for categories in which no product was sold at more than one price.
    """
    log_quantity = ln("quantity")
    log_price = ln("unit_price")
    price_varies = F.min("unit_price") < F.max("unit_price")
    product_stats = (
        lines.filter((col("quantity") > 0) & (col("unit_price") > 0))
        .groupBy("product_id")
        .agg(
            count("*").alias("lines"),
            when(price_varies, regr_sxy(log_quantity, log_price)).alias("xy"),
            when(price_varies, regr_sxx(log_quantity, log_price)).alias("xx"),
        )
    )
    return (
        sales.with_categories(product_stats, products)
        .groupBy("category_id")
        .agg(
            F.sum("lines").alias("line_count"),
            count("*").alias("product_count"),
            try_divide(F.sum("xy"), F.sum("xx")).alias("elasticity"),
        )
    )
