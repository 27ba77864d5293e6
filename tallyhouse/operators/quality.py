"""Data quality checks for constraints that Parquet tables do not enforce."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.operators import keys


def check_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return every line with its customer, order date and ``reject_reason`` (null if valid)."""
    headers_df = orders.select(
        "order_id", "customer_id", "order_date", lit(True).alias("ordered")
    )
    known_products_df = products.select("product_id", lit(True).alias("listed"))
    reject_reason = (
        when(isnull("ordered"), "unknown order")
        .when(isnull("order_date"), "missing date")
        .when(isnull("listed"), "unknown product")
        .when(isnull("quantity"), "missing quantity")
        .when(isnull("unit_price"), "missing price")
    )
    return (
        lines.join(known_products_df, "product_id", "left")
        .join(headers_df, "order_id", "left")
        .select(
            "order_id",
            "product_id",
            "store_id",
            "quantity",
            "unit_price",
            "customer_id",
            "order_date",
            reject_reason.alias("reject_reason"),
        )
    )


def run_quality_checks(
    *,
    customers: DataFrame,
    staff: DataFrame,
    categories: DataFrame,
    products: DataFrame,
    stocks: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
) -> DataFrame:
    """Return the number of checked rows and violations per check. Nulls are never violations."""
    negative_stock_check = _check_result_struct(
        "stock_negative", count("*"), count_if(col("quantity") < 0)
    )
    results_df = keys.union_by_name(
        _check_foreign_key("order_customer", orders, customers, "customer_id"),
        _check_foreign_key("order_staff", orders, staff, "staff_id"),
        _check_header_line_consistency(orders, lines),
        _check_foreign_key("line_product", lines, products, "product_id"),
        _check_foreign_key("stock_product", stocks, products, "product_id"),
        stocks.agg(negative_stock_check),
        _check_foreign_key("product_category", products, categories, "category_id"),
    )
    return results_df.select("verdict.*")


def _check_foreign_key(
    check_name: str, child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    is_orphan = isnotnull(key) & (col("known") == 0)
    counts_df = keys.count_rows_by_key(key, rows=child_df, known=parent_df)
    return counts_df.agg(
        _check_result_struct(check_name, F.sum("rows"), _count_rows_where(is_orphan))
    )


def _check_header_line_consistency(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Check for empty orders, orphan lines and store mismatches, joining the largest tables once."""
    headers_df = orders.select("order_id", "store_id").toDF("header_id", "header_store")
    line_counts_df = lines.groupBy("order_id", "store_id").agg(count("*").alias("rows"))
    order_count = orders.agg(count("*")).scalar()
    is_store_mismatch = col("store_id") != col("header_store")
    check_results = array(
        _check_result_struct("order_empty", order_count, count_if(isnull("order_id"))),
        _check_result_struct(
            "line_order", F.sum("rows"), _count_rows_where(isnull("header_id"))
        ),
        _check_result_struct(
            "line_store", F.sum("rows"), _count_rows_where(is_store_mismatch)
        ),
    )
    return (
        line_counts_df.join(headers_df, col("order_id") == col("header_id"), "full")
        .agg(check_results.alias("verdicts"))
        .select(explode("verdicts").alias("verdict"))
    )


def _count_rows_where(condition: Column) -> Column:
    return F.sum(when(condition, col("rows")))


def _check_result_struct(
    check_name: str, checked_count: Column, violation_count: Column
) -> Column:
    return struct(
        lit(check_name).alias("check_name"),
        zeroifnull(checked_count).alias("checked_rows"),
        zeroifnull(violation_count).alias("violations"),
    ).alias("verdict")
