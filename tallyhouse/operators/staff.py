"""Staff sales totals and bonuses."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    desc,
    isnotnull,
    lit,
    trunc,
    when,
)

from tallyhouse.functions import dates, money, rules
from tallyhouse.functions.ladder import BandLookup
from tallyhouse.operators import feeds, keys, ordering, sales
from tallyhouse.sources.scratch import pin

QUARTER_KEY = ["staff_id", "quarter_start"]


def compute_period_sales(
    orders: DataFrame, lines: DataFrame, start: date, end: date
) -> DataFrame:
    """Compute ``total_sales`` per ``staff_id`` in an inclusive period; null ids form one group."""
    period_orders = orders.filter(dates.in_date_range("order_date", start, end))
    return (
        sales.join_order_headers(lines, period_orders, "staff_id")
        .groupBy("staff_id")
        .agg(money.sum_line_amounts().alias("total_sales"))
    )


def compute_year_sales(
    staff_ids: DataFrame, orders: DataFrame, lines: DataFrame, year: int
) -> DataFrame:
    """Compute the year's sales for ``staff_ids``; total and message are null without sales."""
    totals = compute_period_sales(orders, lines, date(year, 1, 1), date(year, 12, 31))
    message = concat(
        lit("Staff "), "staff_id", lit(f" Total Sales in {year}: "), "total_sales"
    )
    return staff_ids.join(totals, "staff_id", "left").select(
        "staff_id", lit(year).alias("year"), "total_sales", message.alias("message")
    )


def compute_period_bonuses(
    orders: DataFrame,
    lines: DataFrame,
    start: date,
    end: date,
    rates: BandLookup = rules.PERIOD_BONUS_RATE,
) -> DataFrame:
    """Compute the bonus rate and amount for each staff member with sales in the period."""
    return compute_period_sales(orders, lines, start, end).withColumns(
        {
            "bonus_rate": rates("total_sales"),
            "bonus_amount": rules.bonus("total_sales", rates),
        }
    )


def compute_quarter_bonuses(
    staff: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    today: date,
    rates: BandLookup = rules.QUARTER_BONUS_RATE,
) -> DataFrame:
    """Compute each staff member's bonus for the quarter of ``today``; null if they had no sales."""
    totals = compute_period_sales(orders, lines, *dates.get_quarter_bounds(today))
    return staff.join(totals, "staff_id", "left").select(
        "staff_id",
        "staff_name",
        "total_sales",
        rules.bonus("total_sales", rates).alias("bonus"),
    )


def compute_bonus_history(
    staff: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compute period and quarter bonuses and sales rank per staff member and quarter with sales."""
    priced_orders = sales.with_order_totals(orders, lines.filter(money.has_amount()))
    totals = _aggregate_by_quarter(priced_orders, "order_total").join(
        staff, "staff_id", "left_semi"
    )
    sorted_totals = ordering.range_partition_and_sort(
        totals, "quarter_start", desc("total_sales"), "staff_id"
    )
    sorted_totals = ordering.with_row_number(
        sorted_totals, ["quarter_start"], "in_quarter"
    )
    sorted_totals = ordering.with_row_number(
        sorted_totals, ["quarter_start", "total_sales"], "among_equals"
    )
    return sorted_totals.select(
        *QUARTER_KEY,
        "total_sales",
        rules.bonus("total_sales", rules.PERIOD_BONUS_RATE).alias("period_bonus"),
        rules.bonus("total_sales", rules.QUARTER_BONUS_RATE).alias("quarter_bonus"),
        (col("in_quarter") - col("among_equals") + 1).alias("sales_rank"),
    )


class SalesCreditResult(NamedTuple):
    """The output of one batch: updated bonus rows, new headers and amounts awaiting a header."""

    bonuses: DataFrame
    sellers: DataFrame
    early: DataFrame


def credit_sales(
    bonuses: DataFrame,
    sellers: DataFrame,
    pending_amounts: DataFrame,
    batch: DataFrame,
    rates: BandLookup = rules.QUARTER_BONUS_RATE,
) -> SalesCreditResult:
    """Credit a ``batch`` of headers and lines, distinguished by ``is_header``, to their sellers.

    New lines are matched to the headers in ``sellers``, and new headers to ``pending_amounts``, the
    per-order sums of lines that arrived before their header. Both tables are append-only and read
    only within the batch's id range, so a line whose header never arrives adds no cost to later
    batches.
    """
    id_range_filter = feeds.build_id_range_filter(batch, "order_id")
    stored_state = keys.union_by_name(
        sellers.withColumn("was_known", lit(True)), pending_amounts
    ).filter(id_range_filter)
    orders = pin(
        keys.union_by_name(batch, stored_state)
        .groupBy("order_id")
        .agg(
            money.sum_line_amounts().alias("amount"),
            money.total("amount").alias("waiting"),
            F.max("is_header").alias("has_come"),
            (count("was_known") > 0).alias("was_known"),
            F.max("staff_id").alias("staff_id"),
            F.max("order_date").alias("order_date"),
        )
        .filter(isnotnull("has_come"))
    )
    is_new_header = col("has_come") & ~col("was_known")
    matched_amount = when(is_new_header, col("waiting"))
    order_credits = orders.withColumn(
        "due", coalesce(col("amount") + matched_amount, "amount", matched_amount)
    )
    updated_bonuses = (
        feeds.union_with_stored(
            _aggregate_by_quarter(order_credits.dropna(subset="due"), "due"),
            bonuses,
            QUARTER_KEY,
        )
        .groupBy(QUARTER_KEY)
        .agg(money.total("total_sales").alias("total_sales"))
        .withColumn("bonus", rules.bonus("total_sales", rates))
    )
    return SalesCreditResult(
        updated_bonuses,
        orders.filter(is_new_header),
        orders.filter("NOT (has_come OR was_known)"),
    )


def _aggregate_by_quarter(orders: DataFrame, amount_column: str) -> DataFrame:
    return (
        orders.filter(col("staff_id").isNotNull() & col("order_date").isNotNull())
        .groupBy("staff_id", trunc("order_date", "quarter").alias("quarter_start"))
        .agg(money.total(amount_column).alias("total_sales"))
    )
