"""Staff jobs: sales totals and bonuses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import staff
from tallyhouse.operators.keys import resolve_report_keys
from tallyhouse.plans import defaults
from tallyhouse.sources.warehouse import open_tables


def staff_year_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = defaults.SALES_YEAR,
    staff_id: int | None = None,
) -> DataFrame:
    """Compute total sales in a calendar year for one or all staff members."""
    tables = open_tables(spark, data_dir)
    staff_keys = resolve_report_keys(tables["staff"], staff_id=staff_id)
    return staff.compute_year_sales(
        staff_keys, tables["sales_orders"], tables["order_items"], year
    )


def staff_bonus_period(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = defaults.PERIOD_START,
    end: date = defaults.PERIOD_END,
) -> DataFrame:
    """Compute the bonus rate and amount for staff with sales from ``start`` to ``end``."""
    tables = open_tables(spark, data_dir)
    return staff.compute_period_bonuses(
        tables["sales_orders"], tables["order_items"], start, end
    )


def staff_bonus_quarter(
    spark: SparkSession, data_dir: str, *, today: date = defaults.BONUS_DATE
) -> DataFrame:
    """Compute bonuses for the quarter containing ``today``, including staff with no sales."""
    tables = open_tables(spark, data_dir)
    return staff.compute_quarter_bonuses(
        tables["staff"], tables["sales_orders"], tables["order_items"], today
    )


def staff_bonus_all_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both bonus schemes for every past quarter, and rank staff within each quarter."""
    tables = open_tables(spark, data_dir)
    return staff.compute_bonus_history(
        tables["staff"], tables["sales_orders"], tables["order_items"]
    )
