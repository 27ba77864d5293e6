"""Forecast one year of monthly demand per store and category.

Individual store-category series are too sparse to show trend or seasonality, so both are estimated
across the whole chain::

    units = series level x chain-wide growth x category's seasonal share for the month
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    create_map,
    explode,
    get,
    greatest,
    least,
    lit,
    make_date,
    percentile_approx,
    sort_array,
    when,
    zeroifnull,
)

from tallyhouse.operators import keys, sales
from tallyhouse.sources.scratch import stage_as_parquet

SERIES_KEY = ["store_id", "category_id"]
# A year's weight in the level halves with each year of age, at most this many times.
NUM_HALVINGS = 6
# Weight of the series' own level; the rest goes to the pooled store and category estimate.
SERIES_WEIGHT = 0.5
# Units sold at which a category's seasonality has the same weight as the chain-wide prior.
SEASON_PRIOR_UNITS = 500
# Fraction of last year's growth that is expected to recur.
TREND_DAMPING = 0.8
# Monthly sales above this multiple of the same month in other years are capped as outliers.
OUTLIER_FACTOR = 8


def forecast_monthly_demand(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    year: int,
    outlier_factor: int | None = OUTLIER_FACTOR,
) -> DataFrame:
    """Return monthly ``forecast_units`` and ``actual_units`` for the twelve months of ``year``.

    Covers each series with sales before ``year``. An ``outlier_factor`` of None disables capping.
    """
    monthly_units = stage_as_parquet(_aggregate_monthly_units(orders, lines, products))
    history = stage_as_parquet(
        _remove_outliers(monthly_units.filter(col("year") < year), year, outlier_factor)
    )
    actuals = monthly_units.filter(col("year") == year)
    return (
        _forecast_yearly_units(history, year)
        .join(_compute_seasonality(history), "category_id")
        .select(*SERIES_KEY, "yearly_units", explode("shares").alias("month", "share"))
        .join(actuals, [*SERIES_KEY, "month"], "left")
        .select(
            *SERIES_KEY,
            make_date(lit(year), "month", lit(1)).alias("month_start"),
            zeroifnull("units").alias("actual_units"),
            (col("yearly_units") * col("share")).alias("forecast_units"),
        )
    )


def _aggregate_monthly_units(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    valid_orders = orders.dropna(subset=["store_id", "order_date"])
    sales_lines = sales.with_categories(lines.filter(col("quantity") > 0), products)
    return (
        sales.join_order_headers(
            sales_lines,
            valid_orders,
            "store_id",
            "order_date",
            line_count=lines.count(),
        )
        .groupBy(
            *SERIES_KEY,
            F.year("order_date").alias("year"),
            F.month("order_date").alias("month"),
        )
        .agg(F.sum("quantity").alias("units"))
    )


def _remove_outliers(
    history: DataFrame, year: int, outlier_factor: int | None
) -> DataFrame:
    """Cap outliers in the history. Window partitions stay small, as a series has one row per month.

    The baseline is the series' second-highest value for that calendar month, or its median if that
    is higher. Recurring peaks are preserved, as are peaks with too little history to have recurred.
    """
    series_window = Window.partitionBy(*SERIES_KEY)
    month_window = Window.partitionBy(*SERIES_KEY, "month")
    units_desc = sort_array(collect_list("units").over(month_window), asc=False)
    baseline = greatest(
        get(units_desc, 1), percentile_approx("units", 0.5).over(series_window)
    )
    month_index = 12 * col("year") + col("month")
    has_two_seasons = F.min(month_index).over(series_window) <= 12 * (year - 2) + col(
        "month"
    )
    upper_bound = when(has_two_seasons, baseline * lit(outlier_factor).cast("bigint"))
    return history.withColumn("units", least("units", upper_bound))


def _forecast_yearly_units(history: DataFrame, year: int) -> DataFrame:
    """Allocate the chain-wide forecast across series, using integer sums for determinism."""
    weight = F.pow(2, greatest(col("year") - (year - 1) + NUM_HALVINGS, lit(0))).cast(
        "bigint"
    )
    weighted = history.withColumn("weighted", col("units") * weight)
    chain_totals = (
        weighted.groupBy("year", "month")
        .agg(F.sum("units"), F.sum("weighted"))
        .collect()
    )
    chain_forecast = _project_annual_total(
        {(past_year, month): units for past_year, month, units, _ in chain_totals}
    )
    chain_level = sum(level for *_, level in chain_totals) or 1

    series_levels = weighted.groupBy(SERIES_KEY).agg(F.sum("weighted").alias("level"))
    category_levels = weighted.groupBy("category_id").agg(
        F.sum("weighted").alias("category_level")
    )
    # Window partitions are small: each store has one row per category here.
    store_share = F.sum("level").over(Window.partitionBy("store_id")) / chain_level
    series_share = col("level") / chain_level
    pooled_share = store_share * col("category_level") / chain_level
    share = SERIES_WEIGHT * series_share + (1 - SERIES_WEIGHT) * pooled_share
    return keys.lookup(series_levels, category_levels, "category_id").select(
        *SERIES_KEY, (share * chain_forecast).alias("yearly_units")
    )


def _project_annual_total(monthly_units: Mapping[tuple[int, int], int]) -> float:
    """Project the latest year's total with a damped trend, given units keyed by (year, month).

    Growth is measured only on months with sales in both years, so a partial year is not mistaken
    for a trend. Steeper growth is damped more heavily.
    """
    last_year = max((year for year, _ in monthly_units), default=0)
    latest = {
        month: units
        for (year, month), units in monthly_units.items()
        if year == last_year
    }
    previous = {
        month: units
        for (year, month), units in monthly_units.items()
        if year == last_year - 1
    }
    common_months = latest.keys() & previous.keys()
    growth = (
        math.log(
            sum(map(latest.get, common_months)) / sum(map(previous.get, common_months))
        )
        if common_months
        else 0
    )
    return sum(latest.values()) * math.exp(TREND_DAMPING * growth / (1 + abs(growth)))


def _compute_seasonality(history: DataFrame) -> DataFrame:
    """Return a map per category from each month to its share of annual units."""
    months = range(1, 13)
    chain_by_month = dict(history.groupBy("month").agg(F.sum("units")).collect())
    chain_units = sum(chain_by_month.values()) + len(months)
    shares = []
    for month in months:
        prior = SEASON_PRIOR_UNITS * (chain_by_month.get(month, 0) + 1) / chain_units
        month_units = F.sum(when(col("month") == month, col("units")).otherwise(0))
        shares += [
            lit(month),
            (month_units + prior) / (F.sum("units") + SEASON_PRIOR_UNITS),
        ]
    return history.groupBy("category_id").agg(create_map(*shares).alias("shares"))
