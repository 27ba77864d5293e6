"""Machine learning jobs: forecasts, predictions and recommendations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import (
    categories,
    elasticity,
    forecast,
    lapse,
    price_anomalies,
    recommendations,
    reorder_levels,
    segments,
)
from tallyhouse.plans import defaults
from tallyhouse.sources.warehouse import open_tables


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = defaults.LATEST_YEAR_START.year,
    one_off_factor: int | None = forecast.OUTLIER_FACTOR,
) -> DataFrame:
    """Forecast monthly units per store and category for ``year``, using data from prior years."""
    tables = open_tables(spark, data_dir)
    return forecast.forecast_monthly_demand(
        tables["sales_orders"],
        tables["order_items"],
        tables["products"],
        year,
        one_off_factor,
    )


def customer_lapse_model(
    spark: SparkSession, data_dir: str, *, cutoff: date = defaults.LATEST_YEAR_START
) -> DataFrame:
    """Predict each past buyer's churn probability for the year starting at ``cutoff``."""
    tables = open_tables(spark, data_dir)
    return lapse.predict(tables["customers"], tables["sales_orders"], cutoff)


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = defaults.NEXT_YEAR_START,
    count: int = 4,
) -> DataFrame:
    """Cluster customers by recency, frequency and spend (RFM), as an alternative to fixed tiers."""
    tables = open_tables(spark, data_dir)
    return segments.assign_segments(
        tables["customers"], tables["sales_orders"], tables["order_items"], today, count
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price elasticity per category: the % change in quantity per 1% change in price."""
    tables = open_tables(spark, data_dir)
    return elasticity.estimate_by_category(tables["order_items"], tables["products"])


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = defaults.LATEST_YEAR_START,
    count: int = 10,
) -> DataFrame:
    """Recommend products each customer has not purchased, based on orders before ``cutoff``."""
    tables = open_tables(spark, data_dir)
    return recommendations.recommend(
        tables["customers"],
        tables["sales_orders"],
        tables["order_items"],
        tables["products"],
        cutoff,
        count,
    )


def product_category_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for uncategorized products and for a 20% holdout set for evaluation."""
    return categories.suggest_categories(open_tables(spark, data_dir)["products"])


def reorder_level_tuning(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = defaults.NEXT_YEAR_START,
    service_level: float = reorder_levels.ReorderPolicy.service_level,
    lead_days: int = reorder_levels.ReorderPolicy.lead_days,
    half_life_days: float = reorder_levels.ReorderPolicy.half_life_days,
    cost_per_order: float = reorder_levels.ReorderPolicy.cost_per_order,
    yearly_holding_rate: float = reorder_levels.ReorderPolicy.yearly_holding_rate,
) -> DataFrame:
    """Estimate a reorder point and quantity for each stock row, to replace the fixed thresholds."""
    tables = open_tables(spark, data_dir)
    return reorder_levels.compute_reorder_levels(
        tables["stocks"],
        tables["sales_orders"],
        tables["order_items"],
        tables["restock_requests"],
        tables["products"],
        today,
        reorder_levels.ReorderPolicy(
            service_level,
            lead_days,
            half_life_days,
            cost_per_order,
            yearly_holding_rate,
        ),
    )


def price_change_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = price_anomalies.ANOMALY_THRESHOLD,
) -> DataFrame:
    """Score each price change against its user and category baselines, and flag anomalies."""
    tables = open_tables(spark, data_dir)
    return price_anomalies.flag_anomalies(
        tables["product_updates"], tables["products"], threshold
    )
