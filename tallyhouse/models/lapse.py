"""Predict customer churn, defined as placing no order in the coming year."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    datediff,
    every,
    exp,
    lit,
    log2,
    rint,
    when,
)

from tallyhouse.sources.scratch import pin

FEATURE_COLUMNS = ["idle", "tenure", "orders", "recent_orders"]
# Pseudocount per class in each feature bin; keeps the fit finite on tiny or single-class data.
SMOOTHING = 0.01
# Round coefficients to this many decimals so results do not depend on task completion order.
ROUNDING_DIGITS = 6


def predict(customers: DataFrame, orders: DataFrame, cutoff: date) -> DataFrame:
    """Return each past buyer's ``lapse_probability`` and ``lapsed`` label for the year from ``cutoff``.

    Trains a logistic regression on customer features as of one year before the cutoff, labelled by
    whether the customer then lapsed, and applies it to the features as of the cutoff.
    """
    as_of_date = lit(cutoff)
    probability = _fit(
        _build_customer_features(customers, orders, add_months(as_of_date, -12))
    )
    return _build_customer_features(customers, orders, as_of_date).select(
        "customer_id",
        "past_orders",
        "last_order_date",
        "lapsed",
        probability.alias("lapse_probability"),
    )


def _build_customer_features(
    customers: DataFrame, orders: DataFrame, as_of_date: Column
) -> DataFrame:
    """Build point-in-time features and labels for customers who ordered before ``as_of_date``."""
    order_date = col("order_date")
    is_past = order_date < as_of_date
    order_stats = (
        orders.filter(order_date < add_months(as_of_date, 12))
        .groupBy("customer_id")
        .agg(
            count_if(is_past).alias("past_orders"),
            count_if(is_past & (order_date >= add_months(as_of_date, -12))).alias(
                "recent_orders"
            ),
            F.min(order_date).alias("first_order_date"),
            F.max(when(is_past, order_date)).alias("last_order_date"),
            every(is_past).alias("lapsed"),
        )
        .filter(col("past_orders") > 0)
        .join(customers, "customer_id", "left_semi")
    )
    return order_stats.withColumns(
        {
            "idle": _log_bucket(datediff(as_of_date, "last_order_date") / 30),
            "tenure": _log_bucket(datediff(as_of_date, "first_order_date") / 30),
            "orders": _log_bucket(col("past_orders")),
            "recent_orders": _log_bucket(col("recent_orders")),
        }
    )


def _log_bucket(value: Column) -> Column:
    """Bucket a value on a log scale with two buckets per doubling."""
    return rint(log2(1 + value) * 2) / 2


def _fit(training: DataFrame) -> Column:
    """Fit the model and return the lapse probability as an expression over the feature columns.

    Customers are pre-aggregated into feature bins, so the fit iterates over a few thousand rows
    regardless of the number of customers.
    """
    idle = col("idle")
    terms = [*map(col, FEATURE_COLUMNS), idle * idle, idle * col("orders")]
    lapse_rate = (count_if("lapsed") + SMOOTHING) / (count("*") + 2 * SMOOTHING)
    feature_bins = pin(
        training.groupBy(FEATURE_COLUMNS)
        .agg(lapse_rate.alias("label"), count("*").alias("weight"))
        .withColumn("features", array_to_vector(array(terms)))
    )
    if feature_bins.isEmpty():
        return lit(0.5)
    model = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=1e-3, tol=1e-4
    ).fit(feature_bins)
    log_odds = lit(round(model.intercept, ROUNDING_DIGITS))
    for term, coefficient in zip(terms, model.coefficients, strict=True):
        log_odds += term * round(float(coefficient), ROUNDING_DIGITS)
    return 1 / (1 + exp(-log_odds))
