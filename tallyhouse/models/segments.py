"""Segment customers by recency, order count and spend (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    datediff,
    greatest,
    lit,
    ln,
    log1p,
    stddev_pop,
    struct,
)

from tallyhouse.functions import money
from tallyhouse.operators import sales
from tallyhouse.sources.scratch import pin

SEED = 7


def assign_segments(
    customers: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    as_of_date: date,
    num_segments: int = 4,
) -> DataFrame:
    """Cluster buyers before ``as_of_date`` with k-means; ``segment`` increases with mean spend."""
    profiles = pin(_build_customer_profiles(customers, orders, lines, as_of_date))
    features = _standardize_features(profiles)
    if not features:
        return profiles.withColumn("segment", lit(1))
    vectorized = profiles.withColumn("features", array_to_vector(array(features)))
    clustered = (
        KMeans(k=num_segments, seed=SEED, maxIter=50, tol=0.01)
        .fit(vectorized)
        .transform(vectorized)
    )
    clusters = (
        clustered.groupBy("prediction").agg(avg("total_spent").alias("spend")).collect()
    )
    ids_by_spend = [
        row.prediction
        for row in sorted(clusters, key=lambda c: (c.spend, c.prediction))
    ]
    segment = array_position(lit(ids_by_spend), col("prediction")).cast("int")
    return clustered.select(*profiles.columns, segment.alias("segment"))


def _build_customer_profiles(
    customers: DataFrame, orders: DataFrame, lines: DataFrame, as_of_date: date
) -> DataFrame:
    past_orders = orders.filter(col("order_date") < as_of_date)
    return (
        sales.with_order_totals(past_orders, lines.filter(money.has_amount()))
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of_date), F.max("order_date")).alias("recency_days"),
            count("*").alias("order_count"),
            money.total("order_total").alias("total_spent"),
        )
        .join(customers, "customer_id", "left_semi")
        # Sort for reproducibility: k-means samples its initial centroids by row position.
        .sortWithinPartitions("customer_id")
    )


def _standardize_features(profiles: DataFrame) -> list[Column]:
    """Return the non-constant features, each scaled to zero mean and unit variance."""
    features = [
        col("recency_days").cast("double"),
        ln("order_count"),
        log1p(greatest("total_spent", lit(0))),
    ]
    stat_exprs = [struct(F.min(c) < F.max(c), avg(c), stddev_pop(c)) for c in features]
    stats = profiles.agg(*stat_exprs).first()
    return [
        (feature - mean) / stddev
        for feature, (has_variance, mean, stddev) in zip(features, stats, strict=True)
        if has_variance
    ]
