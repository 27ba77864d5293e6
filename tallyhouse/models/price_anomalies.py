"""Detect anomalous price changes that are likely to be errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    greatest,
    grouping_id,
    isnotnull,
    lit,
    ln,
    percentile_approx,
    struct,
    when,
)

from tallyhouse.operators import logs, ordering
from tallyhouse.sources.scratch import stage_as_parquet

PEER_GROUP_KEY = ["category_id", "changed_by"]
# Absolute robust z-score above which a change is flagged as suspicious.
ANOMALY_THRESHOLD = 6.0
# Number of changes at which a group's own statistics have the same weight as its parent's.
PRIOR_CHANGES = 5
# Interquartile range of a normal distribution, in standard deviations.
IQR_PER_SIGMA = 1.349
# Floor on the spread, so a 1-2% deviation is not flagged even if all other changes were identical.
MIN_SPREAD = 0.02


def flag_anomalies(
    updates: DataFrame, products: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return every price assignment with a ``score``, and a ``reason`` if it is ``suspicious``.

    The score is a robust z-score of the log price ratio against the baseline for that user and
    category. The baseline uses medians and quartiles so that outliers do not skew it. Changing a
    price to null or a non-positive value is always suspicious. The next price is then compared
    with the product's last positive price, falling back to the catalog list price.
    """
    old_price = col("old_price")
    new_price = col("new_price")
    history = logs.extract_price_assignments(updates)
    history = ordering.range_partition_and_sort(
        history, "product_id", "change_date", "update_id"
    )
    positive_price = coalesce(
        _positive_or_null(new_price), _positive_or_null(old_price)
    )
    reference_price = coalesce(
        _positive_or_null(old_price),
        "last_positive",
        _positive_or_null(col("list_price")),
    )
    changes = stage_as_parquet(
        ordering.with_previous_value(
            history, ["product_id"], positive_price, "last_positive"
        )
        .join(
            products.select("product_id", "category_id", "list_price"),
            "product_id",
            "left",
        )
        .withColumn(
            "step",
            when(
                reference_price != new_price,
                ln(_positive_or_null(new_price)) - ln(reference_price),
            ),
        )
    )
    score = (col("step") - col("usual.centre")) / col("usual.spread")
    reason = (
        when(new_price.isNull() & old_price.isNotNull(), "price blanked")
        .when((new_price <= 0) & ~new_price.eqNullSafe(old_price), "price not positive")
        .when(score > threshold, "unusual rise")
        .when(score < -threshold, "unusual cut")
    )
    return _with_expected_change(changes).select(
        "update_id",
        "product_id",
        *PEER_GROUP_KEY,
        "change_date",
        "old_price",
        "new_price",
        score.alias("score"),
        reason.isNotNull().alias("suspicious"),
        reason.alias("reason"),
    )


def _positive_or_null(price: Column) -> Column:
    return when(price > 0, price)


def _with_expected_change(changes: DataFrame) -> DataFrame:
    """Add the ``usual`` baseline: chain-wide statistics blended with the category's, then the user's."""
    quartiles = percentile_approx("step", [0.25, 0.5, 0.75])
    spread = greatest((quartiles[2] - quartiles[0]) / IQR_PER_SIGMA, lit(MIN_SPREAD))
    baselines = stage_as_parquet(
        changes.filter(isnotnull("step"))
        .rollup(PEER_GROUP_KEY)
        .agg(
            (len(PEER_GROUP_KEY) - bit_count(grouping_id())).alias("depth"),
            count("*").alias("changes"),
            struct(quartiles[1].alias("centre"), spread.alias("spread")).alias("norm"),
        )
    )
    group_stats = col("norm")
    parent_stats = col("usual")
    group_weight = col("changes") / (col("changes") + PRIOR_CHANGES)
    blended_stats = struct(
        (
            parent_stats["centre"]
            + group_weight * (group_stats["centre"] - parent_stats["centre"])
        ).alias("centre"),
        (
            parent_stats["spread"]
            * F.pow(group_stats["spread"] / parent_stats["spread"], group_weight)
        ).alias("spread"),
    )
    result = changes.withColumn(
        "usual", baselines.filter(col("depth") == 0).select("norm").scalar()
    )
    for depth in range(1, len(PEER_GROUP_KEY) + 1):
        group_key = struct(*PEER_GROUP_KEY[:depth]).alias("group")
        group_baselines = baselines.filter(col("depth") == depth).select(
            group_key, "norm", "changes"
        )
        result = (
            result.select("*", group_key)
            .join(group_baselines, "group", "left")
            .withColumn(
                "usual",
                when(group_stats.isNull(), parent_stats).otherwise(blended_stats),
            )
            .drop("group", "norm", "changes")
        )
    return result
