"""Recommend products that a customer has not yet purchased.

A product's score is its number of past buyers, boosted if the customer has an affinity for its
category, meaning they buy from it more than the chain's customers do overall.

Products are ranked once per scope (the ``shelf`` column): one category or the whole catalog. If a
customer has purchased n products in a scope, its top ten unpurchased products are within the first
n + 10 ranks. This gives exact top scores at a cost that grows only with the number of purchases.

Most customers need only the first ``RUN_LENGTH`` ranks of a scope. Their candidates are generated,
filtered and reduced to a top N in the partition that holds their purchases. Only the candidates of
high-volume buyers are shuffled.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    bool_and,
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    inline,
    isnotnull,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.operators import keys, ordering, sales
from tallyhouse.sources.scratch import stage_as_parquet

# Products purchased at which a customer's own preferences have the same weight as the global prior.
AFFINITY_PRIOR = 25
GLOBAL_SCOPE = "everything"
# Deep searches of a ranking are split into chunks of this many ranks and distributed across tasks.
RUN_LENGTH = 1024


def recommend(
    customers: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    cutoff: date,
    count: int = 10,
) -> DataFrame:
    """Recommend ``count`` products per past buyer, flagging those ``bought_later`` within a year."""
    purchases = stage_as_parquet(
        _get_purchases(customers, orders, lines, products, cutoff)
    )
    past_purchases = purchases.filter("bought_before")
    affinities = stage_as_parquet(
        _compute_affinities(past_purchases)
        .withColumn("depth", col("owned") + count)
        .drop("owned")
    )
    rankings = stage_as_parquet(
        _rank_by_popularity(past_purchases).select(
            "shelf", "place", "product_id", "buyers"
        )
    )
    purchase_counts = keys.count_rows_by_key("customer_id", size=purchases)
    large_buyers = stage_as_parquet(
        purchase_counts.filter(col("size") + count > RUN_LENGTH)
    )

    def split_by_buyer_size(df: DataFrame) -> list[DataFrame]:
        return [
            df.join(large_buyers, "customer_id", how)
            for how in ("left_anti", "left_semi")
        ]

    small_affinities, large_affinities = split_by_buyer_size(affinities)
    small_purchases, large_purchases = split_by_buyer_size(purchases)
    row_count = (
        purchases.count() + affinities.agg(zeroifnull(F.sum("depth"))).first()[0]
    )
    recommendations = _top_unpurchased(
        _with_shallow_candidates(
            small_purchases, small_affinities, rankings, row_count
        ),
        count,
    )
    if large_buyers.isEmpty():
        return recommendations
    return recommendations.union(
        _top_unpurchased(
            _with_deep_candidates(large_purchases, large_affinities, rankings), count
        )
    )


def _get_purchases(
    customers: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Return customer-product pairs, flagged as bought before the cutoff, in the next year, or both."""
    headers = (
        orders.filter(col("order_date") < add_months(lit(cutoff), 12))
        .select(
            "order_id", "customer_id", (col("order_date") < cutoff).alias("is_past")
        )
        .join(customers, "customer_id", "left_semi")
    )
    catalog = sales.build_product_lookup(products, "category_id")
    sales_lines = lines.filter(col("quantity") > 0).join(catalog, "product_id")
    line_count = lines.count()
    customer_lines = sales.join_order_headers(
        sales_lines, headers, "customer_id", "is_past", line_count=line_count
    )
    return (
        keys.spread(customer_lines, line_count, "customer_id", "product_id")
        .groupBy("customer_id", "product_id", "category_id")
        .agg(
            bool_or("is_past").alias("bought_before"),
            (~bool_and("is_past")).alias("bought_later"),
        )
    )


def _rank_by_popularity(past_purchases: DataFrame) -> DataFrame:
    """Rank products by number of ``buyers``, per category and globally, in the ``place`` column."""
    scopes = array_compact(array(lit(GLOBAL_SCOPE), col("category_id").cast("string")))
    popularity = (
        past_purchases.groupBy("product_id", "category_id")
        .agg(F.count("*").alias("buyers"))
        .select(explode(scopes).alias("shelf"), "product_id", "buyers")
    )
    ordered = ordering.range_partition_and_sort(
        popularity, "shelf", desc("buyers"), "product_id"
    )
    return ordering.with_row_number(ordered, ["shelf"], "place")


def _compute_affinities(past_purchases: DataFrame) -> DataFrame:
    """Return the scopes to search per customer, each with an ``owned`` count and a score ``boost``."""
    total_purchases = past_purchases.agg(F.count("*")).scalar()
    category_shares = past_purchases.groupBy("category_id").agg(
        F.count("*").alias("share")
    )
    category_shares = category_shares.withColumn(
        "share", col("share") / total_purchases
    )
    customer_counts = past_purchases.groupBy("customer_id", "category_id").agg(
        F.count("*").alias("owned")
    )
    # Window partitions are small: each customer has one row per category here.
    customer_window = Window.partitionBy("customer_id")
    excess_purchases = col("owned") - col("total") * col("share")
    ranked = (
        keys.lookup(customer_counts, category_shares, "category_id")
        .withColumn("total", F.sum("owned").over(customer_window))
        .withColumn("rank", row_number().over(customer_window.orderBy("category_id")))
    )
    boost = 1 + excess_purchases / (col("share") * (AFFINITY_PRIOR + col("total")))
    global_affinity = _affinity_struct(lit(GLOBAL_SCOPE), "total", lit(1.0))
    category_affinity = _affinity_struct(
        col("category_id").cast("string"), "owned", boost
    )
    affinities = array(
        when(col("rank") == 1, global_affinity),
        when(excess_purchases > 0, category_affinity),
    )
    return ranked.select("customer_id", inline(array_compact(affinities)))


def _affinity_struct(scope: Column, count_col: str, boost: Column) -> Column:
    return struct(
        scope.alias("shelf"), col(count_col).alias("owned"), boost.alias("boost")
    )


def _with_shallow_candidates(
    purchases: DataFrame, affinities: DataFrame, rankings: DataFrame, row_count: int
) -> DataFrame:
    """Return purchases and scored candidates, partitioned by customer, for single-chunk searches."""
    # Stage the top ranks separately so Spark can tell whether they are small enough to broadcast.
    top_ranked = stage_as_parquet(rankings.filter(col("place") <= RUN_LENGTH))
    # Purchase rows have a null scope and never match; their product id salts the join key to avoid skew.
    ranks = coalesce(sequence(lit(1), "depth"), array("product_id"))
    return (
        keys.spread(keys.union_by_name(affinities, purchases), row_count, "customer_id")
        .withColumn("place", explode(ranks))
        .join(
            top_ranked.withColumnRenamed("product_id", "offered"),
            ["shelf", "place"],
            "left",
        )
        .withColumns(
            {
                "product_id": coalesce("product_id", "offered"),
                "score": _candidate_score(),
            }
        )
    )


def _with_deep_candidates(
    purchases: DataFrame, affinities: DataFrame, rankings: DataFrame
) -> DataFrame:
    """Return purchases and scored candidates for any depth, splitting each customer across tasks."""
    depth = col("depth")
    row_count = purchases.count() + affinities.agg(zeroifnull(F.sum(depth))).first()[0]
    chunks = affinities.withColumn(
        "run", explode(sequence(lit(1), depth, lit(RUN_LENGTH)))
    )
    chunk_end = least(col("run") + RUN_LENGTH - 1, depth)
    # Force a sort-merge join: Spark estimates size before the explode and might broadcast too many rows.
    candidates = (
        keys.spread(chunks, row_count, "customer_id", "run")
        .withColumn("place", explode(sequence("run", chunk_end)))
        .join(rankings.hint("merge"), ["shelf", "place"])
        .select("customer_id", "product_id", _candidate_score().alias("score"))
    )
    return keys.spread(
        keys.union_by_name(candidates, purchases),
        row_count,
        "customer_id",
        "product_id",
    )


def _candidate_score() -> Column:
    return col("buyers") * col("boost")


def _top_unpurchased(candidates_and_purchases: DataFrame, count: int) -> DataFrame:
    """Return each customer's top ``count`` candidates, excluding products already purchased."""
    unpurchased = (
        candidates_and_purchases.groupBy("customer_id", "product_id")
        .agg(
            F.max("score").alias("score"),
            count_if("bought_before").alias("owned"),
            (count_if("bought_later") > 0).alias("bought_later"),
        )
        .filter(isnotnull("score") & (col("owned") == 0))
    )
    sort_order = [desc("score"), "product_id"]
    return ordering.top_n_per_group(
        unpurchased, ["customer_id"], sort_order, count
    ).select("customer_id", "position", "product_id", "bought_later")
