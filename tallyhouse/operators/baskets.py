"""Market basket analysis: product co-occurrence and frequent itemsets.

An order contains a product if it has a line for it with a positive quantity. A regular order has at
most ``basket_limit`` products, so generating its pairs has a bounded cost per line. Larger ones are
bulk orders, which each analysis handles separately. The limit never affects the results.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_xor,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.errors import InvalidOption
from tallyhouse.operators import keys, ordering
from tallyhouse.sources.scratch import stage_as_parquet

MAX_BASKET_SIZE = 256

# An itemset is stored as its highest product id (last) and a sorted array of the other ids (stem).
_ITEMSET_KEY = ["stem", "last"]
_EXTENSION_KEY = [*_ITEMSET_KEY, "next"]


class _OrderProducts(NamedTuple):
    """Distinct (order, product) pairs and their summary statistics.

    In ``rows``, ``size`` is set only for bulk orders. ``partners``, the number of other products in
    the order, is set only for regular orders.
    """

    rows: DataFrame
    order_count: int
    has_bulk: bool


def bought_together(
    lines: DataFrame, limit: int = 5, basket_limit: int = MAX_BASKET_SIZE
) -> DataFrame:
    """Return each product's top ``limit`` co-purchases by shared orders; ties go to the lowest id."""
    order_products, order_count, has_bulk = _build_order_products(lines, basket_limit)
    product_stats = stage_as_parquet(
        order_products.groupBy("product_id").agg(
            count("*").alias("holders"), F.sum("partners").alias("meetings")
        )
    )
    pairs = _count_pairs(order_products.filter(col("partners") > 0), product_stats)
    if has_bulk:
        pairs = _merge_bulk_order_pairs(
            pairs, order_products.filter(isnotnull("size")), limit
        )

    support = product_stats.select("product_id", "holders")
    top_pairs = _top_pairs(pairs, "product_id", limit).join(support, "product_id")
    confidence = col("shared_orders") / col("holders")
    return top_pairs.join(
        support.toDF("other_id", "other_holders"), "other_id", "left"
    ).select(
        "product_id",
        "position",
        "other_id",
        "shared_orders",
        confidence.alias("confidence"),
        (confidence / (col("other_holders") / order_count)).alias("lift"),
    )


def find_frequent_itemsets(
    lines: DataFrame, min_orders: int = 20, basket_limit: int = MAX_BASKET_SIZE
) -> DataFrame:
    """Return all itemsets of two or more products that occur in at least ``min_orders`` orders.

    Itemsets grow by one product per pass. A *basket* lists the products in an order that extend one
    prefix (``stem``) to a frequent itemset, and each pair of them is a candidate for the next pass.
    Identical baskets are merged into one with a ``weight``. Lists longer than ``basket_limit`` stay
    as rows instead of being collected into arrays.
    """
    if min_orders < 1:
        raise InvalidOption("min_orders must be at least 1.")
    order_products, _, has_bulk = _build_order_products(lines, basket_limit)
    frequent_items = keys.count_rows_by_key(
        "product_id", holders=order_products
    ).filter(col("holders") >= min_orders)
    occurrences = keys.lookup(
        order_products, frequent_items, "product_id", "left_semi"
    ).select(
        "order_id",
        "size",
        lit(1).cast("bigint").alias("weight"),
        array().cast("array<bigint>").alias("stem"),
        col("product_id").alias("last"),
    )
    levels = []
    while not levels or not levels[-1].isEmpty():
        if has_bulk:
            occurrences, oversized = _split_by_basket_size(
                stage_as_parquet(occurrences), basket_limit
            )
            has_bulk = not oversized.isEmpty()
        candidates = _extend_baskets(occurrences)
        if has_bulk:
            candidates = _extend_bulk_orders(oversized, candidates, min_orders)
        support = candidates.groupBy(_EXTENSION_KEY).agg(
            F.sum("weight").alias("order_count")
        )
        levels.append(
            stage_as_parquet(support.filter(col("order_count") >= min_orders))
        )
        next_itemset_cols = {
            "stem": array_append("stem", col("last")),
            "last": col("next"),
        }
        frequent = candidates.join(levels[-1], _EXTENSION_KEY, "left_semi")
        occurrences = frequent.withColumns(next_itemset_cols).select(
            occurrences.columns
        )
    product_ids = concat("stem", array("last", "next"))
    return keys.union_by_name(*levels).select(
        product_ids.alias("product_ids"),
        F.size(product_ids).alias("set_size"),
        "order_count",
    )


def _build_order_products(lines: DataFrame, basket_limit: int) -> _OrderProducts:
    valid_lines = lines.filter(isnotnull("product_id") & (col("quantity") > 0))
    repartitioned = keys.spread(
        valid_lines.select("order_id", "product_id"), lines.count(), "order_id"
    )
    # After deduplication, an order has at most one row per product, however many lines it has.
    order_window = Window.partitionBy("order_id")
    order_products = stage_as_parquet(
        repartitioned.distinct().select(
            "*",
            count("*").over(order_window).alias("size"),
            (col("product_id") == F.min("product_id").over(order_window)).alias(
                "opens_order"
            ),
        )
    )
    size = col("size")
    order_count, max_size = order_products.agg(
        count_if("opens_order"), zeroifnull(F.max(size))
    ).first()
    rows = order_products.select(
        "order_id",
        "product_id",
        when(size > basket_limit, size).alias("size"),
        when(size <= basket_limit, size - 1).alias("partners"),
    )
    return _OrderProducts(rows, order_count, max_size > basket_limit)


def _split_by_basket_size(
    occurrences: DataFrame, basket_limit: int
) -> tuple[DataFrame, DataFrame]:
    """Split occurrences into those within ``basket_limit`` and the rest, which shrink each pass."""
    key = ["order_id", "stem"]
    basket_sizes = occurrences.filter(isnotnull("size")).groupBy(key).count()
    oversized_keys = stage_as_parquet(basket_sizes.filter(col("count") > basket_limit))
    return occurrences.join(oversized_keys, key, "left_anti"), occurrences.join(
        oversized_keys, key, "left_semi"
    )


def _extend_baskets(occurrences: DataFrame) -> DataFrame:
    """Extend each itemset with every ``next`` product in its basket.

    Identical baskets are merged and represented by their lowest order id.
    """
    baskets = stage_as_parquet(
        occurrences.groupBy("order_id", "stem", "weight")
        .agg(sort_array(collect_list("last")).alias("ids"))
        .filter(F.size("ids") > 1)
        .groupBy("stem", "ids")
        .agg(F.min("order_id").alias("order_id"), F.sum("weight").alias("weight"))
    )
    return _explode_pairs(baskets, "last", "next").withColumn(
        "size", lit(None).cast("bigint")
    )


def _extend_bulk_orders(
    oversized: DataFrame, basket_candidates: DataFrame, min_orders: int
) -> DataFrame:
    """Return all potentially frequent extensions, without expanding an itemset's largest bulk orders.

    Fewer than ``min_orders`` orders are deferred, so a frequent extension always occurs in another
    order. The deferred orders are then probed only for extensions that they could make frequent.
    """
    max_deferred = min(min_orders - 1, ordering.WINDOW_GROUP_LIMIT_THRESHOLD)
    deferred = stage_as_parquet(
        ordering.top_n_per_group(
            oversized, _ITEMSET_KEY, [desc("size"), "order_id"], max_deferred
        )
    )
    next_items = oversized.select("order_id", "stem", col("last").alias("next"))
    to_expand = oversized.join(deferred, ["order_id", *_ITEMSET_KEY], "left_anti")
    candidates = basket_candidates.unionByName(
        to_expand.join(next_items, ["order_id", "stem"]).filter(
            col("last") < col("next")
        )
    )

    deferred_counts = deferred.groupBy(_ITEMSET_KEY).agg(count("*").alias("chances"))
    viable_keys = stage_as_parquet(
        keys.lookup(
            candidates.groupBy(_EXTENSION_KEY).agg(F.sum("weight").alias("count")),
            deferred_counts,
            _ITEMSET_KEY,
        )
        .filter(col("count") + zeroifnull("chances") >= min_orders)
        .select(_EXTENSION_KEY)
    )
    deferred_matches = viable_keys.join(deferred, _ITEMSET_KEY).join(
        next_items, ["order_id", "stem", "next"], "left_semi"
    )
    return stage_as_parquet(
        keys.union_by_name(
            candidates.join(viable_keys, _EXTENSION_KEY, "left_semi"), deferred_matches
        )
    )


def _explode_pairs(baskets: DataFrame, low_col: str, high_col: str) -> DataFrame:
    """Explode each row's ascending ``ids`` into all pairs, keeping the other columns."""
    other_cols = baskets.drop("ids").columns
    higher_ids = F.slice("ids", col("index") + 2, F.size("ids"))
    exploded = baskets.select("*", posexplode("ids").alias("index", low_col))
    return exploded.select(*other_cols, low_col, explode(higher_ids).alias(high_col))


def _count_pairs(order_products: DataFrame, product_stats: DataFrame) -> DataFrame:
    """Count ``shared_orders`` for all product pairs in regular orders, in both directions.

    One task counts all of a product's co-occurrences (``meetings``), so it can apply the top-N limit
    locally. Products with too many for one task are salted across several buckets (``lanes``).
    """
    total_cooccurrences = product_stats.agg(zeroifnull(F.sum("meetings"))).first()[0]
    baskets = keys.spread(
        order_products.select("order_id", "product_id"),
        order_products.count(),
        "order_id",
    )
    other_products = baskets.toDF("order_id", "other_id").hint("merge")
    # Each skewed product fills at least one task, so the broadcast has fewer rows than there are tasks.
    skewed_products = product_stats.filter(col("meetings") > keys.ROWS_PER_TASK).select(
        "product_id", ceil(col("meetings") / keys.ROWS_PER_TASK).alias("lanes")
    )
    salt = zeroifnull(pmod(xxhash64("other_id"), "lanes"))
    cooccurrences = (
        baskets.join(other_products, "order_id")
        .filter(col("product_id") != col("other_id"))
        .join(broadcast(skewed_products), "product_id", "left")
        .select("product_id", salt.alias("lane"), "other_id")
    )
    return (
        keys.spread(cooccurrences, total_cooccurrences, "product_id", "lane")
        .groupBy("product_id", "lane", "other_id")
        .agg(count("*").alias("shared_orders"))
        .drop("lane")
    )


def _top_pairs(pairs: DataFrame, key: str, limit: int) -> DataFrame:
    return ordering.top_n_per_group(
        pairs, [key], [desc("shared_orders"), "other_id"], limit
    )


def _lowest_product_ids(df: DataFrame, key: str, limit: int) -> DataFrame:
    lowest = ordering.top_n_per_group(df, [key], ["product_id"], limit)
    return lowest.select(key, col("product_id").alias("other_id"))


def _merge_bulk_order_pairs(
    regular_pairs: DataFrame, bulk_rows: DataFrame, limit: int
) -> DataFrame:
    """Add bulk order counts to ``regular_pairs``, plus any other pairs that can reach the top N.

    Products in exactly the same bulk orders form a cohort, grouped by a 128-bit digest of those
    orders and identified by its lowest product id. Its members have identical bulk order counts, so
    cohorts are compared instead of individual products.
    """
    digest = [bit_xor(xxhash64(lit(seed), "order_id")) for seed in (1, 2)]
    product_stats = bulk_rows.groupBy("product_id").agg(
        struct(*digest).alias("digest"),
        count("*").alias("orders"),
        F.max(struct("size", "order_id"))["order_id"].alias("largest"),
    )
    cohort_ids = product_stats.groupBy("digest").agg(
        F.min("product_id").alias("cohort")
    )
    cohort_members = stage_as_parquet(
        keys.lookup(product_stats, cohort_ids, "digest", "inner").drop("digest")
    )
    top_cohort_pairs = _top_bulk_pairs_per_cohort(cohort_members, bulk_rows, limit + 1)
    bulk_pairs = keys.lookup(cohort_members, top_cohort_pairs, "cohort", "inner")
    return (
        keys.union_by_name(
            _add_bulk_order_counts(
                stage_as_parquet(regular_pairs), cohort_members, bulk_rows
            ),
            bulk_pairs,
        )
        .filter(col("product_id") != col("other_id"))
        .groupBy("product_id", "other_id")
        .agg(F.max("shared_orders").alias("shared_orders"))
    )


def _top_bulk_pairs_per_cohort(
    cohort_members: DataFrame, bulk_rows: DataFrame, limit: int
) -> DataFrame:
    """Return the ``limit`` products that share the most bulk orders with each cohort.

    A cohort's largest order is never expanded into pairs. Products that co-occur only there share
    exactly one order, so only its lowest ids can rank; all other products are looked up in it.
    Cohort overlaps are reduced to the top N as they are counted and are never fully materialised.
    """
    cohorts = cohort_members.filter(col("product_id") == col("cohort"))
    cohort_orders = stage_as_parquet(
        cohorts.join(bulk_rows, "product_id").select("cohort", "largest", "order_id")
    )
    other_cohorts = cohort_orders.select("order_id", col("cohort").alias("other_id"))
    in_largest = other_cohorts.toDF("largest", "other_id").withColumn(
        "in_largest", lit(1)
    )
    # The input is small but the join fans out, so stop AQE from coalescing it into a single task.
    num_partitions = int(
        bulk_rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    overlaps = (
        cohort_orders.filter(col("order_id") != col("largest"))
        .repartition(num_partitions, "cohort")
        .join(other_cohorts, "order_id")
        .groupBy("cohort", "largest", "other_id")
        .count()
        .join(in_largest, ["largest", "other_id"], "left")
        .withColumn("shared_orders", col("count") + zeroifnull("in_largest"))
    )
    top_overlaps = stage_as_parquet(
        _top_pairs(overlaps, "cohort", limit)
    ).withColumnRenamed("other_id", "other")
    lowest_ids_by_cohort = _lowest_product_ids(cohort_members, "cohort", limit).toDF(
        "other", "other_id"
    )
    lowest_ids_by_order = _lowest_product_ids(bulk_rows, "order_id", limit).toDF(
        "largest", "other_id"
    )
    candidates = keys.union_by_name(
        keys.lookup(top_overlaps, lowest_ids_by_cohort, "other", "inner"),
        keys.lookup(cohorts, lowest_ids_by_order, "largest", "inner"),
    )
    shared_orders = coalesce(F.max("shared_orders"), lit(1)).alias("shared_orders")
    return _top_pairs(
        candidates.groupBy("cohort", "other_id").agg(shared_orders), "cohort", limit
    )


def _add_bulk_order_counts(
    pairs: DataFrame, cohort_members: DataFrame, bulk_rows: DataFrame
) -> DataFrame:
    """Add shared bulk orders to each pair's count, probing only the orders of its rarer product."""
    order_counts = cohort_members.select("product_id", "orders")
    pairs_with_counts = pairs.join(order_counts, "product_id").join(
        order_counts.toDF("other_id", "others"), "other_id"
    )
    is_rarer = col("orders") <= col("others")
    probes = pairs_with_counts.select(
        "product_id",
        "other_id",
        when(is_rarer, col("product_id")).otherwise(col("other_id")).alias("rare"),
        when(is_rarer, col("other_id")).otherwise(col("product_id")).alias("common"),
    )
    order_products = bulk_rows.select("order_id", "product_id")
    bulk_matches = (
        probes.join(order_products.toDF("order_id", "rare"), "rare")
        .join(
            order_products.toDF("order_id", "common"),
            ["order_id", "common"],
            "left_semi",
        )
        .select("product_id", "other_id", lit(1).alias("shared_orders"))
    )
    total = F.sum("shared_orders").alias("shared_orders")
    return pairs.unionByName(bulk_matches).groupBy("product_id", "other_id").agg(total)
