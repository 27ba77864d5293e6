"""Predict a product's category from the words in its name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    explode,
    isnotnull,
    lower,
    regexp_replace,
    split,
    struct,
    upper,
)

from tallyhouse.operators import keys

# Scale votes to integers so identical names get identical totals regardless of summation order.
VOTE_SCALE = 1_000_000


def suggest_categories(products: DataFrame, hold_out_every: int = 5) -> DataFrame:
    """Predict categories for uncategorized products and a holdout set of categorized ones.

    A product is held out from training if its id is divisible by ``hold_out_every``.
    """
    is_training = isnotnull("category_id") & (col("product_id") % hold_out_every != 0)
    return predict(products.filter(is_training), products.filter(~is_training))


def predict(training: DataFrame, products: DataFrame) -> DataFrame:
    """Return each product's ``predicted_category_id``, learned from the ``training`` products.

    Each word votes for its most frequent category, weighted by how concentrated the word is in
    that category. The vocabulary stays in a DataFrame, so it can be arbitrarily large.
    Names with no known words fall back to the most common category.
    """
    vote_totals = (
        keys.lookup(
            products.select("product_id", _tokenize_name()),
            _compute_word_votes(training),
            "word",
            "inner",
        )
        .groupBy("product_id", "category_id")
        .agg(F.sum("vote").alias("votes"))
    )
    predictions = vote_totals.groupBy("product_id").agg(
        _argmax_category("votes").alias("elected")
    )
    default_category = (
        training.groupBy("category_id").count().agg(_argmax_category("count")).scalar()
    )
    return products.join(predictions, "product_id", "left").select(
        "product_id",
        "category_id",
        coalesce("elected", default_category).alias("predicted_category_id"),
    )


def _tokenize_name() -> Column:
    """Explode the name into distinct words. Lowercasing then uppercasing also equates ß and SS."""
    normalized = regexp_replace(lower("product_name"), r"[^\p{L}\p{N}]+", " ")
    words = array_remove(split(upper(normalized), " "), "")
    return explode(array_distinct(words)).alias("word")


def _compute_word_votes(training: DataFrame) -> DataFrame:
    word_counts = (
        training.select("category_id", _tokenize_name())
        .groupBy("word", "category_id")
        .count()
    )
    purity = F.max("count") / (F.sum("count") + 1)
    return word_counts.groupBy("word").agg(
        _argmax_category("count").alias("category_id"),
        (purity**4 * VOTE_SCALE).cast("bigint").alias("vote"),
    )


def _argmax_category(count_col: str) -> Column:
    """Return the group's category with the highest ``count_col``, breaking ties by lowest id."""
    return F.min(struct(-col(count_col), "category_id"))["category_id"]
