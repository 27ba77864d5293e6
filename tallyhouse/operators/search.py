"""Catalog search with optional filters and a caller-defined sort order.

Names are matched and sorted case-insensitively, nulls sort lowest and ties are broken by product
id. A sort specification is a list such as ``brand_id desc, list_price``. It is validated against
the catalog's columns and is never executed as code.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bitwise_not,
    coalesce,
    col,
    desc,
    explode,
    expr,
    flatten,
    lit,
    lower,
    nullifzero,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from tallyhouse.errors import InvalidSort
from tallyhouse.functions import money, text
from tallyhouse.functions.ladder import Number
from tallyhouse.operators import ordering
from tallyhouse.sources import schemas

PRODUCT_COLUMNS = schemas.INPUT_SCHEMAS["products"].names
DEFAULT_SORT = "product_name"

_SORT_TERM_PATTERN = f" *({'|'.join(PRODUCT_COLUMNS)})(?: +(asc|desc))? *"
_SORT_PATTERN = f"{_SORT_TERM_PATTERN}(?:,{_SORT_TERM_PATTERN})*+"


def find(
    products: DataFrame,
    name: str | None = None,
    category_id: int | None = None,
    min_price: Number | None = None,
    max_price: Number | None = None,
    sort: str = DEFAULT_SORT,
) -> DataFrame:
    """Return the matching products, sorted. Raises :class:`InvalidSort` if ``sort`` is invalid."""
    if not re.fullmatch(_SORT_PATTERN, sort.lower()):
        raise InvalidSort(
            f"Cannot sort by {sort!r}; choose from {', '.join(PRODUCT_COLUMNS)}."
        )
    sort_keys = []
    for column, direction in re.findall(_SORT_TERM_PATTERN, sort.lower()):
        key = lower(column) if column == "product_name" else col(column)
        sort_keys.append(key.desc() if direction == "desc" else key.asc())
    pattern = text.prepare_pattern(lower(lit(name).cast("string")))
    is_match = _matches_filters(
        pattern, lit(category_id), lit(min_price), lit(max_price)
    )
    catalog = products.withColumn("name_key", lower("product_name"))
    return (
        catalog.filter(is_match)
        .select(PRODUCT_COLUMNS)
        .orderBy(*sort_keys, "product_id")
    )


def filter_rejected_searches(searches: DataFrame) -> DataFrame:
    """Return the saved searches with an invalid sort, adding the rejection reason."""
    return searches.filter(~_has_valid_sort()).withColumn("reason", lit("invalid sort"))


def run_saved_searches(products: DataFrame, searches: DataFrame) -> DataFrame:
    """Run all valid saved searches in one pass over the catalog.

    ``position`` is the row number within each search. Searches are joined only to products in the
    price buckets they cover, and a search that returns the whole catalog is sorted in parallel.
    """
    parsed_searches = searches.filter(_has_valid_sort()).select(
        "search_id",
        text.prepare_pattern(lower("name_text")).alias("pattern"),
        col("category_id").alias("wanted_category"),
        "min_price",
        "max_price",
        *_split_sort_at_name(),
    )
    buckets = explode(expr(money.price_buckets_sql("min_price", "max_price")))
    catalog = products.withColumns(
        {
            "name_key": lower("product_name"),
            "bucket": expr(money.price_bucket_sql("list_price")),
        }
    )
    filter_columns = map(col, ["pattern", "wanted_category", "min_price", "max_price"])
    hits = catalog.join(parsed_searches.withColumn("bucket", buckets), "bucket").filter(
        _matches_filters(*filter_columns)
    )
    hits_with_sort_keys = hits.select(
        "search_id",
        *PRODUCT_COLUMNS,
        _numeric_sort_key("before_name").alias("major"),
        when(~col("name_descends"), col("name_key")).alias("name_up"),
        when(col("name_descends"), col("name_key")).alias("name_down"),
        _numeric_sort_key("after_name").alias("minor"),
    )
    sorted_hits = ordering.range_partition_and_sort(
        hits_with_sort_keys,
        "search_id",
        "major",
        "name_up",
        desc("name_down"),
        "minor",
        "product_id",
    )
    return ordering.with_row_number(sorted_hits, ["search_id"]).select(
        "search_id", "position", *PRODUCT_COLUMNS
    )


def _matches_filters(
    pattern: Column, category_id: Column, min_price: Column, max_price: Column
) -> Column:
    return (
        (category_id.isNull() | (col("category_id") == category_id))
        & (min_price.isNull() | (col("list_price") >= min_price))
        & (max_price.isNull() | (col("list_price") <= max_price))
        & (pattern.isNull() | text.contains(col("name_key"), pattern))
    )


def _normalized_sort_text() -> Column:
    return lower(coalesce("sort_text", lit(DEFAULT_SORT)))


def _has_valid_sort() -> Column:
    return _normalized_sort_text().rlike(rf"\A{_SORT_PATTERN}\z")


def _split_sort_at_name() -> list[Column]:
    """Split a saved sort into the terms before ``product_name``, its direction and the terms after.

    The name is the only string column, so every sort fits this structure and all searches can share
    a single shuffle. ``name_descends`` is null if the sort does not include the name.
    """
    terms = transform(
        split(_normalized_sort_text(), ","),
        lambda term: struct(
            regexp_extract(term, _SORT_TERM_PATTERN, 1).alias("column"),
            (regexp_extract(term, _SORT_TERM_PATTERN, 2) == "desc").alias("descends"),
        ),
    )
    name_index = nullifzero(array_position(terms["column"], "product_name"))
    split_index = coalesce(name_index, size(terms) + 1).cast("int")
    return [
        F.slice(terms, 1, split_index - 1).alias("before_name"),
        try_element_at(terms, split_index)["descends"].alias("name_descends"),
        F.slice(terms, split_index + 1, size(terms)).alias("after_name"),
    ]


def _numeric_sort_key(terms_column: str) -> Column:
    """Encode numeric sort terms as an array key that gives the requested order when ascending."""

    def encode_term(term: Column) -> Column:
        value = when(
            term["column"] == "list_price", (col("list_price") * 100).cast("bigint")
        )
        for column in ("product_id", "brand_id", "category_id"):
            value = value.when(term["column"] == column, col(column))
        ascending_key = array(value.isNotNull().cast("bigint"), value)
        descending_key = array(value.isNull().cast("bigint"), bitwise_not(value))
        return when(term["descends"], descending_key).otherwise(ascending_key)

    return flatten(transform(terms_column, encode_term))
