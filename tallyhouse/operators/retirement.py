"""Discontinue products and reassign their order lines.

Any order line counts as a pending order, regardless of order status. Each variant uses only
per-product counts and returns a :class:`RetirementResult`; the order lines are rewritten just once,
when that result is applied.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.operators import chains, feeds, keys, ordering
from tallyhouse.sources.scratch import pin

# Result messages for the variants that accept a replacement.
SUCCESS_MESSAGE = "Product discontinued successfully"
REFUSED_MESSAGE = "Cannot discontinue, pending orders exist"
INVALID_MESSAGE = "Invalid request"

# Result messages for retire_if_unsold, which does not accept a replacement.
UNSOLD_SUCCESS_MESSAGE = "Product discontinued successfully."
UNSOLD_REFUSED_MESSAGE = "Cannot discontinue product, pending orders exist."

_REQUEST_COLUMNS = ["request_id", "product_id", "replacement_id"]


class RetirementResult(NamedTuple):
    """Per-request results, the products to delete, and the replacement mapping for order lines."""

    results: DataFrame
    retired: DataFrame
    moves: DataFrame | None = None


def retire_if_unsold(requests_df: DataFrame, lines_df: DataFrame) -> RetirementResult:
    """Retire the requested products that have no order lines, and reject the other requests."""
    deduped_df = feeds.deduplicate_events(
        requests_df.select("request_id", "product_id")
    )
    line_count = zeroifnull("line_count")
    results_df = pin(
        keys.lookup(
            deduped_df,
            keys.count_rows_by_key("product_id", line_count=lines_df),
            "product_id",
        ).select(
            "request_id",
            "product_id",
            line_count.alias("line_count"),
            when(line_count > 0, UNSOLD_REFUSED_MESSAGE)
            .otherwise(UNSOLD_SUCCESS_MESSAGE)
            .alias("message"),
        )
    )
    return RetirementResult(
        results_df, _product_ids_with_message(results_df, UNSOLD_SUCCESS_MESSAGE)
    )


def retire_with_replacement(
    requests_df: DataFrame,
    products_df: DataFrame,
    stocks_df: DataFrame,
    lines_df: DataFrame,
) -> RetirementResult:
    """Retire a batch of products at once, reassigning their lines to the replacements.

    A request is invalid if its outcome would depend on the order within the batch, because another
    request targets its product or its replacement, or if its replacement is not in the catalog.
    """
    deduped_df = feeds.deduplicate_events(requests_df.select(_REQUEST_COLUMNS))
    usage_df = keys.count_rows_by_key(
        "product_id", named=deduped_df, line_count=lines_df, stock_rows=stocks_df
    )
    eligible_replacements_df = (
        keys.count_rows_by_key("product_id", named=deduped_df, listed=products_df)
        .filter(col("named") == 0)
        .select(col("product_id").alias("replacement_id"), "listed")
    )
    has_replacement = isnotnull("replacement_id")
    message = (
        when(isnull("product_id") | (col("named") > 1), INVALID_MESSAGE)
        .when(has_replacement & isnull("listed"), INVALID_MESSAGE)
        .when(~has_replacement & (col("line_count") > 0), REFUSED_MESSAGE)
        .otherwise(SUCCESS_MESSAGE)
    )

    def zero_unless_successful(count_col: str) -> Column:
        return when(message == SUCCESS_MESSAGE, col(count_col)).otherwise(0)

    enriched_df = keys.lookup(
        keys.lookup(deduped_df, usage_df, "product_id"),
        eligible_replacements_df,
        "replacement_id",
    )
    results_df = pin(
        enriched_df.select(
            *_REQUEST_COLUMNS,
            zero_unless_successful("line_count").alias("lines_moved"),
            zero_unless_successful("stock_rows").alias("stock_rows_deleted"),
            message.alias("message"),
        )
    )
    moves_df = results_df.filter(col("lines_moved") > 0).select(
        "product_id", "replacement_id"
    )
    return RetirementResult(
        results_df, _product_ids_with_message(results_df, SUCCESS_MESSAGE), moves_df
    )


def retire_sequentially(
    requests_df: DataFrame, lines_df: DataFrame
) -> RetirementResult:
    """Retire products as if requests ran sequentially, so lines follow chains of replacements.

    A request moves its product's lines to the replacement, or leaves them in place if there is
    none. The next request for the product that now holds them sees all of those lines. These links
    form a forest, in which a request's line count is the total over its subtree.
    """
    deduped_df = feeds.deduplicate_events(requests_df.select(_REQUEST_COLUMNS))
    valid_df = deduped_df.filter(isnotnull("product_id"))
    first_requests_df = pin(
        valid_df.groupBy("product_id")
        .agg(F.min("request_id").alias("node"))
        .join(keys.count_rows_by_key("product_id", amount=lines_df), "product_id")
    )
    forest_df = _link_next_requests(valid_df).join(
        first_requests_df.drop("product_id"), "node", "left"
    )
    propagated_df = chains.propagate_to_roots(forest_df)

    line_count = zeroifnull("amount")
    message = when(
        (line_count > 0) & isnull("replacement_id"), REFUSED_MESSAGE
    ).otherwise(SUCCESS_MESSAGE)
    results_df = deduped_df.join(
        propagated_df.withColumnRenamed("node", "request_id"), "request_id", "left"
    )
    results_df = pin(
        results_df.select(
            *_REQUEST_COLUMNS, line_count.alias("line_count"), message.alias("message")
        )
    )
    moves_df = first_requests_df.join(propagated_df, "node").select(
        "product_id", col("label").alias("replacement_id")
    )
    return RetirementResult(
        results_df, _product_ids_with_message(results_df, SUCCESS_MESSAGE), moves_df
    )


def exclude_retired(df: DataFrame, retired_df: DataFrame) -> DataFrame:
    """Drop the rows that reference a retired product."""
    return keys.lookup(df, retired_df, "product_id", "left_anti").select(df.columns)


def reassign_lines(lines_df: DataFrame, moves_df: DataFrame) -> DataFrame:
    """Return all lines, with retired product ids mapped to their replacements. No lines are merged."""
    return (
        keys.lookup(lines_df, moves_df, "product_id")
        .withColumn("product_id", coalesce("replacement_id", "product_id"))
        .select(lines_df.columns)
    )


def resolve_final_replacements(requests_df: DataFrame) -> DataFrame:
    """Resolve each replaced product's final id by following the latest replacements transitively."""
    edges_df = (
        requests_df.dropna(subset=["product_id", "replacement_id"])
        .groupBy(col("product_id").alias("node"))
        .agg(max_by("replacement_id", "request_id").alias("target"))
    )
    return chains.resolve_terminal_nodes(edges_df).select(
        col("node").alias("product_id"),
        col("end").alias("final_id"),
        "hops",
        isnull("end").alias("circular"),
    )


def suggest_replacements(requests_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Suggest the closest-priced remaining product in the same category for each requested product.

    With each category sorted by price, the best match is the previous or next candidate, which
    avoids a pairwise self-join. Ties are broken by lowest id.
    """
    requested_ids_df = requests_df.select("product_id").distinct()
    catalog_df = products_df.select("product_id", "category_id", "list_price")
    candidates_df = (
        catalog_df.dropna()
        .join(requested_ids_df, "product_id", "left_anti")
        .groupBy("category_id", "list_price")
        .agg(F.min("product_id").alias("offered_id"))
    )
    retiring_df = catalog_df.join(requested_ids_df, "product_id", "left_semi")
    sorted_df = ordering.range_partition_and_sort(
        keys.union_by_name(retiring_df, candidates_df),
        "category_id",
        "list_price",
        "product_id",
    )
    candidate = when(isnotnull("offered_id"), struct("offered_id", "list_price"))
    sorted_df = ordering.with_previous_value(
        sorted_df, ["category_id"], candidate, "cheaper"
    )
    sorted_df = ordering.with_next_value(
        sorted_df, ["category_id"], candidate, "dearer"
    )

    def score_candidate(candidate_col: str) -> Column:
        price_diff = F.abs(col(candidate_col)["list_price"] - col("list_price"))
        return when(
            price_diff.isNotNull(),
            struct(price_diff.alias("gap"), col(candidate_col).alias("offer")),
        )

    best_match = least(score_candidate("cheaper"), score_candidate("dearer"))["offer"]
    return sorted_df.filter(isnotnull("product_id")).select(
        *catalog_df.columns,
        best_match["offered_id"].alias("suggested_id"),
        best_match["list_price"].alias("suggested_price"),
    )


def _product_ids_with_message(results_df: DataFrame, message: str) -> DataFrame:
    return results_df.filter(col("message") == message).select("product_id").distinct()


def _link_next_requests(requests_df: DataFrame) -> DataFrame:
    """Link each request (``node``) to the next one (``parent``) for its target product (``label``)."""
    source_event = struct(col("product_id").alias("label"), lit(False).alias("leaves"))
    target_event = struct(
        coalesce("replacement_id", "product_id").alias("label"),
        lit(True).alias("leaves"),
    )
    events_df = requests_df.select(
        col("request_id").alias("node"), inline(array(source_event, target_event))
    )
    sorted_df = ordering.range_partition_and_sort(events_df, "label", "node", "leaves")
    source_request_id = when(~col("leaves"), col("node"))
    return ordering.with_next_value(
        sorted_df, ["label"], source_request_id, "parent"
    ).filter("leaves")
