"""Sample the sources of a corpus to match target weights, with exact word budgets.

Each document gets a pseudo-random sort key by hashing. The documents of a source are
range-partitioned and sorted by that key, and a distributed prefix sum of their word counts finds
the budget cutoff. A budget larger than its source is filled with full epochs first. Large sources
are spread across multiple tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    asc_nulls_last,
    call_function,
    col,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.errors import InvalidOption
from tallyhouse.llm.tables import (
    broadcast_if_small,
    column,
    stage,
    deduplicate_documents,
)
from tallyhouse.operators import ordering

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"

Weights = Mapping[str | None, float] | Sequence[float]


def allocate_word_budget(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words each document contributes to the mixture.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0), or a sequence
    assigned round-robin to the sources in code point order. The total budget is ``share`` times the
    corpus word count. Each source is capped at ``max_epochs`` times its size, and any excess is
    redistributed to the other sources by weight.

    Returns ``doc_id``, ``size`` in words, ``source_size``, the source's ``target`` and the number
    of words ``taken``, including repeats. Per source, ``taken`` sums to the rounded target. The
    result is deterministic for the same rows and seed; ties on the sort key are broken by
    ``doc_id``.

    A null source is treated as a separate source and sorts last. Null or empty texts have size 0
    and are never sampled. Rows with a null ``doc_id`` are dropped, rows are deduplicated by
    ``doc_id``, and other columns are ignored. Empty input gives empty output.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or share < 0 or max_epochs < 1:
        raise InvalidOption(
            "Give weights and a share that are not negative, and an epoch or more."
        )
    word_count = zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long")
    deduplicated_df = deduplicate_documents(docs.select("doc_id", "text", "source"))
    doc_sizes_df = stage(
        deduplicated_df.select("doc_id", "source", word_count.alias("size"))
    )
    sources_df = doc_sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets_df = _compute_source_targets(
        stage(_with_source_weights(sources_df, weights)), share, max_epochs
    )

    join_condition = col("source").eqNullSafe(col("of_source"))
    joined_df = doc_sizes_df.join(
        targets_df.withColumnRenamed("source", "of_source"), join_condition
    )
    keyed_df = joined_df.withColumn(
        "key", xxhash64(col("doc_id").cast("long"), lit(seed))
    )
    sorted_df = ordering.range_partition_and_sort(
        keyed_df.drop("of_source"), "source", "key", "doc_id"
    )
    cumulative_df = ordering.with_running_total(
        sorted_df, ["source"], col("size"), "reached"
    )
    return cumulative_df.select(
        "doc_id", "size", "source_size", "target", _allocated_words().alias("taken")
    )


def build_mixture(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return the mixture defined by :func:`allocate_word_budget`, with the columns of ``docs``.

    A document appears once for each epoch that includes it, with its original id. In each source,
    the document at the budget cutoff is truncated after its last allocated word; only its ``text``
    changes.
    """
    docs = deduplicate_documents(docs)
    allocations_df = allocate_word_budget(
        docs, weights, share, max_epochs, seed
    ).filter("taken > 0")
    allocations_df = broadcast_if_small(
        stage(allocations_df.select("doc_id", "size", "taken"))
    )
    nested_df = docs.select("doc_id", struct(*map(column, docs.columns)).alias("doc"))
    remaining_words = explode(sequence("taken", lit(1), -col("size")))
    exploded_df = nested_df.join(allocations_df, "doc_id").select(
        "doc", "size", remaining_words.alias("words_left")
    )
    truncated_text = _truncate_to_words(col("doc.text"), col("words_left"))
    text = when(col("words_left") < col("size"), truncated_text).otherwise(
        col("doc.text")
    )
    return exploded_df.select(col("doc").withField("text", text).alias("doc")).select(
        "doc.*"
    )


def _with_source_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        # Wrap each name in an array so that the lookup also matches a null source.
        source_names = array(*[array(lit(name).cast("string")) for name in weights])
        weight_index = array_position(source_names, array("source")) - 1
        weight_values = weights.values()
    else:
        sources_df = ordering.assign_sequential_ids(
            sources_df, [asc_nulls_last("source")], "number"
        )
        weight_index = (col("number") - 1) % len(weights)
        weight_values = weights
    weight = get(
        lit([float(value) for value in weight_values]), weight_index.cast("int")
    )
    return sources_df.select(
        "source", "source_size", zeroifnull(weight).alias("weight")
    )


def _compute_source_targets(
    sources_df: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    The number of words per unit of weight is raised until no additional source reaches its cap.
    """
    cap = col("source_size") * max_epochs
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = cap <= col("weight") * words_per_weight
        total_words, capped_count, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            count_if(is_capped),
            zeroifnull(F.sum(when(is_capped, cap))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            break
        words_per_weight = (share * total_words - capped_words) / uncapped_weight
        prev_capped_count = capped_count
    target = least(cap.cast("double"), col("weight") * words_per_weight)
    return sources_df.select("source", "source_size", target.alias("target"))


def _allocated_words() -> Column:
    size = col("size")
    source_size = col("source_size")
    budget = F.round("target").cast("long")
    full_epochs = call_function("div", budget, source_size)
    remaining_budget = budget % source_size - (col("reached") - size)
    allocated = full_epochs * size + least(greatest(remaining_budget, lit(0)), size)
    return when(size > 0, allocated).otherwise(0)


def _truncate_to_words(text: Column, max_words: Column) -> Column:
    return array_join(
        F.slice(split(text, WORD_END_PATTERN), 1, max_words.cast("int")), ""
    )
