"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType

from tallyhouse.llm.words import CHUNK_BYTES, split_batches_by_size
from tallyhouse.sources import scratch

# At this row count, a table with a few numeric columns takes tens of megabytes.
BROADCAST_ROWS = 500_000

# These settings never affect results; they only bound a step's memory and disk usage.
SMALL_BUFFER_CONF = {
    # The JVM and Python each hold several off-heap copies of a batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES),
    # Parquet retains off-heap buffers as large as the largest page or column chunk it has seen.
    # It estimates page size from earlier rows, which fails when long rows follow short ones.
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "64",
    "parquet.hadoop.vectored.io.enabled": "false",
}
STAGING_CONF = SMALL_BUFFER_CONF | {
    # Later steps recover from the staged table, so its shuffle files would only waste disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Large enough for the text blocks in which n-grams are pre-aggregated before a shuffle.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(12 << 20),
    "parquet.block.size": str(16 << 20),
}


def use_small_buffers(spark: SparkSession) -> None:
    """Apply ``SMALL_BUFFER_CONF`` for the rest of the session, keeping any values already set.

    Jobs call this because the plan they return is lazy and only runs when the caller writes it.
    """
    _set_conf_defaults(spark, SMALL_BUFFER_CONF)


def stage(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` once, as a Parquet table in the shared scratch directory."""
    spark = rows.sparkSession
    added_keys = _set_conf_defaults(spark, STAGING_CONF)
    try:
        return scratch.stage_as_parquet(rows)
    finally:
        for name in added_keys:
            spark.conf.unset(name)


def broadcast_if_small(staged_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a staged table of narrow, fixed-width rows if it is small enough.

    This avoids shuffling the texts on the other side of a join. Larger tables use a shuffle join.
    """
    return broadcast(staged_df) if staged_df.count() <= BROADCAST_ROWS else staged_df


def hash_sample(rows: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample up to ``size`` rows by taking those with the smallest ``key`` hashes.

    A threshold first filters the input to about twice that many rows, so the final top-k task
    does not receive a full sample from every partition.
    """
    normalized_hash = xxhash64(key, lit(seed)) / 2.0**64 + 0.5
    fraction = (2 * size + 100) / max(rows.count(), 1)
    return (
        rows.filter(normalized_hash <= fraction)
        .orderBy(normalized_hash, key)
        .limit(size)
    )


def column(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def deduplicate_by_id(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null ``key`` and keep the greatest row per key, comparing columns in order.

    The duplicate check reads only the key column, so full rows are not shuffled if keys are unique.
    """
    rows = rows.filter(col(key).isNotNull())
    if not rows.groupBy(key).agg(count("*").alias("rows")).filter("rows > 1").count():
        return rows
    orderable_cols = [
        (
            column(name).cast("string")
            if "map<" in dtype or "variant" in dtype
            else column(name)
        )
        for name, dtype in rows.dtypes
    ]
    max_row = max_by(struct(*map(column, rows.columns)), struct(*orderable_cols))
    return rows.groupBy(key).agg(max_row.alias("row")).select("row.*")


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` once per document, replacing null text with ``""``."""
    text = coalesce(col("text").cast("string"), lit(""))
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), text.alias("text"))
    )


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Keep one full row per document: the one whose text :func:`get_document_texts` selects."""
    other_cols = [column(name) for name in docs.columns if name != "text"]
    return deduplicate_by_id(docs.select("text", *other_cols)).select(
        *map(column, docs.columns)
    )


def map_texts(
    docs: DataFrame, func: Callable[[pa.Array], pa.Array], kind: DataType
) -> DataFrame:
    """Map ``text`` to ``result`` with ``func``, nesting inputs in ``row`` to avoid name clashes."""

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_batches = (
            batch.append_column("text", batch["row"].field("text")) for batch in batches
        )
        for chunk in split_batches_by_size(text_batches):
            yield pa.record_batch({"row": chunk["row"], "result": func(chunk["text"])})

    docs = docs.withColumn("text", col("text").cast("string"))
    nested_df = docs.select(struct(*map(column, docs.columns)).alias("row"))
    return nested_df.mapInArrow(
        map_batches, StructType().add("row", docs.schema).add("result", kind)
    )


def meet_in_blocks(
    left: DataFrame,
    right: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    block_weight: int,
) -> DataFrame:
    """Run a blocked cross join per group, passing each row pair to exactly one ``compare`` call.

    Both sides need ``group``, ``id`` and ``weight`` columns. Each side of a group is split into
    blocks of about ``block_weight``, which bounds each call's input and spreads a skewed group
    across many tasks.
    """

    def count_blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("group").agg(ceil(F.sum("weight") / block_weight).alias(name))

    block_counts_df = stage(
        count_blocks(left, "lefts").join(count_blocks(right, "rights"), "group")
    )
    block_counts_df = broadcast_if_small(block_counts_df)

    def group_by_block_pair(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        replicated_df = df.join(block_counts_df, "group").select(
            *[col(name).alias(name) for name in df.columns],
            pmod(xxhash64("id"), col(block_col)).alias(block_col),
            explode(sequence(lit(0), col(other_block_col) - 1)).alias(other_block_col),
        )
        return replicated_df.groupBy(col("group"), col("lefts"), col("rights"))

    cogrouped = group_by_block_pair(left, "lefts", "rights").cogroup(
        group_by_block_pair(right, "rights", "lefts")
    )
    return cogrouped.applyInArrow(compare, schema)


def _set_conf_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session and return their keys."""
    missing_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in missing_keys:
        spark.conf.set(name, settings[name])
    return missing_keys
