"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All but the last return the columns of ``docs``.

Executors are reused across stages and retain the largest buffers that any stage allocated, so every
stage configures small Arrow and Parquet buffers unless the session already sets its own sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tallyhouse.llm import jobs, mixing, near_duplicates, packing, quality
from tallyhouse.llm.tables import stage, use_small_buffers


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents rejected by a quality classifier trained on the ``labels`` table.

    Rows are scored on text only, with null treated as empty, so duplicates get the same result.
    """
    use_small_buffers(spark)
    model = jobs.quality_model(docs, jobs.read(spark, sf_dir, "labels"))
    return quality.filter_by_quality(docs, model, jobs.QUALITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of exact or near duplicates.

    Null and blank texts never count as duplicates. Rows with a null id are dropped, and rows that
    share an id are deduplicated.
    """
    use_small_buffers(spark)
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents so that every source has its target share of words.

    A null source is treated as a separate source, and texts without words are dropped. If ``docs``
    has ``n_chars``, it is recomputed, because one text per source is truncated to fit the budget.
    """
    use_small_buffers(spark)
    mixed_df = mixing.build_mixture(docs, **jobs.MIX_OPTIONS)
    if "n_chars" not in mixed_df.columns:
        return mixed_df
    return mixed_df.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return its chunks with their token ids and sequence positions.

    Each copy of a document is packed independently. A null text yields only the end token.
    """
    use_small_buffers(spark)
    chunks_df = jobs.token_pieces(docs).withColumn("ids_crc32", crc32("ids"))
    return packing.pack(chunks_df, jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to the shared directory."""
    docs = jobs.read(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
