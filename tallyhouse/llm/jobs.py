"""Predefined corpus jobs, each applying one operator to a whole table with default settings.

The data directory contains ``documents``, ``labels``, ``embeddings`` and ``pages``, each as a Parquet
file or directory named ``<table>.parquet``. A job requires only the tables it reads.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    lit,
    octet_length,
    size,
    sort_array,
    substring_index,
    when,
    zeroifnull,
)

from tallyhouse.llm import (
    katz,
    licences,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    quality,
    tokens,
    warc,
)
from tallyhouse.llm.licence_templates import FAMILY_TEMPLATES
from tallyhouse.llm.tables import get_document_texts
from tallyhouse.sources.scratch import new_scratch_path

NEIGHBOURS, QUERY_EVERY = 20, 20
TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
MIX_OPTIONS = {"weights": (3, 1, 2), "share": 1.5, "max_epochs": 2}
QUALITY_THRESHOLD = 0.7


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def in_fold(id_col: str, fold: int, num_folds: int) -> Column:
    """Return whether a row is in ``fold`` of a holdout split based on the CRC-32 of its id string."""
    return crc32(col(id_col).cast("string")) % num_folds == fold


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licences, with the count and positions of licence family matches.

    The ``base`` columns and the two word positions cover only the families; ``labels`` also includes
    versions and quoted notices. ``score`` is the highest notice score, or 0 if there are no notices.
    """

    def join_labels(notices_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{notices_col}.label")), ",")

    notices_df = licences.detect_licences(read(spark, data_dir, "documents"))
    families = F.filter(
        "notices", lambda notice: notice["template"] < len(FAMILY_TEMPLATES)
    )
    return notices_df.withColumn("families", families).select(
        "doc_id",
        "n_words",
        size("families").cast("long").alias("n_base"),
        array_min("families.start").alias("first_word"),
        array_max("families.start").alias("last_word"),
        join_labels("families").alias("base_labels"),
        join_labels("notices").alias("labels"),
        zeroifnull(array_max("notices.score")).alias("score"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is a multiple of 20."""
    embeddings = read(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_EVERY == 0)
    return neighbours.search(
        queries, embeddings, NEIGHBOURS, neighbours.fit(queries, embeddings, NEIGHBOURS)
    )


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into chunks of up to 2048 ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    return tokens.tokenize_and_split(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into 2048-token sequences, replacing their token ids with a checksum."""
    chunks = token_pieces(read(spark, data_dir, "documents"), tokenizer_dir)
    return packing.pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents and flag the one to keep in each group."""
    groups = near_duplicates.group(read(spark, data_dir, "documents"))
    return groups.withColumn("kept", col("doc_id") == col("component_id"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an n-gram model on 90% of the documents and score all of them."""
    docs = read(spark, data_dir, "documents")
    is_held_out = in_fold("doc_id", 0, 10)
    model = katz.fit(docs.filter(~is_held_out))
    return katz.score(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.smoothing.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix 1.5 times the corpus size."""
    return mixing.allocate_word_budget(
        read(spark, data_dir, "documents"), **MIX_OPTIONS
    )


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to deduplicated WARC archives, then read them back and list the records."""
    archive_dir = out_dir or new_scratch_path(spark, "archives")
    warc.write_archives(read(spark, data_dir, "pages"), archive_dir)
    headers = col("headers")
    content_length = col("http_headers")["content-length"].cast("long")
    is_revisit = headers["warc-type"] == "revisit"
    payload_bytes = when(is_revisit, content_length).otherwise(octet_length("payload"))
    return warc.read_archives(spark, archive_dir).select(
        warc.parse_page_id(headers["warc-record-id"]).alias("page_id"),
        payload_bytes.alias("payload_bytes"),
        substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        headers["warc-type"].alias("record_type"),
        warc.parse_page_id(headers["warc-refers-to"]).alias("refers_to"),
    )


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Train a quality classifier on 75% of the labels, holding out the rest for evaluation."""
    return quality.fit(docs, labels.filter(~_in_quality_holdout()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and whether it is at least 0.7."""
    texts = get_document_texts(read(spark, data_dir, "documents"))
    scored = quality.score(texts, quality_model(texts, read(spark, data_dir, "labels")))
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _in_quality_holdout().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def _in_quality_holdout() -> Column:
    return in_fold("doc_id", 2, 4)
