"""Test helpers: synthetic documents, edge cases and a reference tokenizer."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import create_map, lit

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "words",
    "size",
    "score",
    "key",
    "component",
    "partner",
    "length",
    "piece",
    "row",
    "doc",
    "taken",
    "count",
    "rows",
    "group",
    "id",
    "weight",
    "offset",
    "odd.name",
)

# Null, empty and whitespace-only text, non-Latin scripts, and non-ASCII letters that lower() folds.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "One",
    "ÉCOLE école İstanbul Kelvin",
    "no break and\u0085other spaces",
    "漢字 😀 é ́x nul\x00byte",
]


def random_text(seed: int, length: int, vocab_size: int = 5000) -> str:
    """Return a text of ``length`` random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(length))


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def make_documents(
    spark: SparkSession, texts: Sequence[str | None], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of the texts with sequential ids starting at 0."""
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(num_partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names may collide with the operators' internal columns."""
    extra_columns = [
        lit("extra").alias(name) for name in CLASHING_COLUMNS if name not in df.columns
    ]
    return df.select(
        "*", *extra_columns, create_map(lit("key"), lit(1)).alias("labels")
    )


def make_dirty(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add a duplicate and a null-key copy of every row, plus clashing columns."""
    return with_clashing_columns(
        df.union(df).union(df.withColumn(key, lit(None).cast("long")))
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, Row]:
    """Collect the rows into a dict indexed by ``key``, asserting that it is unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def write_data_dir(tmp_path, **tables: DataFrame) -> str:
    """Write the given tables as Parquet and return the data directory."""
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def uses_python_workers(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Arrow|Pandas|ExistingRDD", plan))
