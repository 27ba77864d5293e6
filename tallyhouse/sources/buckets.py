"""Bucketed Parquet directories, which Spark can join and group by bucket key without a shuffle.

Spark only reads bucketing metadata from the catalog, so each directory is registered as its own
external table. The table is re-created in any session where it does not exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources import files


def write(df: DataFrame, path: str, column: str, num_buckets: int) -> None:
    """Write ``df`` to a new directory at ``path``, bucketed and sorted by ``column``."""
    writer = (
        df.hint("rebalance", num_buckets, column)
        .write.bucketBy(num_buckets, column)
        .sortBy(column)
    )
    writer.saveAsTable(_table_name(path), format="parquet", path=path)


def read(
    spark: SparkSession, schema: StructType, path: str, column: str, num_buckets: int
) -> DataFrame:
    """Read the output of :func:`write` through the catalog, so Spark can use its bucketing."""
    spark.sql(
        f"""
        CREATE TABLE IF NOT EXISTS {_table_name(path)} ({schema.toNullable().toDDL()})
        USING parquet CLUSTERED BY ({column}) INTO {num_buckets} BUCKETS LOCATION :folder
        """,
        args={"folder": path},
    )
    return spark.table(_table_name(path))


def _table_name(path: str) -> str:
    return f"tallyhouse_{files.digest([path])}"
