"""Intermediate results, materialized on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import NoSharedFolder


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and is then given a temporary folder.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if scratch_dir is None:
        if not sc.master.startswith("local"):
            raise NoSharedFolder(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        scratch_dir = tempfile.mkdtemp(prefix="tallyhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def pin(df: DataFrame) -> DataFrame:
    """Eagerly materialize ``df`` as a reliable checkpoint."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(df: DataFrame) -> DataFrame:
    """Eagerly materialize ``df`` by writing it to Parquet and reading it back.

    Use this instead of :func:`pin` in loops. A checkpoint inherits its plan's size estimate, which
    every self-join squares, whereas files give the optimizer their actual size.
    """
    spark = df.sparkSession
    staging_path = new_scratch_path(spark, "stage")
    df.write.parquet(staging_path)
    return spark.read.schema(df.schema).parquet(staging_path)
