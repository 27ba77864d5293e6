"""Streaming sources for the input tables."""

from __future__ import annotations

import math
from uuid import uuid4

from pyspark.sql import DataFrame

from tallyhouse.errors import InvalidOption
from tallyhouse.sources import files, schemas
from tallyhouse.sources.warehouse import Warehouse


def read_stream(
    warehouse: Warehouse, table: str, num_batches: int | None = None
) -> DataFrame:
    """Read an input table as a stream with its declared schema.

    A directory is streamed in place, so files added later are picked up. Spark cannot stream a
    single file, so such a table is split into a directory under the warehouse, and split again
    whenever the file has been rewritten.

    By default, a micro-batch reads all new files. With ``num_batches``, the files per trigger are
    limited to spread the current backlog over that many micro-batches.
    """
    if num_batches is not None and num_batches < 1:
        raise InvalidOption("A backlog takes at least one batch.")
    spark = warehouse.spark
    schema = schemas.INPUT_SCHEMAS[table]
    source_path = warehouse.inputs.path(table)
    if not files.is_directory(spark, source_path):
        source_path = _split_into_batch_files(warehouse, table, num_batches or 1)
    reader = spark.readStream.schema(schema)
    if num_batches is not None:
        num_files = len(spark.read.schema(schema).parquet(source_path).inputFiles())
        reader = reader.option(
            "maxFilesPerTrigger", max(math.ceil(num_files / num_batches), 1)
        )
    return reader.parquet(source_path).select(schema.names)


def _split_into_batch_files(warehouse: Warehouse, table: str, num_batches: int) -> str:
    """Split the current version of a single-file table and return a glob matching all versions."""
    spark = warehouse.spark
    root = f"{warehouse.root}/{warehouse.step_id(f'{table}_pieces')}"
    version_dir = (
        f"{root}/version{files.fingerprint(spark, [warehouse.inputs.path(table)])}"
    )
    if not files.exists(spark, version_dir):
        df = warehouse.inputs[table]
        staging_dir = f"{root}/draft-{uuid4().hex}"
        files_per_batch = max(1, df.rdd.getNumPartitions() // num_batches)
        df.repartition(
            num_batches * files_per_batch, "_metadata.row_index"
        ).write.parquet(staging_dir)
        files.publish(spark, staging_dir, version_dir)
    return f"{root}/version*"
