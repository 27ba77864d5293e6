"""Utilities for small files on the cluster's file system, using the Hadoop FileSystem API."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence
from contextlib import closing
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, valid from any working directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def digest(paths: Iterable[str]) -> str:
    """Return a short, order-independent hash of ``paths``, safe for file and table names."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:12]


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> int:
    """Return a hash that changes when a file in or under ``paths`` is added, removed or rewritten."""
    file_metadata, directories = [], []
    for path in paths:
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        status = fs.getFileStatus(hadoop_path)
        if status.isDirectory():
            directories.append(path)
        else:
            file_metadata.append(
                f"{path} {status.getLen()} {status.getModificationTime()}"
            )
    if directories:
        files_df = spark.read.load(directories, "binaryFile", recursiveFileLookup=True)
        checksum_df = files_df.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        )
        file_metadata.append(str(checksum_df.first()[0]))
    return int(digest(file_metadata), 16)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists as a file or directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory. The path must exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically, raising ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    publish(spark, temp_path.toString(), path)


def publish(spark: SparkSession, temp_path: str, path: str) -> None:
    """Rename a fully written file or directory to ``path``, raising if ``path`` already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_filesystem_and_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(path)
