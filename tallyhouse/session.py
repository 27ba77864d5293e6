"""SparkSession factory with default configuration tuned for these jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings never affect results; they only improve performance or reduce clutter.
DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle to the next stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Long-running streams checkpoint every batch; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for each Column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch compiles more than the default 100 cached classes, and the next reuses them.
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("tallyhouse")
    if master is not None:
        builder = builder.master(master)
    return builder.config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    ).getOrCreate()
