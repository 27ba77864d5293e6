"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import inspect
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DecimalType, StructField, TimestampNTZType
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.plans.registry import JOBS
from tallyhouse.sources import manifest, schemas
from tallyhouse.sources.inputs import InputTables
from tallyhouse.sources.warehouse import Warehouse

DEFAULT_TIMESTAMP = datetime(2026, 1, 1, 12)
MAX_RESTARTS = 30

# Disable AQE partition coalescing so that groups span multiple tasks even in tiny shuffles.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

DUCKDB_TO_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "BIGINT[]": "array<bigint>",
}


class Shop:
    """Test harness with input tables and an output warehouse in a temporary directory.

    Rows are tuples in schema order. Omitted trailing values are null, missing timestamps default
    to ``DEFAULT_TIMESTAMP``, and decimals, dates and timestamps may be given as strings.
    """

    def __init__(self, spark: SparkSession, folder: Path, name: str = "inputs"):
        self.spark = spark
        self.data_dir = str(folder / name)
        self.out_dir = str(folder / "warehouse")
        self.inputs = InputTables(spark, self.data_dir)
        for table in schemas.INPUT_SCHEMAS:
            Path(self.inputs.path(table)).mkdir(parents=True)
        self._filled: set[str] = set()

    def add(self, **tables: Iterable[tuple]) -> Shop:
        """Append the rows to each named table as a new Parquet file."""
        for table, rows in tables.items():
            schema = schemas.INPUT_SCHEMAS[table].toNullable()
            records = [
                {
                    f.name: _coerce_value(dict(enumerate(row)).get(i), f)
                    for i, f in enumerate(schema)
                }
                for row in rows
            ]
            path = Path(self.inputs.path(table)) / f"{uuid4().hex}.parquet"
            # Write to a hidden file and rename it so a running stream never reads a partial file.
            temp_path = path.with_name(f".{path.stem}")
            pq.write_table(
                pa.Table.from_pylist(records, to_arrow_schema(schema)), temp_path
            )
            temp_path.rename(path)
            self._filled.add(table)
        return self

    def complete(self) -> Shop:
        """Write an empty Parquet file for each table that has no files yet."""
        return self.add(
            **{
                table: []
                for table in schemas.INPUT_SCHEMAS
                if table not in self._filled
            }
        )

    def run(self, job: str, **options) -> DataFrame:
        """Run a job on the input tables. Jobs that write output share one warehouse across runs."""
        if "out_dir" in inspect.signature(JOBS[job]).parameters:
            options["out_dir"] = self.out_dir
        return JOBS[job](self.spark, self.complete().data_dir, **options)

    @property
    def warehouse(self) -> Warehouse:
        """A new ``Warehouse`` instance that reflects the current committed state."""
        return Warehouse(self.spark, self.out_dir, self.data_dir)


def _coerce_value(value: object, field: StructField) -> object:
    if isinstance(field.dataType, TimestampNTZType):
        return (
            datetime.fromisoformat(value)
            if isinstance(value, str)
            else value or DEFAULT_TIMESTAMP
        )
    if value is not None and isinstance(field.dataType, DecimalType):
        return Decimal(str(value))
    if isinstance(value, str) and isinstance(field.dataType, DateType):
        return date.fromisoformat(value)
    return value


def run_with_injected_crashes(
    shop: Shop, job: str, crash_after_publish: bool
) -> tuple[DataFrame, int]:
    """Restart a job until it completes, crashing once just before or after each manifest publish.

    Returns the job's result and the number of crashes.
    """
    original_publish = manifest.publish
    crashed_versions = set()

    def publish_or_crash(
        spark: SparkSession, root: str, state: manifest.Manifest
    ) -> None:
        if crash_after_publish or state.version in crashed_versions:
            original_publish(spark, root, state)
        if state.version not in crashed_versions:
            crashed_versions.add(state.version)
            raise OSError("power cut")

    with patch.object(manifest, "publish", publish_or_crash):
        for _ in range(MAX_RESTARTS):
            try:
                return shop.run(job), len(crashed_versions)
            except (OSError, StreamingQueryException) as error:
                if "power cut" not in str(error):
                    raise
    raise AssertionError(f"{job} gets no further from one restart to the next.")


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with decimals, dates and timestamps as strings."""
    selected_df = df.select(*columns) if columns else df
    return sort_rows(
        tuple(
            str(value) if isinstance(value, Decimal | date) else value for value in row
        )
        for row in selected_df.collect()
    )


def sort_rows(tuples: Iterable[tuple]) -> list[tuple]:
    """Sort rows, nulls first, so that two results can be compared."""
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def query_duckdb(data_dir: str | Path, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in schemas.INPUT_SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(table)
    return connection.sql(sql)


def assert_same_result(result: DataFrame, expected: duckdb.DuckDBPyRelation) -> None:
    """Assert that column names, types and rows match, comparing floats with a small tolerance."""
    expected_types = [
        DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
        for dtype in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, expected_types, strict=True))
    actual_rows = sort_rows(map(tuple, result.collect()))
    expected_rows = sort_rows(expected.fetchall())
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_approx_if_float, expected_row))


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12) if isinstance(value, float) else value
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After an action on ``df``, this is the final AQE plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
