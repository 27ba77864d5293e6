"""Input tables: one Parquet file or directory per table, named ``<table>.parquet``."""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit

from tallyhouse.errors import SchemaMismatch, UnknownTable
from tallyhouse.sources import files, schemas


@dataclass(frozen=True)
class InputTables:
    """Reads the tables in a directory with their declared schemas, e.g. ``inputs["customers"]``."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of ``table``."""
        return f"{self.folder}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        if table not in schemas.INPUT_SCHEMAS:
            raise UnknownTable(table, schemas.INPUT_SCHEMAS)
        schema = schemas.INPUT_SCHEMAS[table]
        # Select only the declared columns, since partition discovery can add others.
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(table))
            .selectExpr(*schema.names)
        )

    def fingerprint(self, *tables: str) -> int:
        """Return a hash that changes whenever the files of the given tables change."""
        return files.fingerprint(self.spark, [self.path(table) for table in tables])

    def check(self, *tables: str) -> None:
        """Raise :class:`SchemaMismatch` unless the files match their declared schemas.

        Loads call this first, because Parquet would read a missing column as nulls. Extra columns
        are allowed. The not-null check is pushed down, so for valid files it reads only Parquet
        statistics.
        """
        for table in tables:
            self._check_types(table)
        null_violations_df = reduce(DataFrame.union, map(self._forbidden_nulls, tables))
        invalid_table = null_violations_df.agg(F.min("table")).first()[0]
        if invalid_table is not None:
            raise SchemaMismatch(
                f"{invalid_table}: {' and '.join(_required_columns(invalid_table))} may not be null"
            )

    def _check_types(self, table: str) -> None:
        actual_types = dict(self.spark.read.parquet(self.path(table)).dtypes)
        mismatches = [
            f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
            for name, expected_type in self[table].dtypes
            if actual_types.get(name) != expected_type
        ]
        if mismatches:
            raise SchemaMismatch(f"{table}: {'; '.join(mismatches)}")

    def _forbidden_nulls(self, table: str) -> DataFrame:
        has_null = reduce(operator.or_, map(isnull, _required_columns(table)))
        return self[table].filter(has_null).select(lit(table).alias("table"))


def _required_columns(table: str) -> list[str]:
    return [field.name for field in schemas.INPUT_SCHEMAS[table] if not field.nullable]
