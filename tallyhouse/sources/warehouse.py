"""An output directory of Parquet tables with atomic multi-table commits.

A step writes its rows to new directories and then publishes a single manifest, which lists the
directories of every table and the progress of each stream or run. Readers resolve tables only
through manifests, so a failed step is never visible. Nothing is overwritten or deleted. Only one
writer is supported at a time.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce
from threading import Lock
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from tallyhouse.errors import UnknownTable
from tallyhouse.sources import buckets, files, manifest, schemas
from tallyhouse.sources.inputs import InputTables
from tallyhouse.sources.manifest import TableEntry, Manifest
from tallyhouse.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

# Compact a table once it has accumulated this many upserts, to keep reads cheap.
MAX_UPSERTS = 8
MIN_ID = -(2**63)


@dataclass(frozen=True)
class Create:
    """Create an empty ``table`` with its declared schema, unless it already exists."""

    table: str


@dataclass(frozen=True)
class Replace:
    """Replace the contents of ``table`` with ``rows``.

    Rows often have extra columns that are not in the table's schema, such as the quantity added.
    If ``report`` is set, the same files are also published under that name, including the extra
    columns. ``bucket_by`` is a column name and a bucket count.
    """

    table: str
    rows: DataFrame
    report: str | None = None
    partition_by: Sequence[str] = ()
    bucket_by: tuple[str, int] | None = None


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to ``table`` without rewriting existing rows."""

    table: str
    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Insert or overwrite ``rows`` by ``key``, writing only those rows."""

    table: str
    rows: DataFrame
    key: Sequence[str]


Write = Create | Replace | Append | Upsert
Change = Callable[[], Sequence[Write]]


class Warehouse:
    """The tables in ``root``, overlaid on the input tables in ``data_dir``.

    ``warehouse["stocks"]`` returns the latest published version of the table, or the input table
    if no step has changed it.

    ``data_dir`` defaults to the one last used. If it is itself a warehouse, this one starts from
    its tables without copying them. Streams that share a ``Warehouse`` instance are serialized by
    a lock, and each sees the others' changes.
    """

    def __init__(self, spark: SparkSession, root: str, data_dir: str | None = None):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        data_dir = files.qualify_path(spark, data_dir or root)
        source_manifest = manifest.read_latest(spark, data_dir) or Manifest(data_dir)
        initial_manifest = Manifest(
            source_manifest.inputs, tables=source_manifest.tables
        )
        self.inputs = InputTables(spark, source_manifest.inputs)
        self._state = manifest.read_latest(spark, self.root) or initial_manifest
        self._turn = Lock()

    def __contains__(self, table: str) -> bool:
        return table in self._state.tables

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self and table in schemas.INPUT_SCHEMAS:
            return self.inputs[table]
        return self.stored(table)

    def stored(self, table: str) -> DataFrame:
        """Read ``table`` with its warehouse schema, even if no step has written it yet."""
        return self._read(self._listing(table))

    def folders(self, table: str) -> list[str]:
        """Return the data directories of ``table``, oldest first, excluding upsert directories."""
        return self._listing(table).folders

    def last_id(self, table: str, column: str) -> int:
        """Return the maximum ID in ``table``, or 0 if it is empty.

        The newest directory provides a lower bound, so Parquet statistics can skip the older ones.
        """
        entry = self._listing(table)
        if not entry.folders:
            return 0
        df = self._read(entry)
        if len(entry.folders) > 1:
            latest_df = self._read(TableEntry(entry.schema, entry.folders[-1:]))
            lower_bound = latest_df.agg(coalesce(F.max(column), lit(MIN_ID))).scalar()
            df = df.filter(col(column) >= lower_bound)
        return df.agg(F.max(column)).first()[0] or 0

    def step_id(self, step: str) -> str:
        """Return an ID for ``step`` that tracks its progress separately per input directory."""
        return f"{step}-{files.digest([self.inputs.folder])}"

    def last_batch(self, step: str) -> int:
        """Return the last batch that ``step`` has published, or -1 if there is none."""
        return self._state.steps.get(step, -1)

    def fingerprint(self, *tables: str) -> int:
        """Return a hash that changes whenever the files of the given tables change."""
        entries = [self._listing(table) for table in tables]
        paths = [path for entry in entries for path in [*entry.folders, *entry.upserts]]
        return files.fingerprint(self.spark, paths)

    def publish(self, writes: Sequence[Write]) -> None:
        """Publish ``writes`` atomically, without an idempotency check."""
        with self._turn:
            self._publish(writes, self._state.steps)

    def apply(self, step: str, build_writes: Change, batch: int = 0) -> bool:
        """Publish the result of ``build_writes``, unless ``step`` has already reached ``batch``.

        Intended for workloads, such as streams, that have increasing batch IDs and resume from
        them. Returns whether anything was published.
        """
        with self._turn:
            if self.last_batch(step) >= batch:
                log.info("Skipping %s, batch %d: already published", step, batch)
                return False
            self._publish(build_writes(), {**self._state.steps, step: batch})
        log.info("Published %s, batch %d, in %s", step, batch, self.root)
        return True

    def run(self, name: str, stages: Sequence[Change], *run_params: object) -> None:
        """Publish ``stages`` in order, resuming an interrupted run where it stopped.

        A run is identified by its name, input directory and ``run_params``, such as its options.
        The last stage clears the run's progress, so the next call starts a new run.
        """
        run_id = f"{name}-{files.digest([repr((self.inputs.folder, run_params))])}"
        for stage_index in range(self.last_batch(run_id) + 1, len(stages)):
            with self._turn:
                steps = {**self._state.steps, run_id: stage_index}
                if stage_index == len(stages) - 1:
                    del steps[run_id]
                self._publish(stages[stage_index](), steps)
            log.info("Published stage %d of %s in %s", stage_index + 1, name, self.root)

    def refresh(self, write: Replace, table: str) -> None:
        """Publish ``write``, a copy of ``table``, unless it is up to date with the source files."""
        source_fingerprint = self.fingerprint(table)
        step = f"source_of_{write.table}"
        with self._turn:
            if self._state.steps.get(step) != source_fingerprint:
                self._publish([write], {**self._state.steps, step: source_fingerprint})

    def _listing(self, table: str) -> TableEntry:
        if table in self:
            return self._state.tables[table]
        if table not in schemas.WAREHOUSE_SCHEMAS:
            raise UnknownTable(table, {*schemas.WAREHOUSE_SCHEMAS, *self._state.tables})
        paths = [self.inputs.path(table)] if table in schemas.INPUT_SCHEMAS else []
        return TableEntry(schemas.WAREHOUSE_SCHEMAS[table].jsonValue(), paths)

    def _read(self, entry: TableEntry) -> DataFrame:
        schema = StructType.fromJson(entry.schema)
        if not entry.folders:
            return schemas.empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema)
        if entry.bucket_by and len(entry.folders) == 1:
            df = buckets.read(self.spark, schema, entry.folders[0], *entry.bucket_by)
        else:
            df = reader.parquet(*entry.folders)
        if entry.upserts:
            return _apply_upserts(
                df, [reader.parquet(path) for path in entry.upserts], entry.key
            )
        return df

    def _store(self, write: Write) -> dict[str, TableEntry]:
        """Write the data files and return the manifest entries needed to publish them."""
        if isinstance(write, Create):
            empty_entry = TableEntry(schemas.WAREHOUSE_SCHEMAS[write.table].jsonValue())
            return {write.table: self._state.tables.get(write.table, empty_entry)}
        if isinstance(write, Replace):
            return self._store_whole(write)
        entry = self._listing(write.table)
        path = self._write(
            write.table,
            schemas.conform_to_schema(
                write.rows, schemas.WAREHOUSE_SCHEMAS[write.table]
            ),
        )
        if isinstance(write, Append) or not entry.folders:
            return {write.table: replace(entry, folders=[*entry.folders, path])}
        entry = replace(entry, upserts=[*entry.upserts, path], key=list(write.key))
        if len(entry.upserts) >= MAX_UPSERTS:
            entry = TableEntry(
                entry.schema, [self._write(write.table, self._read(entry))]
            )
        return {write.table: entry}

    def _store_whole(self, write: Replace) -> dict[str, TableEntry]:
        table_schema = schemas.WAREHOUSE_SCHEMAS.get(write.table, write.rows.schema)
        output_schemas = {write.table: table_schema}
        if write.report is not None:
            output_schemas[write.report] = StructType(
                [
                    table_schema[c.name] if c.name in table_schema.names else c
                    for c in write.rows.schema
                ]
            )
        df = schemas.conform_to_schema(
            write.rows, output_schemas[write.report or write.table]
        )
        path = self._new_folder(write.table)
        if write.bucket_by:
            buckets.write(df, path, *write.bucket_by)
        else:
            df.write.parquet(path, partitionBy=list(write.partition_by) or None)
        return {
            name: TableEntry(schema.jsonValue(), [path], bucket_by=write.bucket_by)
            for name, schema in output_schemas.items()
        }

    def _write(self, table: str, df: DataFrame) -> str:
        path = self._new_folder(table)
        df.write.parquet(path)
        return path

    def _new_folder(self, table: str) -> str:
        return f"{self.root}/{table}/{self._state.version + 1:09d}-{uuid4().hex[:12]}"

    def _publish(self, writes: Sequence[Write], steps: dict[str, int]) -> None:
        if len({write.table for write in writes}) < len(writes):
            raise ValueError("A step may write each table only once.")
        tables = dict(self._state.tables)
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(self._store), write)
                for write in writes
            ]
            for future in futures:
                tables.update(future.result())
        new_manifest = Manifest(
            self.inputs.folder, self._state.version + 1, tables, steps
        )
        manifest.publish(self.spark, self.root, new_manifest)
        self._state = new_manifest


Tables = InputTables | Warehouse


def open_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> Warehouse:
    """Open a warehouse for writing in ``out_dir``, which defaults to a new scratch path."""
    return Warehouse(spark, out_dir or new_scratch_path(spark, "warehouse"), data_dir)


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Open an input directory or another job's output for reading."""
    if manifest.read_latest(spark, data_dir):
        return Warehouse(spark, data_dir)
    return InputTables(spark, data_dir)


def _apply_upserts(
    base_df: DataFrame, upsert_dfs: Sequence[DataFrame], key_cols: Sequence[str]
) -> DataFrame:
    """Merge ``upsert_dfs`` into ``base_df`` in order, keeping the latest version of each key."""
    versioned_dfs = [
        df.withColumn("_turn", lit(version)) for version, df in enumerate(upsert_dfs)
    ]
    changes_df = reduce(DataFrame.union, versioned_dfs)
    unchanged_df = base_df.join(
        changes_df,
        [base_df[c].eqNullSafe(changes_df[c]) for c in key_cols],
        "left_anti",
    )
    if len(upsert_dfs) > 1:
        latest_version = F.max("_turn").over(Window.partitionBy(*key_cols))
        changes_df = changes_df.withColumn("_last", latest_version).filter(
            col("_turn") == col("_last")
        )
    return unchanged_df.union(changes_df.select(base_df.columns))
