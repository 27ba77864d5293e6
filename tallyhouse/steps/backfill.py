"""Backfill processing of a stored table in time-based batches."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.functions.dates import start_of_day
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.steps import BatchStep


def run_in_time_batches(
    warehouse: Warehouse,
    step: BatchStep,
    df: DataFrame,
    time_col: str,
    batch_starts: Sequence[date],
    *source_tables: str,
) -> None:
    """Apply ``step`` to ``df`` in batches, starting a new batch at each date in ``batch_starts``.

    Each row gets a 1-based ``batch`` number. Pass only rows that the warehouse has not processed
    yet. An interrupted backfill resumes, unless the input ``source_tables`` have since changed.
    """
    stages = []
    for batch_number, (start, end) in enumerate(
        pairwise([None, *sorted(batch_starts), None]), start=1
    ):
        batch_df = df.withColumn("batch", lit(batch_number))
        if start is not None:
            batch_df = batch_df.filter(col(time_col) >= start_of_day(start))
        if end is not None:
            batch_df = batch_df.filter(col(time_col) < start_of_day(end))
        stages.append(partial(step, warehouse, batch_df))
    warehouse.run(
        step.__name__,
        stages,
        *batch_starts,
        warehouse.inputs.fingerprint(*source_tables),
    )


def get_pending_runs(completed_runs: int, run_starts: Sequence[date]) -> range:
    """Return the remaining planned run numbers, or just the next number if all are complete."""
    return range(completed_runs + 1, max(completed_runs, len(run_starts)) + 2)
