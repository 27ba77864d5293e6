"""Streaming sink that applies each micro-batch to a warehouse exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.errors import LostCheckpoint
from tallyhouse.sources.scratch import pin
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.steps import BatchStep


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    step: BatchStep,
    every: str | None = None,
    stateful: bool = False,
) -> StreamingQuery:
    """Start a query that runs ``step`` on each micro-batch.

    A query restarted with the same ``name`` resumes from its checkpoint. ``every`` is the trigger
    interval, such as ``"1 minute"``; if it is omitted, the query stops once it has processed all
    available data. A ``stateful`` stream uses update mode and emits the rows each batch updated.
    """
    step_id = warehouse.step_id(name)
    checkpoint = f"{warehouse.root}/_streams/{step_id}"

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id < warehouse.last_batch(step_id):
            raise LostCheckpoint(f"{name} is behind its tables; restore {checkpoint}.")
        # Spark commits a batch's state only when the batch is fully consumed, so materialize a
        # stateful batch even if its step has already been published.
        batch_df = pin(batch) if stateful else batch
        warehouse.apply(step_id, lambda: step(warehouse, batch_df), batch_id)

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return (
        stream.writeStream.foreachBatch(apply_batch)
        .outputMode("update" if stateful else "append")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
