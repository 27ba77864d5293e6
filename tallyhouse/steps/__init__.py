"""Pipeline steps: functions that read a warehouse and return writes to publish atomically.

Batch and streaming jobs share these steps, so both apply the same rules. Steps that consume a feed
are idempotent: they commit the processed IDs with their output and skip those IDs on redelivery.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallyhouse.sources.warehouse import Warehouse, Write

# A step that processes one batch of rows from a stream or a backfill.
BatchStep = Callable[[Warehouse, DataFrame], Sequence[Write]]
