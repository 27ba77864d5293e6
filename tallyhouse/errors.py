"""Exceptions that callers can handle. A step that raises one leaves all tables unchanged."""

from collections.abc import Iterable


class TallyhouseError(Exception):
    """Base class for all errors raised by this library."""


class InvalidOption(TallyhouseError, ValueError):
    """An argument is out of range or conflicts with another argument."""


class UnknownTable(TallyhouseError):
    """The table name is not recognized."""

    def __init__(self, table: str, known: Iterable[str]):
        super().__init__(
            f"There is no table {table!r}; choose from {', '.join(sorted(known))}."
        )


class SchemaMismatch(TallyhouseError):
    """An input table does not match its declared schema."""


class InvalidOrderBatch(TallyhouseError):
    """An atomic batch of orders contains a request that cannot be placed."""


class CategoryInUse(TallyhouseError):
    """A delete targets a category that still has products."""


class InvalidSort(TallyhouseError):
    """A search's sort specification is not a list of catalog columns."""


class NotAWarehouse(TallyhouseError):
    """A warehouse maintenance job was given a directory that is not a warehouse."""


class ConcurrentChange(TallyhouseError):
    """Another writer modified the warehouse while a step was running."""


class LostCheckpoint(TallyhouseError):
    """A stream restarted from scratch but its tables hold later batches, so it would skip rows."""


class NoSharedFolder(TallyhouseError):
    """The cluster has no shared directory configured that all executors can access."""
