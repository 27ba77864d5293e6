"""The JSON manifest that lists the data directories of each warehouse table."""

from __future__ import annotations

import bisect
import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from tallyhouse.errors import ConcurrentChange
from tallyhouse.sources import files

MAX_VERSION = 10**9


@dataclass(frozen=True)
class TableEntry:
    """A table's schema, its base data directories, and the upserts that override rows by key."""

    schema: dict
    folders: list[str] = field(default_factory=list)
    upserts: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    bucket_by: tuple[str, int] | None = None


@dataclass(frozen=True)
class Manifest:
    """A snapshot of a warehouse. ``steps`` maps each step to its last published batch."""

    inputs: str
    version: int = 0
    tables: dict[str, TableEntry] = field(default_factory=dict)
    steps: dict[str, int] = field(default_factory=dict)


def read_latest(spark: SparkSession, root: str) -> Manifest | None:
    """Return the latest manifest in ``root``, or ``None`` if none has been published."""

    def is_missing(version: int) -> bool:
        return not files.exists(spark, _manifest_path(root, version))

    if is_missing(1):
        return None
    # Versions are contiguous, so a binary search finds the latest without listing them all.
    version = bisect.bisect_left(range(1, MAX_VERSION), True, key=is_missing)
    content = json.loads(files.read_text(spark, _manifest_path(root, version)))
    tables = {
        name: TableEntry(**entry) for name, entry in content.pop("tables").items()
    }
    return Manifest(tables=tables, **content)


def publish(spark: SparkSession, root: str, manifest: Manifest) -> None:
    """Commit ``manifest``, raising :class:`ConcurrentChange` if its version already exists."""
    try:
        files.write_text_atomically(
            spark, _manifest_path(root, manifest.version), json.dumps(asdict(manifest))
        )
    except FileExistsError as error:
        raise ConcurrentChange(
            f"{root} was changed meanwhile; run the job again."
        ) from error


def _manifest_path(root: str, version: int) -> str:
    return f"{root}/_manifests/{version:09d}.json"
