"""Reference SQL statements, in the DuckDB dialect, that define each job's expected output."""

from __future__ import annotations

from importlib import resources


def load() -> dict[str, str]:
    """Return the reference SQL for each job that has it, keyed by job name."""
    sql_dir = resources.files(__package__) / "sql"
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sorted(sql_dir.iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql")
    }
