"""All jobs by name, for the command line and for schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tallyhouse.plans import (
    catalog,
    customers,
    inventory,
    layouts,
    learning,
    logs,
    orders,
    retirement,
    runs,
    sales,
    sql_calls,
    staff,
    streams,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    customers,
    staff,
    sales,
    orders,
    inventory,
    catalog,
    retirement,
    logs,
    layouts,
    sql_calls,
    runs,
    streams,
    learning,
)


def discover_jobs(subject: ModuleType) -> dict[str, Job]:
    """The jobs of one subject: the public functions that its module defines."""
    return {
        name: member
        for name, member in vars(subject).items()
        if inspect.isfunction(member)
        and member.__module__ == subject.__name__
        and not name.startswith("_")
    }


def requires_options(job: Job) -> bool:
    """Whether a job needs more than a session and a folder of tables."""
    _, _, *options = inspect.signature(job).parameters.values()
    return any(option.default is option.empty for option in options)


JOBS = {
    name: job for subject in JOB_MODULES for name, job in discover_jobs(subject).items()
}
