"""Registry for looking up jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from countyweave.jobs import (
    analysis,
    audits,
    checks,
    database,
    health,
    homelessness,
    housing,
    incremental,
    ingest,
    loading,
    modelling,
    refresh,
    reports,
    staging,
    stored,
    streams,
)

Job = Callable[..., DataFrame]

MODULES = (
    refresh,
    ingest,
    staging,
    loading,
    incremental,
    database,
    streams,
    reports,
    stored,
    audits,
    checks,
    health,
    housing,
    homelessness,
    analysis,
    modelling,
)


def all_jobs() -> dict[str, Job]:
    """Return all public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
