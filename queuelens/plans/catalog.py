"""Registry of jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from queuelens.plans import (
    accuracy,
    audits,
    classification,
    customers,
    dry_runs,
    ingest,
    labels,
    live,
    queues,
    teams,
    triage,
)

MODULES = (
    triage,
    ingest,
    audits,
    teams,
    queues,
    customers,
    labels,
    accuracy,
    classification,
    live,
    dry_runs,
)


def discover_jobs(module) -> dict[str, Callable[..., DataFrame]]:
    """Return functions defined in ``module`` whose first parameters are ``(spark, data_dir)``, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = {name: job for module in MODULES for name, job in discover_jobs(module).items()}
