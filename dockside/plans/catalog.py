"""Registry of jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from dockside.plans import (
    feeds,
    geography,
    history,
    ingest,
    learning,
    maintenance,
    publish,
    quality,
    reports,
    streams,
)

JOB_MODULES = (
    ingest,
    feeds,
    publish,
    quality,
    maintenance,
    reports,
    geography,
    history,
    streams,
    learning,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
