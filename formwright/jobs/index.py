"""Look up the built-in jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from formwright.jobs import (
    audits,
    cells,
    discovery,
    intake,
    learning,
    normalization,
    quality,
    sizing,
    splits,
    streams,
    warehouse,
)

JOB_MODULES = (
    normalization,
    warehouse,
    intake,
    cells,
    audits,
    splits,
    quality,
    discovery,
    sizing,
    learning,
    streams,
)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the job modules, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
