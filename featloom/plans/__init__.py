"""Built-in jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that persist tables, models or reports also take a ``work_dir``. Each module's ``*_sql`` companion provides
equivalent DuckDB reference queries where SQL can express the job, and the tests compare the results.
"""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function as a CLI job and return it unchanged."""
    _JOBS[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Discover and return all batch and streaming jobs, keyed by name."""
    for package in map(
        importlib.import_module, ("featloom.plans", "featloom.streaming")
    ):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))
