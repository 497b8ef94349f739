"""Job registry. A job is a function that takes a Spark session and a market data directory."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("coinloom.plans", "coinloom.streaming")
_jobs: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register ``function(spark, data_dir)`` as a CLI job under its function name."""
    _jobs[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed and sorted by name."""
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))


def get_reference_sql(function: Job) -> str | None:
    """Return the DuckDB reference query stored next to the job's module, if there is one."""
    path = Path(inspect.getfile(function)).with_name(f"{function.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
