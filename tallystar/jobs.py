"""Registry of built-in jobs: functions that take a SparkSession and a data directory and return a DataFrame."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

JOB_PACKAGES = (
    "audits",
    "history",
    "learning",
    "plans",
    "reports",
    "staffing",
    "streaming",
)

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function as a CLI job under its own name."""
    _JOBS[function.__name__] = function
    return function


def import_job_modules() -> None:
    """Import every module in ``JOB_PACKAGES`` so that its jobs are registered."""
    for name in JOB_PACKAGES:
        package = importlib.import_module(f"tallystar.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)


def all_jobs() -> dict[str, Job]:
    """Return all registered jobs, keyed and sorted by name."""
    import_job_modules()
    return dict(sorted(_JOBS.items()))
