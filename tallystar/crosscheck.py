"""Reference DuckDB queries for verifying job results, written for clarity rather than scale.

Each job's query is stored in ``sql/<job name>.sql`` next to its module. It reads the five source tables as views
and may use the shared definitions in ``crosscheck.sql``.
"""

from importlib import resources
from importlib.resources.abc import Traversable

from tallystar.jobs import Job


def _get_sql_file(job: Job) -> Traversable:
    return (
        resources.files(job.__module__.rpartition(".")[0])
        / "sql"
        / f"{job.__name__}.sql"
    )


def has_sql(job: Job) -> bool:
    """Return whether a job has a reference query. Estimates, models and searches cannot be expressed in SQL."""
    return _get_sql_file(job).is_file()


def add_shared_definitions(query: str) -> str:
    """Prepend the shared definitions to make a query self-contained."""
    definitions = (resources.files(__package__) / "crosscheck.sql").read_text(
        encoding="utf-8"
    )
    return f"{definitions}SELECT * FROM (\n{query}\n)"


def get_job_sql(job: Job) -> str:
    """Return a single query that produces the same rows and columns as the job."""
    return add_shared_definitions(_get_sql_file(job).read_text(encoding="utf-8"))
