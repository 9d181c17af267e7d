"""Reference SQL for the jobs, one file per job, named after the job.

Each file is one DuckDB query over the raw tables registered as views under
their own names, at the default report clock 2026-09-01 00:00:00 UTC, and
states independently what the job returns. Tests compare each job with its
file; jobs whose result is approximate or depends on processing time have
none.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    files = resources.files(__name__).iterdir()
    return sorted(f.name[: -len(".sql")] for f in files if f.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of one job."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
