"""Reference SQL (DuckDB dialect) for jobs whose result can be stated exactly.

Each ``<job>.sql`` file computes what the job of the same name in
:mod:`bistroflow.jobs` returns, with the same default parameters, over
views named after the tables.  The test suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
