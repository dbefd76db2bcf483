"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file computes the same result as the job of that name
over the stored tables registered as views under their table names. Tests
run both and compare; the SQL is a statement of the result, not a plan.
"""

from __future__ import annotations

from importlib import resources


def _sql_dir():
    return resources.files("inmoframe.plans").joinpath("sql")


def reference_sql(job: str) -> str:
    return _sql_dir().joinpath(f"{job}.sql").read_text(encoding="utf-8")


def all_queries() -> dict[str, str]:
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in _sql_dir().iterdir()
        if entry.name.endswith(".sql")
    }
