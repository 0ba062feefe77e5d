"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``NAME.sql`` computes the result of query ``NAME`` from the raw tables,
registered as views under their table names.  The tests run it next to the
Spark job and compare the two; it is never used by the jobs themselves.
Timestamps are compared as naive UTC (``ts AT TIME ZONE 'UTC'``) so the
result does not depend on the session time zone.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
