"""Reference SQL of the reports, for checking them against another engine.

Each ``sql/<name>.sql`` file states in plain SQL (left joins, NOT EXISTS,
DISTINCT) what the report of that name returns, over tables registered as
views under their own names. The Spark plans are written independently, so
agreement checks the rewrites (pre-aggregation, semi-joins) as well.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of one report."""
    return resources.files("ledgerlens.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all reports that have reference SQL."""
    folder = resources.files("ledgerlens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
