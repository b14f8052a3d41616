"""Reference SQL (DuckDB dialect) stating what some queries return.

Each file is named for the query it describes and reads the input tables as
views under their own names. The SQL is a plain restatement used to test the
Spark jobs, not an execution path.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
