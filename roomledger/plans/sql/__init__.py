"""Reference SQL (DuckDB dialect) stating what some jobs return, used by the tests.

Each file is named after the job it states and reads the upload tables as
views of the same names.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
