"""Independent SQL statements of what several jobs compute.

Each ``<name>.sql`` file states, in plain SQL over the input tables
registered as views under their own names, the result of the job of the
same name.  The test suite runs them on DuckDB and compares the rows with
the Spark jobs' output.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all statements shipped with the package."""
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
