"""Reference SQL (DuckDB dialect) stating what each exactly-defined job returns.

Each ``<job>.sql`` file reads the line tables as views named after them and returns the same
columns as the job. The test suite runs both and compares the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """``{job name: SQL text}`` for every reference query shipped with the package."""
    folder = resources.files(__package__)
    return {entry.name[:-4]: entry.read_text()
            for entry in folder.iterdir() if entry.name.endswith(".sql")}
