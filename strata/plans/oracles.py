"""DuckDB SQL stating what some jobs return, kept beside the jobs as .sql files.

The SQL reads the landing tables by name and is used to test the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def all_sql() -> dict[str, str]:
    """Job name to its SQL, for every ``<job>.sql`` file in this package."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
