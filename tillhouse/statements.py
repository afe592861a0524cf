"""Reference SQL queries that define each job's expected output.

Each query is stored next to the job's module as ``sql/<job>.sql``. It runs on DuckDB against the source tables,
shares no code with the job, and serves as both its specification and its test oracle.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path


def get_sql_statement(job: Callable) -> str | None:
    """Return the job's reference query, or None if it has none because its output cannot be expressed in SQL."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
