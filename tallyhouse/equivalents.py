"""Reference implementations of the jobs in DuckDB SQL.

The queries are in the ``sql`` directory next to each job's module. They share no code with the jobs
and read the raw scans as tables named after the collections, so tests can compare the results of
two independent implementations.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def get_equivalent_sql(job: Callable[..., object]) -> str | None:
    """Return a complete query equivalent to ``job``, or None if it can't be expressed in SQL."""
    sql_file = files(job.__module__.rpartition(".")[0]) / "sql" / f"{job.__name__}.sql"
    return with_ctes(sql_file.read_text("utf-8")) if sql_file.is_file() else None


def with_ctes(query: str) -> str:
    """Prepend the shared common table expressions, such as ``loaded_sessions``, to a query."""
    ctes = (files("tallyhouse.sources") / "sql" / "common_tables.sql").read_text(
        "utf-8"
    )
    return f"{ctes}SELECT * FROM (\n{query}\n)"
