"""Helpers for comparing Spark and DuckDB results as plain Python values."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.equivalents import get_equivalent_sql, with_ctes
from tests.shop import SCHEMAS


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples. Arrays become tuples; timestamps are tz-aware."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    records = table.select(columns or table.column_names).to_pylist()
    normalized_rows = [
        tuple(map(_normalize_value, record.values())) for record in records
    ]
    return sorted(
        normalized_rows, key=lambda row: [_nulls_first_sort_key(value) for value in row]
    )


def stored_files(folder: str) -> set[Path]:
    return {path for path in Path(folder).rglob("*") if path.is_file()}


def run_sql(folder: str | Path, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name, schema in SCHEMAS.items():
            connection.register(
                name, ds.dataset(f"{folder}/{name}.parquet", schema).to_table()
            )
        return connection.sql(statement).to_arrow_table()


def query_common_tables(folder: str | Path, query: str) -> list[tuple]:
    """Run a DuckDB query against the shared CTEs, such as ``loaded_sessions``."""
    return rows(run_sql(folder, with_ctes(query)))


def assert_matches_sql(result: DataFrame | pa.Table, job, folder: str | Path) -> None:
    """Assert that the schema and rows match the job's equivalent SQL over scans in ``folder``."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(folder, get_equivalent_sql(job))
    assert _schema_string(actual) == _schema_string(expected)
    actual_counts = Counter(rows(actual))
    expected_counts = Counter(rows(expected))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"


def _schema_string(table: pa.Table) -> str:
    return from_arrow_schema(table.schema, prefer_timestamp_ntz=True).simpleString()


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return round(value, 12) if isinstance(value, float) else value


def _nulls_first_sort_key(value) -> tuple:
    if isinstance(value, tuple):
        return (1, [_nulls_first_sort_key(item) for item in value])
    return (0, 0) if value is None else (1, value)
