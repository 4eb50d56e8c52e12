"""Integrity checks that validate stored tables against their constraints.

Loads enforce the constraints, but retention jobs or manual edits can still modify the files.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyhouse.functions.conditions import any_of
from tallyhouse.storage.table import Table


def find_integrity_errors(table: Table) -> list[str]:
    """Validate a table's latest version in a single pass and return any integrity errors."""
    spec, version = table.spec, table.version()
    required_columns = (
        name for name in spec.columns.names if name not in spec.nullable
    )
    is_out_of_range = F.lit(False)
    if spec.within_months:
        is_out_of_range = ~spec.day().between(
            version.months.first, version.months.last_day
        )

    df = table.read(version)
    key_stats = df.groupBy(*spec.key).agg(
        F.count("*").alias("rows"),
        F.count_if(any_of(map(F.isnull, required_columns))).alias("incomplete"),
        F.count_if(is_out_of_range).alias("outside"),
    )
    sums = (
        F.coalesce(F.sum(name), F.lit(0)) for name in ("rows", "incomplete", "outside")
    )
    key_count, row_count, incomplete_count, out_of_range_count = key_stats.agg(
        F.count("*"), *sums
    ).first()
    checks = {
        f"{row_count} rows are stored, but {version.rows} were published": row_count
        != version.rows,
        f"{row_count - key_count} rows repeat a key": row_count != key_count,
        f"{incomplete_count} rows lack a required value": incomplete_count,
        f"{out_of_range_count} rows lie outside {version.months}": out_of_range_count,
    }
    return [message for message, failed in checks.items() if failed]
