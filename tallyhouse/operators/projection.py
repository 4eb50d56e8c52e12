"""Projection of nested documents into flat, typed warehouse rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.time import midnight_utc
from tallyhouse.model import Collection
from tallyhouse.model.collections import LOAD_TIMESTAMP_COLUMN, LINEAGE_SCHEMA


def flatten(documents: DataFrame, collection: Collection, **extra: Column) -> DataFrame:
    """Select the table's columns except the load timestamp, plus lineage and ``extra`` columns.

    Call this before deduplicating, so that element counts are shuffled instead of whole arrays.
    """
    names = [
        name for name in collection.table.columns.names if name != LOAD_TIMESTAMP_COLUMN
    ]
    return documents.select(
        *map(collection.warehouse_column, names),
        *LINEAGE_SCHEMA.names,
        *(value.alias(name) for name, value in extra.items()),
    )


def with_load_timestamp(
    df: DataFrame, collection: Collection, loaded_at: datetime | None = None
) -> DataFrame:
    """Add the load timestamp if the table has one: ``loaded_at``, or 00:00 UTC on the scan date."""
    if not collection.stamped:
        return df
    return df.withColumn(
        LOAD_TIMESTAMP_COLUMN,
        F.lit(loaded_at) if loaded_at else midnight_utc("scan_date"),
    )


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often later steps reference it.

    With ``withColumn``, the optimizer would inline the expression into every filter that it pushes
    down. Wrapping the expression in a generator blocks that pushdown.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))
