"""Deduplication by business key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, key: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row for each key in the given order.

    Spark plans ``row_number = 1`` with a group limit on both sides of the shuffle, so each map
    task emits at most one row per key, regardless of how many duplicates it holds.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def latest_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep each key's first row from its latest scan, as loading the scans in order would."""
    return first_per_key(df, key, F.desc("scan_date"), "ingest_seq")


def first_per_scan(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate within each scan as a load does, keeping the first ingested row per key."""
    return first_per_key(df, [*key, "scan_date"], "ingest_seq")


def scan_window(key: Sequence[str]) -> Window:
    """Return a per-key window in scan order (at most one row per scan after ``first_per_scan``)."""
    return Window.partitionBy(*key).orderBy("scan_date")
