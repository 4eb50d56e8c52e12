"""Read warehouse tables and marts for reports.

Each report takes a source directory. If it is a warehouse, the published tables are read. If it
holds raw scans, the same rows are derived in a single pass over all scans, and nothing is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model import Collection, Mart
from tallyhouse.model.marts import LAST_REFRESHED
from tallyhouse.operators.dedup import (
    first_per_key,
    first_per_scan,
    latest_per_key,
    scan_window,
)
from tallyhouse.operators.projection import flatten
from tallyhouse.operators.validation import Constraints
from tallyhouse.settings import Settings
from tallyhouse.sources.scans import ScanFolder, previous_scan_date, list_scan_dates
from tallyhouse.storage.warehouse import Warehouse


def read_table_rows(
    spark: SparkSession, source_dir: str, collection: Collection, **extra: Column
) -> DataFrame:
    """Read a collection's warehouse table. ``extra`` may reference fields stored in the table."""
    warehouse = Warehouse(spark, source_dir)
    if warehouse.has(collection.table):
        return warehouse.read(collection.table).withColumns(extra)
    return read_deduplicated_rows(spark, source_dir, collection, **extra)


def read_deduplicated_rows(
    spark: SparkSession, scans_dir: str, collection: Collection, **extra: Column
) -> DataFrame:
    """Return the latest valid row per key across scans. ``extra`` may use any document field."""
    valid_rows = read_valid_rows(spark, scans_dir, collection, **extra)
    return latest_per_key(valid_rows, collection.table.sort_key)


def read_valid_rows(
    spark: SparkSession, scans_dir: str, collection: Collection, **extra: Column
) -> DataFrame:
    """Return all valid scanned documents as warehouse rows, including duplicates."""
    documents = ScanFolder(spark, scans_dir).documents(collection, store_id=True)
    constraints = Constraints(collection, Settings(spark).months)
    return flatten(constraints.accepted(documents), collection, **extra)


def read_mart_rows(spark: SparkSession, source_dir: str, mart: Mart) -> DataFrame:
    """Read a mart as upserted after every load. Now-empty groups have ``last_refreshed`` set."""
    warehouse = Warehouse(spark, source_dir)
    if warehouse.has(mart.table):
        return warehouse.table(mart.table).read(bookkeeping=True)

    # A row version is valid until a later scan supersedes it. A group's latest values therefore
    # come from its current rows or, if it has none, from its most recently superseded rows.
    key = mart.source.table.sort_key
    deduplicated = first_per_scan(read_valid_rows(spark, source_dir, mart.source), key)
    versions = deduplicated.withColumn(
        "until", F.lead("scan_date").over(scan_window(key))
    )
    groups = first_per_key(
        mart.aggregate(versions, "until"), mart.table.key, F.desc_nulls_first("until")
    )
    scan_dates = list_scan_dates(ScanFolder(spark, source_dir).documents(mart.source))
    return groups.withColumn(
        LAST_REFRESHED, previous_scan_date(F.col("until"), scan_dates)
    ).drop("until")
