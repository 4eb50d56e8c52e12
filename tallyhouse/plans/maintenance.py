"""Maintenance jobs outside the daily run: reruns, backfills, and adding and listing partitions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import create_summary_df, union_all
from tallyhouse.functions.time import (
    start_of_day_utc,
    format_month,
    utc_date,
    utc_month,
)
from tallyhouse.model import COLLECTIONS, EVENTS, SESSIONS, Collection, MonthRange
from tallyhouse.model.collections import LOAD_TIMESTAMP_COLUMN
from tallyhouse.model.tables import DATE, struct_of
from tallyhouse.operators.merge import full_outer_join_by_key
from tallyhouse.plans.loader import Loader
from tallyhouse.plans.progress import get_loaded_scans
from tallyhouse.session import map_concurrently
from tallyhouse.settings import Settings
from tallyhouse.sources.scans import ScanFolder, is_latest_scan
from tallyhouse.storage.warehouse import Warehouse

TIME_PARTITIONED_COLLECTIONS = [
    collection for collection in COLLECTIONS if collection.time_field
]


def extend_warehouse(warehouse: Warehouse, months: MonthRange) -> None:
    """Extend each time-partitioned table to cover ``months`` and replay its quarantine."""

    def extend_table(collection: Collection) -> None:
        loader = Loader(warehouse, collection)
        loader.add_months(months)
        loader.replay_quarantine()

    map_concurrently(
        warehouse.spark,
        extend_table,
        [c for c in TIME_PARTITIONED_COLLECTIONS if warehouse.has(c.table)],
    )


def rerun_latest_scan(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Reload the latest events scan as of the next day to show that only load timestamps change.

    Returns event counts by month and load timestamp, and how many the rerun added or changed.
    """
    warehouse = Warehouse(spark, target)
    documents = ScanFolder(spark, source).documents(EVENTS)
    loader = Loader(warehouse, EVENTS)
    loader.load_at_once(documents)
    before = loader.table.version()
    if latest := max(get_loaded_scans(before), default=None):
        reloader = Loader(
            warehouse, EVENTS, loaded_at=start_of_day_utc(latest + timedelta(days=1))
        )
        reloader.load_part(documents.filter(F.col("scan_date") == latest), "rerun")

    # Compare only rewritten partitions; the others reference the same files in both versions.
    after = loader.table.version()
    read = loader.table.read
    changed_partitions = after.changed_since(before)
    joined = full_outer_join_by_key(
        read(before, changed_partitions),
        read(after, changed_partitions),
        EVENTS.table.sort_key,
    )
    old, new = (
        F.col(side).dropFields(LOAD_TIMESTAMP_COLUMN) for side in ("old", "new")
    )
    compared = joined.select(
        "event_ts", "new.*", (~old.eqNullSafe(new)).alias("changed")
    )
    unchanged = read(after, after.partitions.keys() - changed_partitions).withColumn(
        "changed", F.lit(False)
    )
    events = compared.unionByName(unchanged.drop("event_id"))
    counts = events.groupBy(
        utc_month("event_ts").alias("month"), LOAD_TIMESTAMP_COLUMN
    ).agg(
        F.count(LOAD_TIMESTAMP_COLUMN).alias("events_cnt"),
        F.count_if("changed").alias("changed_cnt"),
    )
    return counts.withColumn("month", format_month("month"))


def backfill_one_month(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load from the latest scan only the sessions of the month ``backfill.months``.

    The earlier scans are loaded first if the table lacks them. The backfill neither reads nor
    writes another month's files. Returns the whole table by day, with what the backfill wrote.
    """
    months = Settings(spark).backfill_months
    documents = ScanFolder(spark, source).documents(SESSIONS)
    in_latest_scan = is_latest_scan(documents)
    in_backfill = in_latest_scan & months.holds(F.col("start_time"))
    loader = Loader(Warehouse(spark, target), SESSIONS)
    loader.load_at_once(documents.filter(~in_latest_scan))
    loader.load_part(documents.filter(in_backfill), f"backfill {months}")

    sessions = loader.table.read(bookkeeping=True)
    return sessions.groupBy(utc_date("start_time").alias("activity_date")).agg(
        F.count("*").alias("sessions_cnt"),
        F.count_if(in_backfill).alias("backfilled_cnt"),
        F.sum("session_duration_sec").alias("total_session_duration_sec"),
    )


def replay_after_adding_partitions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Extend the event table to ``replay.months`` and load quarantined events that are now valid.

    Events are read from the quarantine because the source may no longer retain them. Returns the
    recovered events; a second replay returns none.
    """
    loader = Loader(Warehouse(spark, target), EVENTS)
    loader.load_at_once(ScanFolder(spark, source).documents(EVENTS))
    before = loader.table.version()
    loader.add_months(Settings(spark).replay_months)
    loader.replay_quarantine()

    after = loader.table.version()
    changed_partitions = after.changed_since(before)
    recovered = loader.table.read(after, changed_partitions).join(
        loader.table.read(before, changed_partitions),
        EVENTS.table.sort_key,
        "left_anti",
    )
    month = format_month(utc_date("event_ts")).alias("month")
    return recovered.select("event_id", "event_ts", month, "event_type", "page_url")


def month_partition_layout(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the three time-partitioned tables and summarize each month, including empty ones."""
    scans = ScanFolder(spark, source)
    warehouse = Warehouse(spark, target)

    def load_and_summarize(collection: Collection) -> DataFrame:
        loader = Loader(warehouse, collection)
        loader.load_at_once(scans.documents(collection))
        version = loader.table.version()
        ts_col = collection.table.time_column
        df = loader.table.read(version).select(utc_month(ts_col).alias("month"), ts_col)
        month_rows = ({"month": month} for month in version.months.months())
        all_months = create_summary_df(spark, month_rows, struct_of(month=DATE))
        aggs = {
            "row_count": F.count(ts_col),
            "first_time": F.min(ts_col),
            "last_time": F.max(ts_col),
        }
        return (
            df.unionByName(all_months, allowMissingColumns=True)
            .groupBy("month")
            .agg(*(expr.alias(name) for name, expr in aggs.items()))
            .select(
                F.lit(collection.name).alias("table_name"),
                format_month("month").alias("month"),
                *aggs,
            )
        )

    return union_all(
        map_concurrently(spark, load_and_summarize, TIME_PARTITIONED_COLLECTIONS)
    )
