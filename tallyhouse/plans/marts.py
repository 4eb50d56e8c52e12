"""Jobs that build and refresh the two daily marts."""

from __future__ import annotations

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import create_summary_df, union_all
from tallyhouse.model import (
    MARTS,
    SESSIONS,
    SUPPORT_EFFICIENCY,
    USER_ACTIVITY,
    Grain,
    Mart,
)
from tallyhouse.model.tables import BIGINT, DATE, TEXT, struct_of
from tallyhouse.plans.daily import run_daily
from tallyhouse.plans.loader import Batch, Loader
from tallyhouse.plans.progress import get_loaded_scans
from tallyhouse.plans.refresher import Refresher, RefreshReport
from tallyhouse.session import map_concurrently, run_concurrently
from tallyhouse.sources.scans import ScanFolder
from tallyhouse.storage.warehouse import Warehouse

REFRESH_REPORTS = struct_of(
    scan_date=DATE,
    mart=TEXT,
    records=BIGINT,
    inserted=BIGINT,
    updated=BIGINT,
    stale=BIGINT,
    rows_after=BIGINT,
)


def build_mart_incrementally(
    source: ScanFolder, warehouse: Warehouse, mart: Mart
) -> DataFrame:
    """Load a mart's source scan by scan, upsert the mart after each, and return it."""
    run_daily(source, warehouse, [mart.source], [mart])
    return warehouse.read(mart.table)


def rebuild_mart(source: ScanFolder, warehouse: Warehouse, mart: Mart) -> DataFrame:
    """Load pending scans into a mart's source table, fully rebuild the mart, and return it."""
    Loader(warehouse, mart.source).load_at_once(source.documents(mart.source))
    Refresher(warehouse, mart).rebuild()
    return warehouse.read(mart.table)


def refresh_marts(
    warehouse: Warehouse, through: date | None = None
) -> list[RefreshReport]:
    """Upsert the marts from committed warehouse data. Nothing else is read or written."""
    refreshers = [Refresher(warehouse, mart) for mart in get_available_marts(warehouse)]
    return map_concurrently(warehouse.spark, lambda r: r.upsert(through), refreshers)


def get_available_marts(warehouse: Warehouse) -> list[Mart]:
    """Return the marts whose source table exists in the warehouse."""
    return [mart for mart in MARTS if warehouse.has(mart.source.table)]


def marts_run(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Refresh both marts for each loaded scan date and return a report per refresh.

    If ``source`` or ``target`` is an existing warehouse, only that warehouse is read and no scans
    are loaded. A new warehouse is first populated from the scans in ``source``.
    """
    warehouse = Warehouse(spark, source)
    if not get_available_marts(warehouse):
        warehouse = Warehouse(spark, target)
    if marts := get_available_marts(warehouse):
        scans = {
            scan for mart in marts for scan in Refresher(warehouse, mart).scans_behind()
        }
        reports = [
            report
            for scan in sorted(scans)
            for report in refresh_marts(warehouse, scan)
        ]
    else:
        runs = run_daily(
            ScanFolder(spark, source), warehouse, [mart.source for mart in MARTS]
        )
        reports = [report for run in runs for report in run.refreshes]
    return create_summary_df(spark, map(asdict, reports), REFRESH_REPORTS)


def marts_from_warehouse(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Refresh both marts from warehouse data only, and count their groups and records by date.

    If ``source`` contains scans rather than a warehouse, the marts are refreshed twice to show that
    they reflect only committed data: in the ``pending`` phase, after a separate step has loaded all
    but each table's latest scan, and in the ``loaded`` phase, after the latest scans are loaded.
    """
    if get_available_marts(source_warehouse := Warehouse(spark, source)):
        return _refresh_stats_by_date(source_warehouse, "loaded")
    scans = ScanFolder(spark, source)
    warehouse = Warehouse(spark, target)

    def load_all_but_latest(mart: Mart) -> tuple[Loader, Batch]:
        loader = Loader(warehouse, mart.source)
        pending = loader.pending(scans.documents(mart.source))
        loader.load(pending.only(*pending.scans[:-1]))
        return loader, pending.only(*pending.scans[-1:])

    deferred_loads = map_concurrently(spark, load_all_but_latest, MARTS)
    pending_stats = _refresh_stats_by_date(warehouse, "pending")
    map_concurrently(spark, lambda args: Loader.load(*args), deferred_loads)
    return pending_stats.union(_refresh_stats_by_date(warehouse, "loaded"))


def user_activity_daily(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain the mart of sessions, time spent, pages and actions per day and user.

    Each session is attributed entirely to its UTC start date. The mart is upserted, so a group
    whose sessions were all reassigned to another user keeps its last values.
    """
    return build_mart_incrementally(
        ScanFolder(spark, source), Warehouse(spark, target), USER_ACTIVITY
    )


def support_efficiency_daily(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain the mart of tickets, mean hours and open tickets per day, issue type and status.

    The mart is upserted, so a group whose tickets have all changed status keeps its last values.
    """
    return build_mart_incrementally(
        ScanFolder(spark, source), Warehouse(spark, target), SUPPORT_EFFICIENCY
    )


def user_activity_rebuild(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the user activity mart from the warehouse, dropping groups with no sessions left."""
    return rebuild_mart(
        ScanFolder(spark, source), Warehouse(spark, target), USER_ACTIVITY
    )


def support_efficiency_rebuild(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the support mart from the warehouse, so that no closed ticket shows as open."""
    return rebuild_mart(
        ScanFolder(spark, source), Warehouse(spark, target), SUPPORT_EFFICIENCY
    )


def user_activity_incremental(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge only the groups changed by the latest scan into the user activity mart.

    The mart is first refreshed through the previous scan. Only the changes are written, so files
    for all other days are untouched, including in the mart maintained by ``user_activity_daily``.
    Returns the changes.
    """
    warehouse = Warehouse(spark, target)
    loader = Loader(warehouse, SESSIONS)
    refresher = Refresher(warehouse, USER_ACTIVITY, Grain.DAY)
    pending = loader.pending(ScanFolder(spark, source).documents(SESSIONS))
    scans = sorted({*get_loaded_scans(loader.table.version()), *pending.scans})
    earlier, latest = scans[:-1], scans[-1:]
    loader.load(pending.only(*earlier))
    run_concurrently(
        spark,
        lambda: refresher.recompute(through=max(earlier, default=date.min)),
        lambda: loader.load(pending.only(*latest)),
    )
    return refresher.apply_changes().drop("avg_session_duration_sec")


def _refresh_stats_by_date(warehouse: Warehouse, phase: str) -> DataFrame:
    refresh_marts(warehouse)

    def count_by_date(mart: Mart) -> DataFrame:
        labels = F.lit(phase).alias("phase"), F.lit(mart.name).alias("mart")
        grouped = warehouse.read(mart.table).groupBy(
            *labels, mart.table.day().alias("mart_date")
        )
        return grouped.agg(
            F.count("*").alias("groups_cnt"), F.sum(mart.record_count).alias("records")
        )

    return union_all(map(count_by_date, get_available_marts(warehouse)))
