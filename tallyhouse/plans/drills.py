"""Drills that test the warehouse's recovery and concurrency guarantees on real data and storage.

Both depend on the file system's rename semantics, so run them before adopting a new file system.
Each uses its own scratch warehouse and never touches the configured one.
"""

from __future__ import annotations

import threading
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.time import format_month, utc_month
from tallyhouse.model import SESSIONS, TICKETS, USER_ACTIVITY
from tallyhouse.model.collections import LINEAGE_SCHEMA
from tallyhouse.model.marts import is_closed
from tallyhouse.operators.merge import full_outer_join_by_key
from tallyhouse.plans.loader import Batch, Loader
from tallyhouse.plans.progress import get_loaded_scans
from tallyhouse.plans.refresher import Refresher
from tallyhouse.session import run_concurrently
from tallyhouse.sources.published import read_deduplicated_rows
from tallyhouse.sources.scans import ScanFolder, list_scan_dates
from tallyhouse.storage.scratch import materialize, new_scratch_path
from tallyhouse.storage.table import Table, Version
from tallyhouse.storage.warehouse import Warehouse


class LoadInterruptedError(Exception):
    """Raised to interrupt a load after its data is written but before it is committed."""


class TornReadError(AssertionError):
    """Raised when a reader sees rows that match no single published version."""


def restart_after_stop(spark: SparkSession, source: str) -> DataFrame:
    """Interrupt the last ticket load between write and commit, restart it and report both states.

    Phase ``stopped`` is what readers see before the restart: only the earlier scans. The restart
    relies solely on persisted state and loads only the missing scan.
    """
    documents = ScanFolder(spark, source).documents(TICKETS)
    path = new_scratch_path(spark, "drill")
    last_scan = max(list_scan_dates(documents), default=None)

    def interrupt_last_load(_: Table, draft: Version) -> None:
        if last_scan in get_loaded_scans(draft):
            raise LoadInterruptedError

    with suppress(LoadInterruptedError):
        Loader(Warehouse(spark, path, gate=interrupt_last_load), TICKETS).load_scans(
            documents
        )

    warehouse = Warehouse(spark, path)
    stopped_counts = materialize(
        _count_tickets_by_month(warehouse, "stopped"), "stopped"
    )
    Loader(warehouse, TICKETS).load_scans(documents)
    return stopped_counts.union(_count_tickets_by_month(warehouse, "resumed"))


def overlapping_runs(spark: SparkSession, source: str) -> DataFrame:
    """Run a retried session load, the next load and a mart refresh concurrently on one table.

    Both loads block until each has written against the same base version, so one must hit a commit
    conflict and retry. Per month, ``lost_updates`` counts the sessions that differ from loading the
    scans sequentially, and ``mart_sessions`` counts the sessions in the mart once it has caught up.
    ``lost_updates`` must be 0 and ``mart_sessions`` must equal ``sessions_cnt``.
    """
    path = new_scratch_path(spark, "drill")
    warehouse = Warehouse(spark, path)
    loader = Loader(warehouse, SESSIONS)
    refresher = Refresher(warehouse, USER_ACTIVITY)
    pending = loader.pending(ScanFolder(spark, source).documents(SESSIONS))
    loader.load(pending.only(*pending.scans[:-1]))

    batches = pending.by_scan()[-2:]
    commit_barrier = threading.Barrier(len(batches) or 1)

    def wait_for_writers(_: Table, __: Version) -> None:
        with suppress(threading.BrokenBarrierError):
            commit_barrier.wait()

    def load_batch(batch: Batch) -> None:
        try:
            Loader(Warehouse(spark, path, gate=wait_for_writers), SESSIONS).load(batch)
        finally:
            commit_barrier.abort()

    def refresh_and_verify() -> None:
        report = refresher.upsert()
        total = refresher.table.read().agg(F.sum("sessions_cnt")).first()[0] or 0
        if total != report.records:
            raise TornReadError(
                f"read {total} sessions of a version that has {report.records}"
            )

    run_concurrently(
        spark, refresh_and_verify, *(partial(load_batch, batch) for batch in batches)
    )
    refresher.recompute()
    return _audit_sessions(warehouse, read_deduplicated_rows(spark, source, SESSIONS))


def _count_tickets_by_month(warehouse: Warehouse, phase: str) -> DataFrame:
    group_keys = F.lit(phase).alias("phase"), utc_month("created_at").alias("month")
    tickets = warehouse.read(TICKETS.table)
    counts = tickets.groupBy(*group_keys).agg(
        F.count("*").alias("tickets_cnt"),
        F.count_if(~is_closed()).alias("open_tickets_cnt"),
        F.sum("messages_count").alias("messages_total"),
    )
    return counts.withColumn("month", format_month("month"))


def _audit_sessions(warehouse: Warehouse, expected: DataFrame) -> DataFrame:
    key = SESSIONS.table.sort_key
    actual = warehouse.table(SESSIONS.table).read(bookkeeping=True)
    joined = full_outer_join_by_key(
        *(df.select(*key, *LINEAGE_SCHEMA.names) for df in (expected, actual)), key
    )
    sessions = joined.select(utc_month("start_time").alias("month"), "old", "new")
    mart_counts = warehouse.read(USER_ACTIVITY.table).select(
        F.trunc("activity_date", "month").alias("month"), "sessions_cnt"
    )
    combined = sessions.unionByName(mart_counts, allowMissingColumns=True)
    counts = combined.groupBy("month").agg(
        F.count("new").alias("sessions_cnt"),
        F.count_if(~F.col("old").eqNullSafe(F.col("new"))).alias("lost_updates"),
        F.coalesce(F.sum("sessions_cnt"), F.lit(0)).alias("mart_sessions"),
    )
    return counts.withColumn("month", format_month("month"))
