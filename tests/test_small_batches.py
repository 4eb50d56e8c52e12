"""Tests that write cost is proportional to batch size and that compaction merges small files."""

from __future__ import annotations

import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tallyhouse.model import SESSIONS, USERS
from tallyhouse.plans.compaction import compact, compact_warehouse, vacuum
from tallyhouse.plans.loader import Loader
from tallyhouse.plans.marts import marts_run
from tallyhouse.plans.replication import replicate_sessions
from tallyhouse.sources.scans import ScanFolder
from tallyhouse.streaming.events import COUNTED_KEYS, stream_event_counts_hourly
from tallyhouse.streaming.tables import stream_user_activity_daily
from tests.disk import shuffled_bytes
from tests.results import query_common_tables, rows
from tests.shop import APRIL, MARCH, MAY, make_event, session, make_user


def make_numbered_session(n: int, **fields) -> dict:
    return session(
        f"s{n}", f"2024-01-{1 + n % 20:02}", **{"user_id": f"u{n % 70}", **fields}
    )


@pytest.fixture
def filled(spark, shop, warehouse):
    shop.scan(APRIL, user_sessions=[make_numbered_session(n) for n in range(200)])
    stream_user_activity_daily(spark, shop.path, warehouse.path)
    return warehouse


def test_dedup_key_folder_count_is_bounded_per_day(spark, shop, warehouse, configure):
    configure({"stream.maxFilesPerTrigger": 1})
    for n in range(9):
        shop.scan(MARCH, event_logs=[make_event(f"e{n}"), make_event(f"e{n // 2}")])
    counts_df = stream_event_counts_hourly(spark, shop.path, warehouse.path)
    assert rows(counts_df, "events_cnt", "deliveries") == [(9, 18)]
    assert len(warehouse.table(COUNTED_KEYS).version().folders("2024-01-10")) <= 3


def test_compaction_merges_small_files_and_preserves_rows(spark, odd_scans, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monthly_counts_sql = """
        SELECT collection, if(key_time = 0, 'all', strftime(make_timestamp(key_time), '%Y-%m')),
            count(DISTINCT (id, key_time)), 0
        FROM checked_keys WHERE fit GROUP BY 1, 2
    """
    report = rows(compact_warehouse(spark, odd_scans))
    assert [row[:4] for row in report] == query_common_tables(
        odd_scans, monthly_counts_sql
    )
    assert all(
        files_before > files_after == 1 for *_, files_before, files_after in report
    )


def test_compaction_respects_target_file_size(spark, shop, warehouse, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    loader = Loader(warehouse, USERS)
    shop.scan(MARCH, users=[make_user(f"u{n}") for n in range(200)])
    loader.load_scans(ScanFolder(spark, shop.path).documents(USERS))
    compact(loader.table, loader.table.folder.size("data") // 3 + 1)
    assert len(loader.table.read().inputFiles()) == 3


def test_compaction_writes_one_file_per_task_without_shuffle(
    spark, shop, warehouse, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    loader = Loader(warehouse, SESSIONS)
    shop.scan(
        MAY,
        user_sessions=[session(f"s{n}", f"2024-0{1 + n % 4}-15") for n in range(800)],
    )
    loader.load_scans(ScanFolder(spark, shop.path).documents(SESSIONS))
    rows_before = rows(loader.table.read(bookkeeping=True))
    bytes_before = shuffled_bytes(spark)
    compact(loader.table, loader.table.folder.size("data") // 10)
    assert shuffled_bytes(spark) == bytes_before
    task_ids = [
        file.rpartition("/part-")[2][:5] for file in loader.table.read().inputFiles()
    ]
    assert len(task_ids) == len(set(task_ids)) == 4 * 3
    assert rows(loader.table.read(bookkeeping=True)) == rows_before


def test_compaction_merges_deltas_without_leaving_intermediate_data(
    spark, shop, filled
):
    shop.scan(MAY, user_sessions=[make_numbered_session(100, user_id="other")])
    stream_user_activity_daily(spark, shop.path, filled.path)
    table = Loader(filled, SESSIONS).table
    rows_before = rows(table.read(bookkeeping=True))
    folders_before = table.folder.list("data")
    old_version, new_version = compact(table, 1_000)
    assert old_version.deltas and not new_version.deltas
    assert len(table.folder.list("data")) == len(folders_before) + 1
    assert (
        len(table.read().inputFiles()) > 1
        and rows(table.read(bookkeeping=True)) == rows_before
    )


def test_vacuum_deletes_only_current_run_superseded_data_after_retention(
    spark, shop, warehouse
):
    earlier_scan_path = shop.scan(
        MARCH, user_sessions=[session("s1"), session(None)]
    ).path
    replicate_sessions(spark, earlier_scan_path, warehouse.path)
    shop.scan(APRIL, user_sessions=[session("s2")]).scan(
        MAY, user_sessions=[session("s3")]
    )
    loader = Loader(warehouse, SESSIONS)
    loader.load_scans(ScanFolder(spark, shop.path).documents(SESSIONS))
    table = loader.table
    unowned_path, owned_path = (
        table.version(number).partitions["2024-01-01"] for number in (1, 2)
    )

    assert vacuum(table, timedelta(hours=1)) == [] and table.folder.exists(owned_path)
    assert vacuum(table, timedelta()) == [table.folder / unowned_path]
    assert table.folder.exists(unowned_path) and not table.folder.exists(owned_path)
    assert table.read().count() == 3 and loader.quarantined().count() == 1
    assert set(rows(marts_run(spark, warehouse.path), "records")) == {(3,)}
