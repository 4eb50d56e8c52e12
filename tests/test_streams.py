"""Tests that streaming results are independent of arrival order, batch boundaries and restarts."""

from __future__ import annotations

import itertools
import random
import threading
import time

import pyarrow.dataset as ds
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.model import SESSIONS
from tallyhouse.plans.loader import Loader
from tallyhouse.sources.scans import ScanFolder
from tallyhouse.storage.files import Folder
from tallyhouse.streaming.events import stream_dedup_events, stream_event_counts_hourly
from tallyhouse.streaming.lines import (
    routed_lines_landing_zone,
    stream_route_json_lines,
)
from tallyhouse.streaming.tables import (
    stream_replicate_sessions,
    stream_support_efficiency_daily,
    stream_user_activity_daily,
)
from tests.results import query_common_tables, assert_matches_sql, rows
from tests.shop import APRIL, MARCH, SCHEMAS, make_event, make_line, session


def fail_after(func):
    def call_then_raise(*args):
        func(*args)
        raise ConnectionError("made-up power cut")

    return call_then_raise


@pytest.fixture
def rough_ride(spark, odd_scans, shop, warehouse, monkeypatch):
    """Provide a function that runs a streaming job through a crash and returns its final result.

    The collection's rows are randomly split into three files, one added before each run. The first
    run succeeds, the second fails right after its first visible side effect, and the third
    recovers from that failure.
    """

    def run_with_restarts(job, collection: str):
        records = (
            ds.dataset(f"{odd_scans}/{collection}.parquet", SCHEMAS[collection])
            .to_table()
            .to_pylist()
        )
        random.Random(5).shuffle(records)
        scans = (
            shop.scan(MARCH, **{collection: records[n::3]}) for n in itertools.count()
        )

        job(spark, next(scans).path, warehouse.path)
        with monkeypatch.context() as patch:
            patch.setattr(Folder, "claim", fail_after(Folder.claim))
            patch.setattr(Folder, "move", fail_after(Folder.move))
            with pytest.raises(StreamingQueryException, match="made-up power cut"):
                job(spark, next(scans).path, warehouse.path)
        return job(spark, next(scans).path, warehouse.path)

    return run_with_restarts


def test_streamed_sessions_are_loaded_or_quarantined_once(
    rough_ride, odd_scans, warehouse
):
    sessions_df = rough_ride(stream_replicate_sessions, "user_sessions")
    assert_matches_sql(sessions_df, stream_replicate_sessions, odd_scans)
    invalid_rows = query_common_tables(
        odd_scans, "SELECT ingest_seq FROM checked_sessions WHERE NOT fit"
    )
    assert rows(Loader(warehouse, SESSIONS).quarantined(), "ingest_seq") == invalid_rows


def test_dedup_keeps_one_source_record_per_event(rough_ride, odd_scans):
    deduped_df = rough_ride(stream_dedup_events, "event_logs")
    expected_keys = query_common_tables(
        odd_scans, "SELECT event_id, event_ts FROM loaded_events"
    )
    assert rows(deduped_df, "event_id", "event_ts") == expected_keys
    columns = "event_id, event_ts, ingest_seq, known_type, details.page"
    assert set(rows(deduped_df)) <= set(
        query_common_tables(odd_scans, f"SELECT {columns} FROM checked_events")
    )


@pytest.mark.parametrize("few_rows", [0, 100], ids=["large batch", "small batch"])
def test_dedup_keeps_first_record_across_batches(
    spark, shop, warehouse, monkeypatch, few_rows
):
    monkeypatch.setattr("tallyhouse.streaming.batches.FEW_ROWS", few_rows)
    stream_dedup_events(
        spark, shop.scan(APRIL, event_logs=[make_event("e1")]).path, warehouse.path
    )
    duplicate = make_event("e1", event_type="click", ingest_seq=0)
    shop.scan(
        MARCH,
        event_logs=[duplicate, make_event("e1", "2024-01-01", event_type="search")],
    )
    deduped_df = stream_dedup_events(spark, shop.path, warehouse.path)
    assert rows(deduped_df, "event_type") == [("search",), ("view",)]


def test_batch_committed_but_not_checkpointed_is_counted_once(
    spark, shop, warehouse, monkeypatch
):
    stream_event_counts_hourly(spark, shop.path, warehouse.path)
    shop.scan(MARCH, event_logs=[make_event("e1"), make_event("e1"), make_event("e2")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "claim", fail_after(Folder.claim))
        stream_event_counts_hourly(spark, shop.path, warehouse.path)
    counts_df = stream_event_counts_hourly(spark, shop.path, warehouse.path)
    assert rows(counts_df, "events_cnt", "deliveries") == [(2, 3)]


def test_lines_are_written_unchanged_and_partitioned_by_route(spark, shop, warehouse):
    # The malformed lines are synthetic test data.
    shop.scan(
        MARCH,
        export_lines=[
            make_line("users", " { } "),
            make_line("users", "{"),
            make_line(None, "{}"),
        ],
    )
    stream_route_json_lines(spark, shop.path, warehouse.path)
    folder = routed_lines_landing_zone(warehouse).folder
    assert folder.list() == ["route=quarantine", "route=users"]
    assert rows(spark.read.parquet(folder / "route=users"), "body") == [(" { } ",)]


def test_processing_time_trigger_polls_for_new_scans(
    spark, shop, warehouse, configure, tmp_path
):
    configure({"trigger": "200 milliseconds", "stream.maxFilesPerTrigger": 1})
    shop.scan(MARCH, user_sessions=[session("s1")]).scan(
        APRIL, user_sessions=[session("s2")]
    )
    source = ScanFolder(spark, str(tmp_path / "watched"))
    landing = source.landing(SESSIONS)
    job_args = (spark, source.path, warehouse.path)
    job_thread = threading.Thread(target=stream_replicate_sessions, args=job_args)
    job_thread.start()
    while job_thread.is_alive() and not spark.streams.active:
        time.sleep(0.1)

    (query,) = spark.streams.active
    try:
        query.processAllAvailable()
        landing.add(ScanFolder(spark, shop.path).documents(SESSIONS, store_id=True))
        # The first call may return early if a file listing began before the scans were written.
        query.processAllAvailable()
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
        job_thread.join()
    table = warehouse.table(SESSIONS.table)
    assert table.version().number == 2
    assert rows(table.read(bookkeeping=True), "scan_date") == [(MARCH,), (APRIL,)]


def test_stream_reads_source_partitioned_by_scan(spark, odd_scans, tmp_path):
    source = ScanFolder(spark, str(tmp_path))
    source.landing(SESSIONS).add(
        ScanFolder(spark, odd_scans).documents(SESSIONS, store_id=True)
    )
    sessions_df = stream_replicate_sessions(spark, source.path)
    assert_matches_sql(sessions_df, stream_replicate_sessions, odd_scans)
