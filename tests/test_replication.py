"""Tests for replicating source documents into warehouse tables."""

from __future__ import annotations

import json
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tallyhouse.model import EVENTS, SESSIONS, USERS
from tallyhouse.plans import replication
from tallyhouse.plans.loader import Loader
from tallyhouse.sources.scans import ScanFolder
from tests.results import assert_matches_sql, rows, stored_files
from tests.shop import (
    APRIL,
    MARCH,
    MAY,
    at,
    make_event,
    make_product,
    session,
    make_ticket,
    make_user,
)


def test_keeps_first_valid_record_of_latest_scan_and_never_deletes(spark, shop):
    shop.scan(
        MARCH,
        users=[
            make_user("u1", name="a"),
            make_user("u2", name="b"),
            make_user("u2", name="copy"),
        ],
    )
    shop.scan(
        APRIL,
        users=[
            make_user("u1", name=None),
            make_user("u1", name="a2"),
            make_user("U1", name=""),
        ],
    )
    users_df = replication.replicate_users(spark, shop.path)
    assert users_df.columns == ["user_id", "name", "email", "created_at"]
    assert rows(users_df, "user_id", "name") == [("U1", ""), ("u1", "a2"), ("u2", "b")]


def test_sessions_have_durations_counts_and_defaults(spark, shop):
    sessions = [
        session("s1", "2024-01-01 23:50", 1_800, pages_visited=["/a", None, "/a"]),
        session(
            "s1", "2024-01-02 10:00", 5.999, pages_visited=None, actions=[], device=None
        ),
        session("s2", "2024-01-03 00:00:00.9", -0.2, device={"type": None}),
    ]
    loaded_df = replication.replicate_sessions(
        spark, shop.scan(MARCH, user_sessions=sessions).path
    )
    assert rows(loaded_df.drop("session_id", "user_id", "start_time", "end_time")) == [
        (0, 1, 1, "unknown", ("/home",), ("login",), at("2024-03-01")),
        (5, 0, 0, "unknown", (), (), at("2024-03-01")),
        (1_800, 3, 1, "mobile", ("/a", None, "/a"), ("login",), at("2024-03-01")),
    ]


def test_events_are_flattened_and_load_timestamp_updates_on_redelivery(spark, shop):
    shop.scan(MARCH, event_logs=[make_event("e1"), make_event("e2"), make_event("e3")])
    shop.scan(
        APRIL,
        event_logs=[make_event("e2"), make_event("e3", event_type=None, details=None)],
    )
    assert rows(replication.replicate_events(spark, shop.path).drop("event_ts")) == [
        ("e1", "view", "/home", at("2024-03-01")),
        ("e2", "view", "/home", at("2024-04-01")),
        ("e3", "unknown", None, at("2024-04-01")),
    ]


def test_tickets_have_message_counts_and_decimal_resolution_hours(spark, shop):
    tickets = [
        make_ticket("t1", seconds=450, messages=None),
        make_ticket("t2", seconds=-18, messages=[None]),
    ]
    loaded_df = replication.replicate_tickets(
        spark, shop.scan(MARCH, support_tickets=tickets).path
    )
    actual = rows(loaded_df, "messages_count", "resolution_hours")
    assert actual == [(0, Decimal("0.13")), (1, Decimal("-0.01"))]


def test_load_timestamp_uses_current_time_when_configured(spark, shop, configure):
    configure({"loadedAt": "now"})
    shop.scan(MARCH, event_logs=[make_event("e1"), make_event("e2", "2024-02-10")])
    started_at = datetime.now(UTC)
    ((loaded_at,),) = set(
        rows(replication.replicate_events(spark, shop.path), "source_loaded_at")
    )
    assert started_at <= loaded_at <= datetime.now(UTC)


def test_invalid_documents_are_quarantined_with_all_reasons(spark, shop, warehouse):
    sessions = [
        session("first instant", "2024-01-01"),
        session("last instant", "2024-04-30 23:59:59.999999", seconds=2**31 - 1),
        session("early", "2023-12-31 23:59:59.999999"),
        session("late and nobody's", "2024-05-01", user_id=None),
        session("endless", seconds=2**31),
    ]
    shop.scan(MARCH, user_sessions=sessions)
    loaded_df = replication.replicate_sessions(spark, shop.path, warehouse.path)
    loader = Loader(warehouse, SESSIONS)

    assert rows(loaded_df, "session_id") == [("first instant",), ("last instant",)]
    assert list(loader.table.version().partitions) == ["2024-01-01", "2024-04-01"]
    assert rows(loader.quarantined(), "session_id", "reasons") == [
        ("early", (("start_time", "partition_range"),)),
        ("endless", (("session_duration_sec", "numeric_range"),)),
        (
            "late and nobody's",
            (("user_id", "required"), ("start_time", "partition_range")),
        ),
    ]


def test_load_rewrites_only_affected_partitions(spark, shop, warehouse):
    shop.scan(
        MARCH,
        event_logs=[make_event("e1", "2024-01-10"), make_event("e2", "2024-02-10")],
    )
    shop.scan(
        APRIL,
        event_logs=[make_event("e3", "2024-02-11"), make_event("e4", "2024-03-10")],
    )
    assert replication.replicate_events(spark, shop.path, warehouse.path).count() == 4
    table = warehouse.table(EVENTS.table)
    assert table.version(2).changed_since(table.version(1)) == [
        "2024-02-01",
        "2024-03-01",
    ]


def test_run_without_new_scan_writes_nothing(spark, shop, warehouse):
    shop.scan(MARCH, users=[make_user("u1"), make_user(None)])
    loader = Loader(warehouse, USERS)
    documents_df = ScanFolder(spark, shop.path).documents(USERS)
    assert len(loader.load_scans(documents_df)) == 1
    files_before = stored_files(warehouse.path)
    assert loader.load_scans(documents_df) == []
    assert loader.load_at_once(documents_df).rows_after == 1
    assert stored_files(warehouse.path) == files_before


def test_late_arriving_scan_does_not_overwrite_newer_rows(spark, shop, warehouse):
    shop.scan(APRIL, users=[make_user("u1", name="new")])
    replication.replicate_users(spark, shop.path, warehouse.path)
    shop.scan(MARCH, users=[make_user("u1", name="old"), make_user("u2", name="old")])
    users_df = replication.replicate_users(spark, shop.path, warehouse.path)
    assert rows(users_df, "user_id", "name") == [("u1", "new"), ("u2", "old")]


def test_small_scan_into_large_table_preserves_upsert_semantics(spark, shop, warehouse):
    shop.scan(MARCH, event_logs=[make_event(f"e{n}") for n in range(100)])
    shop.scan(
        MAY,
        event_logs=[
            make_event("e1", event_type="click"),
            make_event("e1"),
            make_event("new"),
        ],
    )
    replication.replicate_events(spark, shop.path, warehouse.path)
    shop.scan(
        APRIL,
        event_logs=[
            make_event("e1"),
            make_event("e2", details=None),
            make_event("late"),
        ],
    )

    loader = Loader(warehouse, EVENTS)
    report = loader.load_at_once(ScanFolder(spark, shop.path).documents(EVENTS))
    assert (report.duplicates, report.inserted, report.updated, report.rows_after) == (
        1,
        1,
        1,
        102,
    )
    assert_matches_sql(loader.table.read(), replication.replicate_events, shop.path)


def test_run_reconciles_row_counts_and_uses_configured_warehouse(
    spark, shop, warehouse, configure
):
    configure({"warehouse": warehouse.path})
    shop.scan(MARCH, users=[make_user("u1"), make_user("u1"), make_user(None)])
    shop.scan(
        APRIL,
        users=[make_user("u1"), make_user("u2")],
        products=[make_product("p1", price=1e10)],
    )
    assert rows(replication.replication_run(spark, shop.path)) == [
        ("products", APRIL, 1, 1, 0, 0, 0, 0),
        ("users", MARCH, 3, 1, 1, 1, 0, 1),
        ("users", APRIL, 2, 0, 0, 1, 1, 2),
    ]
    assert warehouse.read(USERS.table).count() == 2


def test_failed_table_does_not_roll_back_other_loads(spark, shop, warehouse):
    shop.scan(MARCH, users=[make_user("u1")], event_logs=[make_event("e1")])
    # Simulate a corrupt Parquet file.
    (shop.folder / "event_logs.parquet" / "damaged.parquet").write_text(
        "not Parquet at all"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="damaged.parquet"):
        replication.replication_run(spark, shop.path, warehouse.path)
    assert warehouse.read(USERS.table).count() == 1
    assert warehouse.read(EVENTS.table).isEmpty()


def test_strict_mode_aborts_entire_scan_but_ignores_invalid_later_duplicates(
    spark, shop, warehouse
):
    shop.scan(MARCH, users=[make_user("u1", name="kept"), make_user("u1", name=None)])
    shop.scan(
        APRIL,
        users=[
            make_user("u1"),
            make_user("u2", name=None),
            make_user("u2"),
            make_user(None),
            make_user(None),
        ],
    )
    shop.scan(MAY, users=[make_user("u3", name="added")])
    assert rows(
        replication.replication_all_or_nothing(spark, shop.path, warehouse.path)
    ) == [
        ("users", MARCH, "committed", 0, 1),
        ("users", APRIL, "aborted", 3, 1),
        ("users", MAY, "committed", 0, 2),
    ]
    assert rows(warehouse.read(USERS.table), "user_id", "name") == [
        ("u1", "kept"),
        ("u3", "added"),
    ]


def test_loads_json_scans_and_fails_on_malformed_records(spark, tmp_path, configure):
    configure({"format": "json"})
    document = {
        "ingest_seq": 1,
        "scan_date": "2024-03-01",
        "_id": "o1",
        **make_user("u1"),
    }
    record = json.dumps(document, default=datetime.isoformat)
    (tmp_path / "users.json").write_text(record)
    assert rows(replication.replicate_users(spark, str(tmp_path))) == [
        tuple(make_user("u1").values())
    ]

    # Simulate a truncated record.
    (tmp_path / "users.json").write_text(f"{record}\n{record[:-20]}")
    with pytest.raises((PySparkException, Py4JJavaError), match="users.json"):
        replication.replicate_users(spark, str(tmp_path))
