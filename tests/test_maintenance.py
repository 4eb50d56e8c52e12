"""Tests for backfills, replays and history tables, with a focus on idempotency."""

from __future__ import annotations

from datetime import date

import pytest

from tallyhouse.model import EVENTS, SESSIONS
from tallyhouse.plans.history import product_change_feed, ticket_status_history
from tallyhouse.plans.loader import Loader
from tallyhouse.plans.maintenance import (
    backfill_one_month,
    replay_after_adding_partitions,
)
from tallyhouse.plans.replication import replicate_events, replicate_sessions
from tests.results import rows
from tests.shop import (
    APRIL,
    MARCH,
    MAY,
    Shop,
    make_event,
    make_product,
    session,
    make_ticket,
)


def test_backfill_rewrites_one_month_and_leaves_scan_pending(
    spark, shop, warehouse, configure
):
    configure({"backfill.months": "2024-02"})
    for scan_date, seconds in ((MARCH, 1), (APRIL, 2)):
        sessions = [
            session("s1", "2024-01-31", seconds),
            session("s2", "2024-02-01", seconds),
        ]
        shop.scan(scan_date, user_sessions=sessions)
    expected = [(date(2024, 1, 31), 1, 0, 1), (date(2024, 2, 1), 1, 1, 2)]

    for _ in range(2):
        assert rows(backfill_one_month(spark, shop.path, warehouse.path)) == expected
    table = warehouse.table(SESSIONS.table)
    assert table.version().changed_since(table.version(1)) == ["2024-02-01"]
    loaded_df = replicate_sessions(spark, shop.path, warehouse.path)
    assert rows(loaded_df, "session_duration_sec") == [(2,), (2,)]


def test_replay_needs_no_source_and_keeps_invalid_rows_quarantined(
    spark, shop, warehouse, tmp_path
):
    early_event = make_event("early", "2023-12-31")
    shop.scan(
        MARCH,
        event_logs=[
            make_event("fit"),
            early_event,
            make_event("far", "2031-01-01"),
            make_event(None),
        ],
    )
    shop.scan(APRIL, event_logs=[early_event | {"event_type": "click"}])
    replicate_events(spark, shop.path, warehouse.path)
    loader = Loader(warehouse, EVENTS)
    empty_source = Shop(tmp_path / "emptied").path
    version_before = loader.table.version()

    recovered_df = replay_after_adding_partitions(spark, empty_source, warehouse.path)
    assert rows(recovered_df, "event_id", "month", "event_type") == [
        ("early", "2023-12", "click")
    ]
    assert loader.table.version().changed_since(version_before) == ["2023-12-01"]
    assert rows(loader.quarantined(), "event_id") == [(None,), ("far",)]
    assert replay_after_adding_partitions(spark, empty_source, warehouse.path).isEmpty()
    assert loader.table.read().count() == 2


def test_history_updates_incrementally_and_rejects_out_of_order_scan(
    spark, shop, warehouse
):
    def refresh_history() -> list[tuple]:
        history_df = ticket_status_history(spark, shop.path, warehouse.path)
        return rows(
            history_df, "ticket_id", "version", "status", "valid_from", "valid_to"
        )

    shop.scan(MARCH, support_tickets=[make_ticket("t1"), make_ticket("t2")])
    shop.scan(APRIL, support_tickets=[make_ticket("t1", status="closed")])
    assert len(refresh_history()) == 3
    shop.scan(MAY, support_tickets=[make_ticket("t1"), make_ticket("t2")])
    expected = [
        ("t1", 1, "open", MARCH, APRIL),
        ("t1", 2, "closed", APRIL, MAY),
        ("t1", 3, "open", MAY, None),
        ("t2", 1, "open", MARCH, None),
    ]
    assert refresh_history() == expected
    assert refresh_history() == expected

    shop.scan(date(2024, 3, 15), support_tickets=[make_ticket("t1")])
    with pytest.raises(ValueError, match="older than the history"):
        refresh_history()


def test_change_feed_needs_no_old_scans_and_ignores_missing_products(
    spark, shop, warehouse, tmp_path
):
    shop.scan(MARCH, products=[make_product("p1", price=1.001), make_product("p2")])
    shop.scan(APRIL, products=[make_product("p1", price=1.004), make_product("p3")])
    assert product_change_feed(spark, shop.path, warehouse.path).count() == 3

    new_source = Shop(tmp_path / "later")
    scan_date = date(2024, 4, 2)
    new_source.scan(
        scan_date, products=[make_product("p1", price=1.005), make_product("p2")]
    )
    product_change_feed(spark, new_source.path, warehouse.path)
    feed_df = product_change_feed(spark, new_source.path, warehouse.path)
    assert rows(feed_df, "scan_date", "product_id", "change", "old_price") == [
        (MARCH, "p1", "insert", None),
        (MARCH, "p2", "insert", None),
        (APRIL, "p3", "insert", None),
        (scan_date, "p1", "update", 1),
    ]
