"""Tests for data mart measures and refresh strategies."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.model import SESSIONS, USER_ACTIVITY
from tallyhouse.plans import marts
from tallyhouse.plans.loader import Loader
from tallyhouse.plans.replication import (
    replicate_sessions,
    replicate_tickets,
    replication_run,
)
from tallyhouse.quality.marts import stale_support_groups
from tallyhouse.sources.scans import ScanFolder
from tests.results import assert_matches_sql, rows
from tests.shop import APRIL, MARCH, Shop, session, make_ticket

SUPPORT_MEASURES = ("status", "tickets_cnt", "avg_resolution_hours", "open_tickets_cnt")


def test_sessions_are_grouped_by_start_date_and_averages_round_half_up(spark, shop):
    u1_sessions = [
        session("s1", "2024-01-01 23:50", 1_800),
        session("s2", "2024-01-01", 1, actions=None),
    ]
    u2_sessions = [
        session(f"t{n}", "2024-01-04", seconds=int(n == 0), user_id="u2")
        for n in range(8)
    ]
    shop.scan(MARCH, user_sessions=u1_sessions + u2_sessions)
    assert rows(marts.user_activity_daily(spark, shop.path)) == [
        (date(2024, 1, 1), "u1", 2, 1_801, Decimal("900.50"), 2, 1),
        (date(2024, 1, 4), "u2", 8, 1, Decimal("0.13"), 8, 8),
    ]


def test_refresh_rewrites_only_affected_months(spark, shop, warehouse):
    shop.scan(
        MARCH, user_sessions=[session("s1", "2024-01-10"), session("s2", "2024-02-10")]
    )
    shop.scan(APRIL, user_sessions=[session("s3", "2024-02-11")])
    marts.user_activity_daily(spark, shop.path, warehouse.path)
    mart = warehouse.table(USER_ACTIVITY.table)
    assert mart.version(2).changed_since(mart.version(1)) == ["2024-02-01"]


def test_next_refresh_includes_partial_load(spark, shop, warehouse, tmp_path):
    shop.scan(MARCH, user_sessions=[session("s1")])
    marts.user_activity_daily(spark, shop.path, warehouse.path)
    repair_source = Shop(tmp_path / "repairs").scan(
        MARCH, user_sessions=[session("s2")]
    )
    repaired_df = ScanFolder(spark, repair_source.path).documents(SESSIONS)
    Loader(warehouse, SESSIONS).load_part(repaired_df, "repair")
    mart_df = marts.user_activity_daily(spark, shop.path, warehouse.path)
    assert rows(mart_df, "sessions_cnt") == [(2,)]


@pytest.mark.parametrize("loaded_before", [False, True])
def test_incremental_refresh_rewrites_only_changed_days(
    spark, shop, warehouse, loaded_before
):
    unchanged = session("s1", "2024-01-01")
    reassigned = session("s2", "2024-01-02")
    shop.scan(MARCH, user_sessions=[unchanged, reassigned, session("s3", "2024-01-03")])
    shop.scan(
        APRIL,
        user_sessions=[
            unchanged,
            reassigned | {"user_id": "u2"},
            session("s4", "2024-01-03"),
        ],
    )
    if loaded_before:
        replicate_sessions(spark, shop.path, warehouse.path)

    changes_df = marts.user_activity_incremental(spark, shop.path, warehouse.path)
    assert rows(changes_df, "activity_date", "user_id", "change", "sessions_cnt") == [
        (date(2024, 1, 2), "u1", "delete", None),
        (date(2024, 1, 2), "u2", "insert", 1),
        (date(2024, 1, 3), "u1", "update", 2),
    ]
    mart = warehouse.table(USER_ACTIVITY.table)
    assert mart.version(2).changed_since(mart.version(1)) == [
        "2024-01-02",
        "2024-01-03",
    ]
    assert_matches_sql(mart.read(), marts.user_activity_rebuild, shop.path)
    assert marts.user_activity_incremental(spark, shop.path, warehouse.path).isEmpty()


@pytest.mark.parametrize("loaded_before", [False, True])
def test_marts_run_reports_every_scan_date(spark, shop, warehouse, loaded_before):
    shop.scan(MARCH, user_sessions=[session("s1"), session("s2", user_id="u2")])
    shop.scan(
        APRIL,
        user_sessions=[session("s2", user_id="u3")],
        support_tickets=[make_ticket("t1")],
    )
    paths = shop.path, warehouse.path
    if loaded_before:
        replication_run(spark, *paths)
        paths = [warehouse.path]
    assert rows(marts.marts_run(spark, *paths)) == [
        (MARCH, "support_efficiency_daily", 0, 0, 0, 0, 0),
        (MARCH, "user_activity_daily", 2, 2, 0, 0, 2),
        (APRIL, "support_efficiency_daily", 1, 1, 0, 0, 1),
        (APRIL, "user_activity_daily", 2, 1, 1, 1, 3),
    ]
