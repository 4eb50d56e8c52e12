"""Tests for reloading scans that are appended to or corrected after the initial load."""

from __future__ import annotations

import pytest

from tallyhouse.model import SESSIONS, USERS
from tallyhouse.plans.history import product_change_feed, ticket_status_history
from tallyhouse.plans.loader import Loader
from tallyhouse.plans.marts import user_activity_daily
from tallyhouse.plans.replication import (
    replicate_users,
    replicate_users_from_json,
    same_day_reload,
)
from tallyhouse.sources.scans import ScanFolder
from tests.results import rows, stored_files
from tests.shop import (
    APRIL,
    MARCH,
    Shop,
    make_line,
    make_product,
    session,
    make_ticket,
    make_user,
)


@pytest.mark.parametrize("partitioned", [False, True])
def test_loads_remaining_rows_of_partially_loaded_scan(
    spark, shop, warehouse, tmp_path, partitioned
):
    landing_folder = ScanFolder(spark, str(tmp_path / "landed"))
    source = landing_folder.path if partitioned else shop.path
    for count in (1, 2):
        shop.scan(MARCH, users=[make_user(f"u{count}")])
        documents_df = ScanFolder(spark, shop.path).documents(USERS, store_id=True)
        landing_folder.landing(USERS).add(documents_df, supersede=True)
        assert replicate_users(spark, source, warehouse.path).count() == count

    files_before = stored_files(warehouse.path)
    replicate_users(spark, source, warehouse.path)
    assert stored_files(warehouse.path) == files_before


def test_loads_remaining_lines_of_partially_loaded_export(spark, shop, warehouse):
    for count in (1, 2):
        duplicate_lines = [
            make_line("users", make_user(f"u{count}"), ingest_seq=count)
        ] * 2
        shop.scan(MARCH, export_lines=duplicate_lines)
        assert (
            replicate_users_from_json(spark, shop.path, warehouse.path).count() == count
        )


def test_reload_applies_updates_and_counts_repaired_rows(
    spark, warehouse, tmp_path, configure
):
    def run_reload(source_name: str, *users: dict) -> list[tuple]:
        source = Shop(tmp_path / source_name).scan(MARCH, users=list(users)).path
        return rows(
            same_day_reload(spark, source, warehouse.path).drop(
                "collection", "scan_date"
            )
        )

    invalid_users = [make_user("u1", name=None), make_user("u2", name=None)]
    assert run_reload("first", make_user("u1"), *invalid_users) == [(1, 2, 1, 0, 0, 1)]
    repaired_users = make_user("u3"), make_user("u2"), make_user("u1", name="edited")
    assert run_reload("second", *repaired_users) == [(2, 0, 2, 1, 1, 3)]
    assert rows(warehouse.read(USERS.table), "user_id", "name")[0] == ("u1", "edited")
    assert Loader(warehouse, USERS).quarantined().isEmpty()

    assert run_reload("unchanged", *repaired_users) == []
    configure({"reload": MARCH})
    assert run_reload("forced", *repaired_users) == [(3, 0, 0, 3, 0, 3)]


def test_reload_propagates_to_mart(spark, shop, warehouse):
    shop.scan(MARCH, user_sessions=[session("s1")]).scan(
        APRIL, user_sessions=[session("s2")]
    )
    user_activity_daily(spark, shop.path, warehouse.path)
    shop.scan(MARCH, user_sessions=[session("s2", user_id="outdated"), session("s3")])
    mart_df = user_activity_daily(spark, shop.path, warehouse.path)
    assert rows(mart_df, "user_id", "sessions_cnt") == [("u1", 3)]
    assert warehouse.table(SESSIONS.table).version().number == 3


def test_history_tables_are_rebuilt_from_changed_scan(spark, shop, warehouse, tmp_path):
    shop.scan(MARCH, support_tickets=[make_ticket("t1")], products=[make_product("p1")])
    closed_tickets = [
        make_ticket(ticket_id, status="closed") for ticket_id in ("t1", "t2")
    ]
    shop.scan(
        APRIL, support_tickets=closed_tickets, products=[make_product("p2", price=2.0)]
    )
    jobs = ticket_status_history, product_change_feed
    for job in jobs:
        job(spark, shop.path, warehouse.path)

    shop.scan(MARCH, support_tickets=[make_ticket("t2")], products=[make_product("p2")])
    for job in jobs:
        assert rows(job(spark, shop.path, warehouse.path)) == rows(
            job(spark, shop.path)
        )

    source_without_april = Shop(tmp_path / "short").scan(
        MARCH, products=[make_product("p3")]
    )
    with pytest.raises(ValueError, match="the later one of 2024-04-01 is gone"):
        product_change_feed(spark, source_without_april.path, warehouse.path)
