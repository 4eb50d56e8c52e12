"""Test jobs on small inputs against manually computed results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.jobs import JOBS
from tallyhouse.plans.replication import UNKNOWN_COLLECTION_LINES
from tests.results import rows
from tests.shop import (
    APRIL,
    MARCH,
    MAY,
    at,
    make_event,
    make_line,
    make_product,
    session,
    make_ticket,
    make_user,
)

TEN_O_CLOCK = at("2024-01-10 10:00")


@pytest.fixture
def run(spark, shop):
    return lambda job, *columns: rows(JOBS[job](spark, shop.path), *columns)


def with_object_id(object_id: str, document: dict) -> dict:
    return {**document, "object_id": object_id}


def test_source_deletions_include_only_documents_removed_before_expiry(shop, run):
    session_ids = ["kept", "deleted", "rekeyed", "spoiled"]
    start = "2024-02-20"
    initial_sessions = [
        with_object_id(session_id, session(session_id, start))
        for session_id in session_ids
    ]
    shop.scan(
        MARCH,
        user_sessions=[
            *initial_sessions,
            session("expired", "2024-01-02"),
            session(None, start),
        ],
    )
    unchanged, _, rekeyed, invalid = initial_sessions
    rekeyed = rekeyed | {"start_time": at("2024-02-19")}
    invalid = invalid | {"session_id": None}
    shop.scan(APRIL, user_sessions=[unchanged, rekeyed, invalid])
    assert run("source_deletions") == [
        ("user_sessions", "deleted", at(start), MARCH, APRIL)
    ]


def test_interrupted_load_is_not_visible_until_restarted(shop, run):
    shop.scan(MARCH, support_tickets=[make_ticket("t1")])
    closed_ticket = make_ticket("t1", status="closed", messages=[None, None])
    shop.scan(APRIL, support_tickets=[closed_ticket, make_ticket("t2", "2024-02-01")])
    assert run("restart_after_stop") == [
        ("resumed", "2024-01", 1, 0, 2),
        ("resumed", "2024-02", 1, 1, 0),
        ("stopped", "2024-01", 1, 1, 0),
    ]


def test_rerun_updates_load_timestamps_only_for_reloaded_rows(shop, run):
    shop.scan(MARCH, event_logs=[make_event("e1"), make_event("e2")])
    shop.scan(
        APRIL,
        event_logs=[
            make_event("e2"),
            make_event("e3"),
            make_event("e3", event_type="copy"),
        ],
    )
    assert run("rerun_latest_scan") == [
        ("2024-01", at("2024-03-01"), 1, 0),
        ("2024-01", at("2024-04-02"), 2, 0),
    ]


def test_month_partition_upper_bound_is_exclusive(shop, run):
    timestamps = [
        "2024-01-01",
        "2024-01-31 23:59:59.999999",
        "2024-02-01",
        "2024-05-01",
    ]
    shop.scan(
        MARCH, event_logs=[make_event("e", timestamp) for timestamp in timestamps]
    )
    layout = run("month_partition_layout")
    assert layout[:2] == [
        ("event_logs", "2024-01", 2, at(timestamps[0]), at(timestamps[1])),
        ("event_logs", "2024-02", 1, at(timestamps[2]), at(timestamps[2])),
    ]
    assert [partition[2:] for partition in layout[2:]] == [(0, None, None)] * 10


def test_quarantine_report_lists_every_violation_with_its_field(shop, run):
    shop.scan(
        MARCH,
        products=[make_product("fit"), make_product("dear", name=None, price=1e10)],
    )
    shop.scan(MARCH, event_logs=[make_event("late", "2024-05-01")])
    assert run("quarantine_report", "collection", "field", "rule") == [
        ("event_logs", "timestamp", "partition_range"),
        ("products", "name", "required"),
        ("products", "price", "numeric_range"),
    ]


def test_foreign_key_is_orphaned_without_exact_match_to_valid_document(shop, run):
    shop.scan(
        MARCH,
        users=[make_user("u1"), make_user("unfit", name=None)],
        products=[make_product("p1")],
    )
    user_ids = ["u1", "u1 ", "unfit", "unfit"]
    shop.scan(
        MARCH,
        user_sessions=[
            session(f"s{n}", user_id=user_id) for n, user_id in enumerate(user_ids)
        ],
    )
    shop.scan(MARCH, event_logs=[make_event("e1", details={"product_id": "u1"})] * 2)
    assert run("orphan_references") == [
        ("event_logs.details.product_id", "u1", 1),
        ("user_sessions.user_id", "u1 ", 1),
        ("user_sessions.user_id", "unfit", 2),
    ]


def test_purchases_are_valued_at_the_latest_price(shop, run):
    def make_purchase(
        event_id: str,
        user_id: str | None,
        product_id: str,
        event_type: str = "purchase",
    ) -> dict:
        return make_event(
            event_id,
            event_type=event_type,
            details={"user_id": user_id, "product_id": product_id},
        )

    shop.scan(MARCH, products=[make_product("p1", price=99.0)])
    shop.scan(APRIL, products=[make_product("p1", price=1.005)])
    purchases = [
        make_purchase("e1", "u1", "p1"),
        make_purchase("e2", "u1", "p1"),
        make_purchase("e3", None, "p1"),
    ]
    other_events = [
        make_purchase("e4", "u2", "p9"),
        make_purchase("e5", "u3", "p1", "view"),
    ]
    shop.scan(MARCH, event_logs=purchases + other_events)
    assert run("category_purchases_daily") == [
        (date(2024, 1, 10), "home", 3, 1, Decimal("3.03")),
        (date(2024, 1, 10), "unknown", 1, 1, 0),
    ]


def test_event_joins_latest_started_session_only_if_still_active(shop, run):
    long_session = session("long", "2024-01-10 09:00", 86_400)
    short_session = session("short", "2024-01-10 10:00")
    times = ["08:59:59", "09:00:00", "10:01:00", "10:01:01"]
    events = [make_event(f"e{n}", f"2024-01-10 {time}") for n, time in enumerate(times)]
    shop.scan(
        MARCH,
        user_sessions=[long_session, short_session],
        event_logs=[*events, make_event("e4", details=None)],
    )
    joined_rows = run("events_to_sessions", "event_id", "session_id")
    assert [session_id for _, session_id in joined_rows] == [
        None,
        "long",
        "short",
        None,
        None,
    ]


def test_accounts_are_linked_by_historical_emails(shop, run):
    email_by_user = {
        "a": "X@shop.test ",
        "b": "x@shop.test",
        "c": "y@shop.test",
        "d": "",
        "e": "",
    }
    shop.scan(
        MARCH,
        users=[
            make_user(user_id, email=email) for user_id, email in email_by_user.items()
        ],
    )
    shop.scan(APRIL, users=[make_user("b", email="y@shop.test")])
    linked_accounts = [account for account in run("linked_accounts") if account[-1] > 1]
    assert linked_accounts == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3)]


def test_json_replication_accounts_for_every_export_line(spark, shop, warehouse):
    # The malformed and unknown-collection lines are synthetic.
    duplicate_lines = [make_line("users", make_user("u1"), ingest_seq=0)] * 2
    invalid_lines = [
        make_line("users", "{"),
        make_line("Users", "{}"),
        make_line(None, None),
    ]
    shop.scan(MARCH, export_lines=duplicate_lines + invalid_lines)
    shop.scan(
        MAY,
        export_lines=[
            make_line("users", make_user("u1")),
            make_line("users", make_user("u2")),
        ],
    )
    assert rows(
        JOBS["replication_run_from_json"](spark, shop.path, warehouse.path)
    ) == [
        ("unknown_collection", MARCH, 2, 2, 0, 0, 0, 0),
        ("users", MARCH, 3, 1, 1, 1, 0, 1),
        ("users", MAY, 2, 0, 0, 1, 1, 2),
    ]
    assert JOBS["replication_run_from_json"](spark, shop.path, warehouse.path).isEmpty()
    unknown_lines_df = warehouse.read(UNKNOWN_COLLECTION_LINES)
    assert rows(unknown_lines_df, "collection", "body") == [
        (None, None),
        ("Users", "{}"),
    ]


def test_json_timestamps_accept_iso_formats_with_timezone(shop, run):
    timestamps = ["2024-01-10T13:00:00+03:00", "2024-01-10T10:00Z", "20240110T100000Z"]
    timestamps += ["20240110T1100+01", "2024-01-10T10:00:00,0Z", "2024-01-10T10:00:00"]
    lines = [
        make_line("users", make_user(f"u{n}", created_at=ts))
        for n, ts in enumerate(timestamps)
    ]
    shop.scan(MARCH, export_lines=lines)
    loaded = run("replicate_users_from_json", "user_id", "created_at")
    assert loaded == [(f"u{n}", TEN_O_CLOCK) for n in range(5)]


def test_json_prices_must_be_numeric_and_in_range(shop, run):
    prices = enumerate([1.005, 7, "7", 1e10, None])
    shop.scan(
        MARCH,
        export_lines=[
            make_line("products", make_product(f"p{n}", price=p)) for n, p in prices
        ],
    )
    assert run("replicate_products_from_json", "price") == [
        (Decimal("1.01"),),
        (Decimal("7.00"),),
    ]


def test_json_events_use_defaults_only_for_missing_fields(shop, run):
    minimal_event = {"event_id": "bare", "timestamp": TEN_O_CLOCK}
    events = [
        minimal_event,
        make_event("full"),
        make_event("mistyped", details="/home"),
    ]
    shop.scan(MARCH, export_lines=[make_line("event_logs", event) for event in events])
    loaded = run("replicate_events_from_json", "event_id", "event_type", "page_url")
    assert loaded == [("bare", "unknown", None), ("full", "view", "/home")]


def test_json_ticket_message_count_includes_nulls(shop, run):
    tickets = [
        make_ticket("t1", seconds=450, messages=[None, {}]),
        make_ticket("t2", messages=["text"]),
    ]
    shop.scan(
        MARCH, export_lines=[make_line("support_tickets", ticket) for ticket in tickets]
    )
    loaded = run(
        "replicate_tickets_from_json", "ticket_id", "messages_count", "resolution_hours"
    )
    assert loaded == [("t1", 2, Decimal("0.13"))]
