"""Tests for data quality audits of updated, deleted and late-arriving documents."""

from __future__ import annotations

from datetime import date

from tallyhouse.quality.documents import duplicate_key_audit, late_event_arrivals
from tallyhouse.quality.tables import (
    rekeyed_session_leftovers,
    source_deletions,
    source_reconciliation,
)
from tests.results import rows
from tests.shop import (
    APRIL,
    MARCH,
    MAY,
    at,
    make_event,
    make_product,
    session,
    make_user,
)


def test_source_deletions_exclude_expired_invalid_and_restored_documents(spark, shop):
    users = [
        make_user("deleted"),
        make_user("spoiled"),
        make_user("back"),
        make_user("never loaded", name=None),
    ]
    events = [
        make_event("expired", "2024-01-30 23:59"),
        make_event("deleted", "2024-01-31"),
    ]
    shop.scan(MARCH, users=users, event_logs=events)
    shop.scan(APRIL, users=[make_user("spoiled")], event_logs=[make_event("new")])
    shop.scan(
        MAY,
        users=[
            make_user("spoiled", name=None),
            make_user("back"),
            make_user("new", name=None),
        ],
    )

    assert rows(source_deletions(spark, shop.path)) == [
        ("event_logs", "deleted", at("2024-01-31"), MARCH, APRIL),
        ("users", "deleted", None, MARCH, APRIL),
    ]
    assert ("users", 3, 1, 1, 1, 1) in rows(source_reconciliation(spark, shop.path))


def test_rekeyed_sessions_are_matched_only_by_object_id(spark, shop):
    shop.scan(
        MARCH, user_sessions=[session("s1", "2024-01-01", object_id="a"), session("s2")]
    )
    corrected = [
        session("s1", "2024-01-02", object_id="a"),
        session("s2", "2024-01-02"),
    ]
    stale_df = rekeyed_session_leftovers(
        spark, shop.scan(APRIL, user_sessions=corrected).path
    )
    assert rows(stale_df) == [
        ("s1", at("2024-01-01"), "u1", "a", MARCH, "s1", at("2024-01-02"))
    ]


def test_new_event_is_late_if_it_predates_previous_scan(spark, shop):
    existing_event = make_event("known", "2024-02-29")
    shop.scan(MARCH, event_logs=[existing_event])
    new_events = [
        make_event("late", "2024-02-29 23:59:59"),
        make_event("in time", "2024-03-01"),
    ]
    shop.scan(APRIL, event_logs=[existing_event, *new_events])
    assert rows(late_event_arrivals(spark, shop.path)) == [
        (APRIL, date(2024, 2, 29), 1, 1)
    ]


def test_duplicate_audit_treats_nans_as_equal_and_null_vs_empty_array_as_conflict(
    spark, shop
):
    sessions = [session("s1", actions=None), session("s1", actions=[])]
    shop.scan(
        MARCH,
        products=[make_product("p1", price=float("nan"))] * 3,
        user_sessions=sessions,
    )
    audit_df = duplicate_key_audit(spark, shop.path)
    assert rows(audit_df, "collection", "surplus_rows", "conflicting_keys") == [
        ("products", 2, 0),
        ("user_sessions", 1, 1),
    ]
