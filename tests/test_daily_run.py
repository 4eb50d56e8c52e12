"""End-to-end tests for the daily run: aborts, restarts and reporting on published data."""

from __future__ import annotations

import pytest

from tallyhouse.jobs import JOBS
from tallyhouse.plans.drills import overlapping_runs
from tests.results import rows, stored_files
from tests.shop import APRIL, MARCH, session

JOB_BY_TABLE = {
    "dds.users": "replicate_users",
    "dds.products": "replicate_products",
    "dds.user_sessions": "replicate_sessions",
    "dds.event_logs": "replicate_events",
    "dds.support_tickets": "replicate_tickets",
    "mart.user_activity_daily": "user_activity_daily",
    "mart.support_efficiency_daily": "support_efficiency_daily",
}


def test_overlapping_runs_trigger_retry_on_write_conflict(spark, shop, caplog):
    shop.scan(MARCH, user_sessions=[session("s1"), session("s2")])
    shop.scan(APRIL, user_sessions=[session("s2", user_id="u2"), session("s3")])
    assert rows(overlapping_runs(spark, shop.path)) == [("2024-01", 3, 0, 3)]
    assert "dds.user_sessions: another writer published first" in caplog.text


def test_downstream_jobs_do_not_publish_aborted_scan(spark, shop, warehouse, configure):
    shop.scan(MARCH, user_sessions=[session("s1")])
    shop.scan(APRIL, user_sessions=[session("s2"), session(None)])
    JOBS["replication_all_or_nothing"](spark, shop.path, warehouse.path)
    files_before = stored_files(f"{warehouse.path}/dds")

    for name in ("marts_run", "user_activity_daily"):
        JOBS[name](spark, shop.path, warehouse.path)
    assert rows(JOBS["marts_from_warehouse"](spark, warehouse.path), "records") == [
        (1,)
    ]
    assert stored_files(f"{warehouse.path}/dds") == files_before

    configure({"strict": "false"})
    assert JOBS["replicate_sessions"](spark, shop.path, warehouse.path).count() == 2
