"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from tallyhouse import cli
from tallyhouse.jobs import JOBS
from tallyhouse.model import EVENTS, USER_ACTIVITY
from tests.results import rows
from tests.shop import APRIL, MARCH, make_event, session


@pytest.fixture
def tallyhouse(spark, configure, monkeypatch, capsys):
    """Provide a function that runs a CLI command in the test SparkSession and returns stdout."""

    def fake_build_session(_, conf):
        configure(conf)
        return spark

    def run_cli(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    monkeypatch.setattr(cli, "build_session", fake_build_session)
    return run_cli


def test_list_shows_every_job_with_summary(tallyhouse):
    entries = (
        line.split(None, 1)
        for line in tallyhouse("list").splitlines()
        if line[0] == " "
    )
    assert [name for name, summary in entries if summary.endswith(".")] == list(JOBS)


def test_refresh_propagates_added_months_to_marts(tallyhouse, shop, warehouse):
    shop.scan(MARCH, user_sessions=[session("s1"), session("s2", "2024-06-30")])
    path_args = "--set", f"scans={shop.path}", "--set", f"warehouse={warehouse.path}"
    tallyhouse("run", "user_activity_daily", *path_args)
    tallyhouse("add-months", warehouse.path, "2024-06")
    for flags in ([], ["--rebuild"]):
        tallyhouse("refresh", warehouse.path, *flags)
        assert warehouse.read(USER_ACTIVITY.table).count() == 2
    assert "sound" in tallyhouse("verify", warehouse.path)


@pytest.mark.parametrize("job", ["replicate_events --set strict=true"])
def test_aborted_scan_fails_command_after_loading_remaining_scans(
    tallyhouse, shop, warehouse, job
):
    shop.scan(MARCH, event_logs=[make_event("e1"), make_event(None)]).scan(
        APRIL, event_logs=[make_event("e2")]
    )
    with pytest.raises(
        SystemExit, match="event_logs: 1 violations abort the scan of 2024-03-01"
    ):
        tallyhouse(
            "run", *job.split(), "--source", shop.path, "--target", warehouse.path
        )
    assert rows(warehouse.read(EVENTS.table), "event_id") == [("e2",)]


def test_invalid_usage_raises_descriptive_errors(tallyhouse, tmp_path):
    with pytest.raises(SystemExit, match="there is no warehouse"):
        tallyhouse("status", tmp_path)
    with pytest.raises(SystemExit, match="name the source"):
        tallyhouse("run", "user_overview")
    with pytest.raises(ValueError, match="name the store"):
        tallyhouse("run", "scan_document_store", "--set", f"scans={tmp_path}")
    with pytest.raises(SystemExit, match="takes no --target"):
        tallyhouse("run", "user_overview", "--source", tmp_path, "--target", tmp_path)
