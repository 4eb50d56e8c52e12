"""Tests for query plan properties that matter at scale but aren't visible on small datasets."""

from __future__ import annotations

import re

import pytest

from tallyhouse.jobs import JOBS
from tallyhouse.model import EVENTS
from tallyhouse.operators.dedup import latest_per_key
from tallyhouse.operators.merge import upsert
from tallyhouse.plans.loader import Loader
from tallyhouse.plans.progress import ScanChangeDetector
from tallyhouse.quality.lines import count_documents_by_schema
from tallyhouse.sources.published import read_valid_rows
from tallyhouse.sources.scans import ScanFolder


@pytest.fixture
def plan(configure, capsys):
    """Return a helper that captures the physical plan as text, final operator first and scans last."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    configure({"spark.sql.maxMetadataStringLength": 10_000})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name, unread",
    [
        ("event_counts_daily", ["object_id", "product_id", "user_id"]),
        ("device_activity_daily", ["object_id", "pages_visited", "actions"]),
        ("ticket_first_response", ["message"]),
        ("defaults_applied", ["message", "event_id", "session_id"]),
        ("user_overview", ["messages", "pages_visited", "actions", "device"]),
        ("source_reconciliation", ["messages", "pages_visited", "details"]),
    ],
)
def test_reports_prune_unused_columns(spark, odd_scans, plan, name, unread):
    schemas = " ".join(
        re.findall(r"ReadSchema: (.*)", plan(JOBS[name](spark, odd_scans)))
    )
    read_fields = set(re.findall(r"(\w+):", schemas))
    assert read_fields and read_fields.isdisjoint(unread)


def test_month_range_filter_is_pushed_down(spark, odd_scans, plan):
    (pushed_filters,) = re.findall(
        r"PushedFilters: \[(.*?)\]", plan(read_valid_rows(spark, odd_scans, EVENTS))
    )
    assert (
        "GreaterThanOrEqual(timestamp" in pushed_filters
        and "LessThan(timestamp" in pushed_filters
    )


def test_upsert_deduplicates_map_side_and_shuffles_each_input_once(
    spark, odd_scans, plan
):
    stored_df, incoming_df = (
        read_valid_rows(spark, odd_scans, EVENTS) for _ in range(2)
    )
    key = EVENTS.table.sort_key
    plan_text = plan(upsert(stored_df, latest_per_key(incoming_df, key), key))
    assert plan_text.count("Exchange") == 2
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan_text
    )


def test_top_pages_uses_partial_window_group_limit(spark, odd_scans, plan):
    assert "row_number(), 10, Partial" in plan(
        JOBS["top_pages_daily"](spark, odd_scans)
    )


def test_partition_pruning_skips_loaded_scans(
    spark, odd_scans, plan, warehouse, tmp_path
):
    landing_folder = ScanFolder(spark, str(tmp_path / "landed scans"))
    landing_folder.landing(EVENTS).add(
        ScanFolder(spark, odd_scans).documents(EVENTS, store_id=True)
    )
    loader = Loader(warehouse, EVENTS)
    loader.load_at_once(landing_folder.documents(EVENTS))
    plan_text = plan(
        ScanChangeDetector(
            landing_folder.documents(EVENTS), loader.table.version()
        ).candidates
    )
    assert re.search(r"PartitionFilters: \[NOT scan_date#\d+ IN", plan_text)


def test_field_profile_does_not_shuffle_body_column(spark, odd_scans, plan):
    plan_text = plan(count_documents_by_schema(ScanFolder(spark, odd_scans).lines()))
    post_shuffle, _, pre_shuffle = plan_text.rpartition("Exchange")
    assert (
        "body" not in post_shuffle
        and "body" not in pre_shuffle.splitlines()[1]
        and "body" in pre_shuffle
    )


@pytest.mark.parametrize("hot_key_rows", [20, 20_000])
def test_events_join_to_sessions_in_one_shuffle(
    spark, odd_scans, plan, configure, hot_key_rows
):
    configure({"hotKeyRows": hot_key_rows})
    plan_text = plan(JOBS["events_to_sessions"](spark, odd_scans)).partition(
        "FileScan"
    )[0]
    join_exchange, dedup_exchange = re.findall(r"Exchange (.*)", plan_text)
    assert "user_id" in join_exchange and "event_id" in dedup_exchange
