"""Registry of all jobs and the tables they maintain.

A job takes a session and a source directory, and returns a DataFrame. Jobs that write data also
take a target directory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.learning import segments, tickets
from tallyhouse.plans import (
    compaction,
    daily,
    delivery,
    drills,
    history,
    intake,
    maintenance,
    marts,
    replication,
)
from tallyhouse.quality import documents as document_audits
from tallyhouse.quality import lines as line_audits
from tallyhouse.quality import marts as mart_audits
from tallyhouse.quality import tables as table_audits
from tallyhouse.reports import (
    accounts,
    activity,
    catalogue,
    estimates,
    events,
    journeys,
    support,
)
from tallyhouse.storage.warehouse import CORE_TABLES
from tallyhouse.streaming import events as event_streams
from tallyhouse.streaming import lines as line_streams
from tallyhouse.streaming import tables as table_streams

Job = Callable[[SparkSession, str], DataFrame]

GROUPS: dict[str, list[Job]] = {
    "Daily work": [
        intake.seed_collections_if_empty,
        intake.scan_document_store,
        replication.replication_run,
        replication.replication_run_from_json,
        replication.replication_all_or_nothing,
        replication.same_day_reload,
        marts.marts_run,
        marts.marts_from_warehouse,
        daily.daily_run_end_to_end,
        daily.daily_run_strict,
    ],
    "Single tables": [
        replication.replicate_users,
        replication.replicate_products,
        replication.replicate_sessions,
        replication.replicate_events,
        replication.replicate_tickets,
        replication.replicate_users_from_json,
        replication.replicate_products_from_json,
        replication.replicate_sessions_from_json,
        replication.replicate_events_from_json,
        replication.replicate_tickets_from_json,
    ],
    "Marts and histories": [
        marts.user_activity_daily,
        marts.support_efficiency_daily,
        marts.user_activity_rebuild,
        marts.support_efficiency_rebuild,
        marts.user_activity_incremental,
        history.ticket_status_history,
        history.product_change_feed,
    ],
    "Deliveries": [
        delivery.sessions_json_export,
        delivery.support_mart_to_database,
        delivery.warehouse_to_database,
    ],
    "Maintenance and drills": [
        maintenance.month_partition_layout,
        maintenance.rerun_latest_scan,
        maintenance.backfill_one_month,
        maintenance.replay_after_adding_partitions,
        compaction.compact_warehouse,
        drills.restart_after_stop,
        drills.overlapping_runs,
    ],
    "Streams": [
        table_streams.stream_replicate_sessions,
        table_streams.stream_user_activity_daily,
        table_streams.stream_support_efficiency_daily,
        event_streams.stream_dedup_events,
        event_streams.stream_event_counts_hourly,
        line_streams.stream_route_json_lines,
    ],
    "Audits": [
        document_audits.quarantine_report,
        document_audits.duplicate_key_audit,
        document_audits.defaults_applied,
        document_audits.late_event_arrivals,
        line_audits.json_lines_quarantine,
        line_audits.json_field_profile,
        table_audits.source_reconciliation,
        table_audits.source_deletions,
        table_audits.rekeyed_session_leftovers,
        table_audits.orphan_references,
        mart_audits.stale_support_groups,
        mart_audits.activity_mart_reconciliation,
    ],
    "Reports": [
        accounts.user_overview,
        accounts.users_sharing_email,
        accounts.linked_accounts,
        activity.user_activity_monthly,
        activity.device_activity_daily,
        activity.active_users_rolling,
        activity.retention_cohorts,
        journeys.action_funnel_daily,
        journeys.top_pages_daily,
        journeys.page_transitions,
        events.event_counts_daily,
        events.events_to_sessions,
        catalogue.product_category_summary,
        catalogue.category_purchases_daily,
        support.open_ticket_backlog,
        support.closed_ticket_resolution,
        support.ticket_first_response,
    ],
    "Estimates and models": [
        estimates.approx_active_users,
        estimates.approx_duration_quantiles,
        estimates.approx_heavy_users,
        tickets.classify_ticket_issue,
        tickets.predict_resolution_hours,
        segments.user_activity_segments,
    ],
}

JOBS: dict[str, Job] = {job.__name__: job for group in GROUPS.values() for job in group}

TABLES = (
    *CORE_TABLES,
    event_streams.HOURLY_COUNTS,
    event_streams.LANDED_KEYS,
    event_streams.COUNTED_KEYS,
    line_streams.ROUTED_KEYS,
    estimates.USER_SKETCHES.table,
    replication.UNKNOWN_COLLECTION_LINES,
    history.TICKET_PERIODS,
    history.PRODUCT_CHANGES,
    document_audits.VIOLATIONS,
    line_audits.REJECTED_LINES,
)
