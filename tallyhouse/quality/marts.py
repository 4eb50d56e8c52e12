"""Audits of the upserted marts, which retain stale groups that no longer have source records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model import SESSIONS, SUPPORT_EFFICIENCY, USER_ACTIVITY
from tallyhouse.model.marts import LAST_REFRESHED
from tallyhouse.operators.merge import full_outer_join_by_key
from tallyhouse.sources.published import read_mart_rows
from tallyhouse.storage.warehouse import Warehouse

COUNT = "sessions_cnt"
SECONDS = "total_session_duration_sec"


def stale_support_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return the support mart's groups that no longer have tickets, with their stale counts."""
    stale_groups = read_mart_rows(spark, source, SUPPORT_EFFICIENCY).filter(
        F.isnotnull(LAST_REFRESHED)
    )
    key_columns = SUPPORT_EFFICIENCY.table.key
    return stale_groups.select(
        *key_columns, LAST_REFRESHED, "tickets_cnt", "open_tickets_cnt"
    )


def activity_mart_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the user activity mart with the warehouse by day, showing stale-group overcounts."""

    def sum_or_zero(measure: str) -> Column:
        return F.coalesce(F.sum(measure), F.lit(0))

    groups = _compare_activity_groups(spark, source)
    return groups.groupBy("activity_date").agg(
        sum_or_zero(f"mart.{COUNT}").alias("mart_sessions"),
        sum_or_zero(f"warehouse.{COUNT}").alias("warehouse_sessions"),
        sum_or_zero(f"mart.{SECONDS}").alias("mart_duration_sec"),
        sum_or_zero(f"warehouse.{SECONDS}").alias("warehouse_duration_sec"),
        F.count_if(F.isnull("warehouse")).alias("stale_groups"),
    )


def _compare_activity_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each group's ``mart`` and ``warehouse`` measures, with null for a missing side."""
    key_columns = USER_ACTIVITY.table.key
    warehouse = Warehouse(spark, source)
    mart = read_mart_rows(spark, source, USER_ACTIVITY)
    if not warehouse.has(SESSIONS.table):
        # Both sides would be derived from the same scans, so they differ only in stale groups.
        measures = F.struct(COUNT, SECONDS)
        warehouse_measures = F.when(F.isnull(LAST_REFRESHED), measures)
        return mart.select(
            *key_columns, measures.alias("mart"), warehouse_measures.alias("warehouse")
        )

    session_totals = USER_ACTIVITY.aggregate(warehouse.read(SESSIONS.table))
    joined = full_outer_join_by_key(
        *(df.select(*key_columns, COUNT, SECONDS) for df in (mart, session_totals)),
        key_columns,
    )
    return joined.toDF(*key_columns, "mart", "warehouse")
