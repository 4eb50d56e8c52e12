"""Reports on the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.time import utc_date
from tallyhouse.model import EVENTS, SESSIONS
from tallyhouse.operators.asof import as_of_join
from tallyhouse.settings import Settings
from tallyhouse.sources.published import read_table_rows, read_deduplicated_rows
from tallyhouse.sources.scans import ScanFolder


def event_counts_daily(spark: SparkSession, source: str) -> DataFrame:
    """Count events, distinct pages and events without a page, per day and event type."""
    day = utc_date("event_ts").alias("event_date")
    return (
        read_table_rows(spark, source, EVENTS)
        .groupBy(day, "event_type")
        .agg(
            F.count("*").alias("events_cnt"),
            F.count_distinct("page_url").alias("pages_cnt"),
            F.count_if(F.isnull("page_url")).alias("without_page_cnt"),
        )
    )


def events_to_sessions(spark: SparkSession, source: str) -> DataFrame:
    """As-of join each event to its user's last started session. Requires raw scans for user IDs.

    If that session ended before the event, the session columns are null, with no fallback to
    earlier sessions. Ties on start time are broken by the highest session ID.
    """
    events = read_deduplicated_rows(
        spark, source, EVENTS, user_id=F.col("details.user_id")
    )
    sessions = read_table_rows(spark, source, SESSIONS)
    # Raw scans are accurate enough to profile skew by user and time, and need no shuffle to read.
    scans = ScanFolder(spark, source)
    activity = scans.documents(SESSIONS).select("user_id", "start_time")
    activity = activity.union(
        scans.documents(EVENTS).select("details.user_id", "timestamp")
    )
    joined = as_of_join(
        events.select("event_id", "event_ts", "user_id"),
        sessions.select("user_id", "start_time", "session_id", "end_time"),
        key="user_id",
        at="event_ts",
        name="session",
        profile=activity.filter(Settings(spark).months.holds(F.col("start_time"))),
    )
    session = F.when(F.col("event_ts") <= F.col("session.end_time"), F.col("session"))
    return joined.select(
        "event_id",
        "event_ts",
        "user_id",
        session["session_id"].alias("session_id"),
        session["start_time"].alias("session_start"),
    )
