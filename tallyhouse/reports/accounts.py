"""Reports on users and on accounts linked by shared email addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.documents import normalize_email
from tallyhouse.model import SESSIONS, TICKETS, USERS
from tallyhouse.model.marts import is_closed
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.skew import CountedFrame, salted_join
from tallyhouse.sources.published import read_table_rows
from tallyhouse.sources.scans import ScanFolder


def user_overview(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per user with their session and ticket totals.

    Both are aggregated before the joins, so a high-volume account is joined as a single row.
    """
    sessions = read_table_rows(spark, source, SESSIONS)
    tickets = read_table_rows(spark, source, TICKETS)
    session_totals = sessions.groupBy("user_id").agg(
        F.count("*").alias("sessions_cnt"),
        F.sum("session_duration_sec").alias("total_session_duration_sec"),
        F.max("start_time").alias("last_session_at"),
    )
    ticket_totals = tickets.groupBy("user_id").agg(
        F.count("*").alias("tickets_cnt"),
        F.count_if(~is_closed()).alias("open_tickets_cnt"),
    )
    users = read_table_rows(spark, source, USERS).select("user_id", "email")
    return (
        users.join(session_totals, "user_id", "left")
        .join(ticket_totals, "user_id", "left")
        .fillna(0)
    )


def users_sharing_email(spark: SparkSession, source: str) -> DataFrame:
    """Return the emails currently shared by multiple users, each with its earliest-created account."""
    users = read_table_rows(spark, source, USERS).withColumn(
        "address", normalize_email("email")
    )
    email_stats = users.groupBy("address").agg(
        F.count("address").alias("users_cnt"),
        F.min(F.struct("created_at", "user_id")).alias("first"),
    )
    return email_stats.filter(F.col("users_cnt") > 1).select(
        "address",
        "users_cnt",
        F.col("first.user_id").alias("first_user_id"),
        F.col("first.created_at").alias("first_created_at"),
    )


def linked_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Group users into connected components by shared email. Requires raw scans for past emails.

    The group id is its smallest user id. Users sharing an email are linked to the smallest id among
    them rather than pairwise, so a placeholder email adds only one edge per user.
    """
    users = ScanFolder(spark, source).documents(USERS).filter(F.isnotnull("user_id"))
    user_emails = (
        users.select("user_id", normalize_email("email").alias("address"))
        .dropna()
        .distinct()
    )
    counted_emails = CountedFrame.of(user_emails, "addresses")
    min_user_ids = counted_emails.rows.groupBy("address").agg(
        F.min("user_id").alias("first")
    )
    edges = salted_join(counted_emails, min_user_ids, "address").select(
        "user_id", "first"
    )
    components = connected_components(edges).toDF("user_id", "root", "size")
    return (
        users.select("user_id")
        .distinct()
        .join(components, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("root", "user_id").alias("group_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )
