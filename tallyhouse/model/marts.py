"""Table specs and aggregations for the two daily marts built from the warehouse."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import exact_mean, cast_or_fail
from tallyhouse.model.collections import SESSIONS, TICKETS, Collection
from tallyhouse.model.tables import (
    AMOUNT,
    BIGINT,
    DATE,
    INT,
    TEXT,
    TableSpec,
    struct_of,
)

# The only terminal ticket status; in_progress, on_hold and misspellings count as open.
CLOSED = "closed"

# Null while a group has records. Once it is empty, the last scan after which it still had any.
LAST_REFRESHED = "last_refreshed"


@dataclass(frozen=True, eq=False)
class Mart:
    """A daily aggregate of one warehouse table.

    The first key column is the UTC date of the source's time column, so each month of the mart
    depends only on the same month of the source. The other key columns come from the source as is.
    """

    table: TableSpec
    source: Collection
    measures: Callable[[], list[Column]]
    record_count: str

    @property
    def name(self) -> str:
        return self.table.short_name

    def aggregate(self, df: DataFrame, *extra_keys: str) -> DataFrame:
        """Aggregate warehouse rows. Partial aggregation shrinks hot groups before the shuffle."""
        date_key, *other_keys = self.table.key
        group_keys = [self.source.table.day().alias(date_key), *other_keys, *extra_keys]
        return df.groupBy(*group_keys).agg(*self.measures())


def is_closed() -> Column:
    return F.col("status") == CLOSED


def _activity_measures() -> list[Column]:
    session_count = F.count("*")
    total_seconds = F.sum("session_duration_sec")
    return [
        cast_or_fail(session_count, "int").alias("sessions_cnt"),
        total_seconds.alias("total_session_duration_sec"),
        exact_mean(total_seconds, session_count).alias("avg_session_duration_sec"),
        cast_or_fail(F.sum("pages_visited_count"), "int").alias("pages_visited_total"),
        cast_or_fail(F.sum("actions_count"), "int").alias("actions_total"),
    ]


def _support_measures() -> list[Column]:
    ticket_count = F.count("*")
    return [
        cast_or_fail(ticket_count, "int").alias("tickets_cnt"),
        exact_mean(F.sum("resolution_hours"), ticket_count).alias(
            "avg_resolution_hours"
        ),
        cast_or_fail(F.count_if(~is_closed()), "int").alias("open_tickets_cnt"),
    ]


USER_ACTIVITY = Mart(
    source=SESSIONS,
    measures=_activity_measures,
    record_count="sessions_cnt",
    table=TableSpec(
        name="mart.user_activity_daily",
        columns=struct_of(
            activity_date=DATE,
            user_id=TEXT,
            sessions_cnt=INT,
            total_session_duration_sec=BIGINT,
            avg_session_duration_sec=AMOUNT,
            pages_visited_total=INT,
            actions_total=INT,
        ),
        key=("activity_date", "user_id"),
        time_column="activity_date",
        bookkeeping=struct_of(last_refreshed=DATE),
    ),
)

SUPPORT_EFFICIENCY = Mart(
    source=TICKETS,
    measures=_support_measures,
    record_count="tickets_cnt",
    table=TableSpec(
        name="mart.support_efficiency_daily",
        columns=struct_of(
            report_date=DATE,
            issue_type=TEXT,
            status=TEXT,
            tickets_cnt=INT,
            avg_resolution_hours=AMOUNT,
            open_tickets_cnt=INT,
        ),
        key=("report_date", "issue_type", "status"),
        time_column="report_date",
        bookkeeping=struct_of(last_refreshed=DATE),
    ),
)

MARTS = (USER_ACTIVITY, SUPPORT_EFFICIENCY)
