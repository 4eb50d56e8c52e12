"""Reports on support tickets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.documents import list_length
from tallyhouse.functions.numbers import exact_mean
from tallyhouse.functions.time import elapsed_seconds, format_month, utc_date, utc_month
from tallyhouse.model import TICKETS
from tallyhouse.model.marts import is_closed
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.settings import Settings
from tallyhouse.sources.published import read_table_rows, read_deduplicated_rows

# Only messages from this sender count as responses; bot messages do not.
SUPPORT = "support"


def open_ticket_backlog(spark: SparkSession, source: str) -> DataFrame:
    """Count opened, closed and still-open tickets per issue type and day in the warehouse's range.

    A closed ticket's close date is the later of its last update date and its creation date.
    """
    months = Settings(spark).months
    day = F.col("report_date")
    open_date = utc_date("created_at")
    close_date = F.when(is_closed(), F.greatest(utc_date("updated_at"), open_date))

    def build_delta(report_date: Column, opened: int, closed: int) -> Column:
        counts = F.lit(opened).alias("opened"), F.lit(closed).alias("closed")
        return F.struct(report_date.alias("report_date"), *counts)

    deltas = F.inline(
        F.array(build_delta(open_date, 1, 0), build_delta(close_date, 0, 1))
    )
    daily_counts = (
        read_table_rows(spark, source, TICKETS)
        .select("issue_type", deltas)
        .filter(day <= months.last_day)
        .groupBy("issue_type", day)
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    )

    # There is now at most one row per issue type and day. To fill date gaps, each row also covers
    # the inactive days after it, and the first row covers those before it as well.
    date_window = Window.partitionBy("issue_type").orderBy(day)
    date_ranges = daily_counts.withColumns(
        {
            "backlog": F.sum(F.col("opened") - F.col("closed")).over(date_window),
            "since": F.when(F.row_number().over(date_window) > 1, day).otherwise(
                F.least(day, F.lit(months.first))
            ),
            "until": F.coalesce(
                F.lead(day).over(date_window) - 1, F.lit(months.last_day)
            ),
        }
    )
    calendar_day = F.col("each")
    return date_ranges.withColumn(
        "each", F.explode(F.sequence("since", "until"))
    ).select(
        calendar_day.alias("report_date"),
        "issue_type",
        F.when(calendar_day == day, F.col("opened")).otherwise(0).alias("opened_cnt"),
        F.when(calendar_day == day, F.col("closed")).otherwise(0).alias("closed_cnt"),
        F.when(calendar_day >= day, F.col("backlog")).otherwise(0).alias("backlog_cnt"),
    )


def closed_ticket_resolution(spark: SparkSession, source: str) -> DataFrame:
    """Compute mean, median and p90 resolution time in hours, per month and issue type.

    Includes only closed tickets, unlike the support mart, which also averages over open ones.
    """
    closed_tickets = read_table_rows(spark, source, TICKETS).filter(is_closed())
    percentiles = {"median_hours": 50, "p90_hours": 90}
    stats = exact_quantiles(
        closed_tickets.withColumn("month", utc_month("created_at")),
        key=["month", "issue_type"],
        value="resolution_hours",
        percents=percentiles,
        bucket_width=1_000,
    )
    return stats.select(
        format_month("month").alias("month"),
        "issue_type",
        F.col("rows_cnt").alias("closed_cnt"),
        exact_mean(F.col("total"), F.col("rows_cnt")).alias("avg_hours"),
        *percentiles,
    )


def ticket_first_response(spark: SparkSession, source: str) -> DataFrame:
    """Compute each ticket's time to first response. Requires raw scans for the message threads.

    Reads only senders and timestamps, and reduces each thread to two values before the shuffle.
    """

    def get_response_ts(sender: Column, sent_at: Column) -> Column:
        return F.when((sender == SUPPORT) & (sent_at >= F.col("created_at")), sent_at)

    responses = F.array_compact(
        F.zip_with("messages.sender", "messages.timestamp", get_response_ts)
    )
    summary = {
        "answers_cnt": list_length(responses),
        "first_response_at": F.array_min(responses),
    }
    wait_seconds = elapsed_seconds("created_at", "first_response_at").alias("wait_sec")
    tickets = read_deduplicated_rows(spark, source, TICKETS, **summary)
    return tickets.select(
        "ticket_id", "created_at", "issue_type", *summary, wait_seconds
    )
