"""Reports on user activity, retention and devices. Sessions are counted on their UTC start date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import exact_mean
from tallyhouse.functions.time import format_month, utc_date, utc_month, utc_week
from tallyhouse.model import SESSIONS
from tallyhouse.settings import Settings
from tallyhouse.sources.published import read_table_rows

# Rolling window sizes, in days, for active user counts.
ACTIVE_WINDOWS = (1, 7, 30)


def user_activity_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate user activity by month, averaging duration over sessions rather than days."""
    session_count = F.count("*")
    total_seconds = F.sum("session_duration_sec")
    # Use a day-of-month bitmask to count distinct days without a second shuffle.
    day_bit = F.call_function(
        "shiftleft", F.lit(1), F.dayofmonth(utc_date("start_time")) - 1
    )
    month = utc_month("start_time").alias("month")
    sessions = read_table_rows(spark, source, SESSIONS)
    monthly_activity = sessions.groupBy(month, "user_id").agg(
        F.bit_count(F.bit_or(day_bit)).alias("active_days"),
        session_count.alias("sessions_cnt"),
        total_seconds.alias("total_session_duration_sec"),
        exact_mean(total_seconds, session_count).alias("avg_session_duration_sec"),
        F.sum("pages_visited_count").alias("pages_visited_total"),
        F.sum("actions_count").alias("actions_total"),
    )
    return monthly_activity.withColumn("month", format_month("month"))


def device_activity_daily(spark: SparkSession, source: str) -> DataFrame:
    """Return sessions, users, mean duration and daily session share per day and device type."""
    session_count = F.count("*")
    activity_date = utc_date("start_time").alias("activity_date")
    sessions = read_table_rows(spark, source, SESSIONS)
    device_activity = sessions.groupBy(activity_date, "device_type").agg(
        session_count.alias("sessions_cnt"),
        F.count_distinct("user_id").alias("users_cnt"),
        exact_mean(F.sum("session_duration_sec"), session_count).alias(
            "avg_session_duration_sec"
        ),
    )
    daily_total = F.sum("sessions_cnt").over(Window.partitionBy("activity_date"))
    return device_activity.withColumn(
        "session_share", F.col("sessions_cnt") / daily_total
    )


def active_users_rolling(spark: SparkSession, source: str) -> DataFrame:
    """Return exact daily, weekly and monthly active users for every day in the warehouse's range.

    Each visit counts only until the user's next visit, which avoids double counting without a
    windowed distinct count. Visits are aggregated by day and gap before being exploded into
    calendar dates, so at most 30 rows per day are exploded.
    """
    months = Settings(spark).months
    max_window_days = max(ACTIVE_WINDOWS)
    visits = _active_periods(spark, source, utc_date("start_time"))
    next_visit = F.lead("period").over(Window.partitionBy("user_id").orderBy("period"))
    gap_days = F.least(F.datediff(next_visit, "period"), F.lit(max_window_days))
    gap_counts = visits.withColumn("gap", gap_days).groupBy("period", "gap").count()

    days_since_visit = F.col("age")
    exploded = gap_counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("gap") - 1))
    ).select(
        F.date_add("period", days_since_visit).alias("activity_date"),
        days_since_visit,
        "count",
    )
    calendar = spark.tvf.explode(months.days()).toDF("activity_date")
    user_counts = (
        F.sum(F.when(days_since_visit < days, F.col("count")).otherwise(0)).alias(
            f"users_{days}d"
        )
        for days in ACTIVE_WINDOWS
    )
    return (
        exploded.filter(F.col("activity_date").between(months.first, months.last_day))
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy("activity_date")
        .agg(*user_counts)
    )


def retention_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Compute weekly retention, with users assigned to cohorts by the week of their first session."""
    active_weeks = _active_periods(spark, source, utc_week("start_time"))
    user_cohorts = active_weeks.withColumn(
        "cohort_week", F.min("period").over(Window.partitionBy("user_id"))
    )
    week_number = (
        (F.datediff("period", "cohort_week") / 7).cast("int").alias("week_number")
    )
    cohort_activity = user_cohorts.groupBy("cohort_week", week_number).agg(
        F.count("*").alias("active_users")
    )
    # The whole cohort is active in its first week, so the maximum is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    retention = F.col("active_users") / cohort_size
    return cohort_activity.withColumns(
        {"cohort_users": cohort_size, "retention": retention}
    )


def _active_periods(spark: SparkSession, source: str, period: Column) -> DataFrame:
    """Return each user's distinct active days or weeks. Even heavy users get one row per period."""
    return (
        read_table_rows(spark, source, SESSIONS)
        .select("user_id", period.alias("period"))
        .distinct()
    )
