"""Approximate reports based on sketches, whose size is independent of the data volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tallyhouse.functions.time import format_month, utc_month
from tallyhouse.model import EVENTS, SESSIONS, Mart, TableSpec
from tallyhouse.model.tables import BIGINT, DATE, struct_of
from tallyhouse.plans.loader import Loader
from tallyhouse.plans.refresher import Refresher
from tallyhouse.sources.published import read_table_rows, read_deduplicated_rows
from tallyhouse.sources.scans import ScanFolder
from tallyhouse.storage.warehouse import Warehouse

# 2^14 registers take 16 KB per day and have a standard error of 0.8%.
REGISTER_BITS = 14


def _user_sketches() -> list[Column]:
    # Hash the user IDs because the sketch ignores empty strings.
    user_sketch = F.hll_sketch_agg(F.xxhash64("user_id"), REGISTER_BITS)
    return [user_sketch.alias("users"), F.count("*").alias("sessions_cnt")]


USER_SKETCHES = Mart(
    source=SESSIONS,
    measures=_user_sketches,
    record_count="sessions_cnt",
    table=TableSpec(
        name="mart.active_user_sketches",
        columns=struct_of(activity_date=DATE, users=BinaryType(), sessions_cnt=BIGINT),
        key=("activity_date",),
        time_column="activity_date",
        bookkeeping=struct_of(last_refreshed=DATE),
    ),
)

# The relative rank error of a quantile is at most 1/accuracy.
QUANTILE_ACCURACY = 1_000
DURATION_QUANTILES = {"p50_sec": 0.5, "p90_sec": 0.9, "p99_sec": 0.99}

# With 10,000 counters, the estimation error is below 0.025% of all events. A 0.075% threshold thus
# includes every user at or above 0.1%, excludes all below 0.05%, and yields fewer than 2,000 users.
TRACKED_USERS = 10_000
HEAVY_HITTER_SHARE = 0.00075
MAX_HEAVY_HITTERS = 2_000
TASKS_PER_SKETCH = 128


def approx_active_users(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct active users per day, week and month, to within 5%.

    Stores one HyperLogLog sketch per day and unions them for longer periods. Like a mart, the
    sketches are refreshed incrementally from the sessions table: only periods changed by a load
    are rebuilt. If ``source`` holds raw scans, those missing from the target are loaded first.
    """
    warehouse = Warehouse(spark, target)
    source_warehouse = Warehouse(spark, source)
    if not source_warehouse.has(SESSIONS.table):
        source_warehouse = warehouse
        Loader(source_warehouse, SESSIONS).load_at_once(
            ScanFolder(spark, source).documents(SESSIONS)
        )
    Refresher(warehouse, USER_SKETCHES, origin=source_warehouse).recompute()
    sketches = warehouse.read(USER_SKETCHES.table)

    day = F.col("activity_date")
    period_starts = {
        "day": day,
        "week": F.trunc(day, "week"),
        "month": F.trunc(day, "month"),
    }
    periods = (
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    )
    return (
        sketches.select(F.inline(F.array(*periods)), "users")
        .groupBy("grain", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_estimate"))
    )


def approx_duration_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate p50, p90 and p99 session duration per month and device type."""
    probabilities = list(DURATION_QUANTILES.values())
    month = utc_month("start_time").alias("month")
    sessions = read_table_rows(spark, source, SESSIONS)
    stats = sessions.groupBy(month, "device_type").agg(
        F.count("*").alias("sessions_cnt"),
        F.percentile_approx(
            "session_duration_sec", probabilities, QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantiles = (
        F.col("quantiles")[i].alias(name) for i, name in enumerate(DURATION_QUANTILES)
    )
    return stats.select(
        format_month("month").alias("month"), "device_type", "sessions_cnt", *quantiles
    )


def approx_heavy_users(spark: SparkSession, source: str) -> DataFrame:
    """Find users with at least 0.1% of all events. Requires raw scans for the events' user IDs.

    Each task builds a frequent-items sketch, which avoids a shuffle by user. The sketches are
    merged in two stages so that no single task has to read them all.
    """
    events = read_deduplicated_rows(
        spark, source, EVENTS, user_id=F.col("details.user_id")
    )
    task_group = F.floor(F.spark_partition_id() / TASKS_PER_SKETCH).alias("tier")
    user_events = events.filter(F.isnotnull("user_id")).select("user_id", task_group)
    sketches = user_events.groupBy("tier").agg(
        F.expr(f"approx_top_k_accumulate(user_id, {TRACKED_USERS})").alias("sketch"),
        F.count("*").alias("events"),
    )
    combine_sql = f"approx_top_k_combine(sketch, {TRACKED_USERS})"
    top_users = F.expr(f"approx_top_k_estimate({combine_sql}, {MAX_HEAVY_HITTERS})")
    # Without a grouping key, Spark's merge fails in any task that receives no sketches.
    return (
        sketches.groupBy(F.lit("all"))
        .agg(top_users.alias("top"), F.sum("events").alias("events"))
        .select(F.inline("top").alias("user_id", "events_estimate"), "events")
        .filter(F.col("events_estimate") >= F.col("events") * HEAVY_HITTER_SHARE)
        .drop("events")
    )
