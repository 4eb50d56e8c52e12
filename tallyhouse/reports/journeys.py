"""User journey reports, built from each session's page and action arrays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.time import utc_date
from tallyhouse.model import SESSIONS
from tallyhouse.operators.skew import CountedFrame, salted_join
from tallyhouse.sources.published import read_table_rows

# Funnel actions in order, each mapped to the column that counts the sessions reaching it.
FUNNEL_STEPS = {
    "view_product": "viewed_cnt",
    "add_to_cart": "carted_cnt",
    "checkout_start": "checkout_cnt",
    "purchase": "purchased_cnt",
}
TOP_PAGES = 10


def action_funnel_daily(spark: SparkSession, source: str) -> DataFrame:
    """Count the sessions that reach each funnel step per day. Steps must occur in order."""
    steps = F.lit(list(FUNNEL_STEPS))

    def advance_funnel(acc: Column, action: Column) -> Column:
        return F.when(action == F.get(steps, acc), acc + 1).otherwise(acc)

    completed_steps = F.aggregate("actions", F.lit(0), advance_funnel)
    sessions = read_table_rows(spark, source, SESSIONS, reached=completed_steps)
    counts = (
        F.count_if(F.col("reached") >= step).alias(name)
        for step, name in enumerate(FUNNEL_STEPS.values(), start=1)
    )
    day = utc_date("start_time").alias("activity_date")
    return sessions.groupBy(day).agg(F.count("*").alias("sessions_cnt"), *counts)


def top_pages_daily(spark: SparkSession, source: str) -> DataFrame:
    """Return the ten most visited pages per day, with their visit and session counts.

    Each task emits only its local top ten per day, so no single task receives all of a day's pages.
    """
    sessions = read_table_rows(spark, source, SESSIONS).select(
        utc_date("start_time").alias("activity_date"),
        "pages_visited",
        F.size("pages_visited").alias("length"),
    )
    # Append each session's distinct pages to its visits to count sessions without a distinct count.
    visits_and_distinct = F.concat("pages_visited", F.array_distinct("pages_visited"))
    is_visit = F.col("place") < F.col("length")
    page_counts = (
        sessions.select(
            "activity_date",
            "length",
            F.posexplode(visits_and_distinct).alias("place", "page"),
        )
        .filter(F.isnotnull("page"))
        .groupBy("activity_date", "page")
        .agg(
            F.count_if(is_visit).alias("visits"),
            F.count_if(~is_visit).alias("sessions_cnt"),
        )
    )
    rank_window = Window.partitionBy("activity_date").orderBy(F.desc("visits"), "page")
    rank = F.row_number().over(rank_window).alias("page_rank")
    ranked = page_counts.select("activity_date", rank, "page", "visits", "sessions_cnt")
    return ranked.filter(F.col("page_rank") <= TOP_PAGES)


def page_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Count page transitions within sessions, with each one's share of its source page's total."""
    next_pages = F.slice("pages_visited", 2, F.size("pages_visited"))
    page_pairs = F.inline(F.arrays_zip("pages_visited", next_pages)).alias(
        "from_page", "to_page"
    )
    transitions = read_table_rows(spark, source, SESSIONS).select(page_pairs).dropna()
    counts = CountedFrame.of(
        transitions.groupBy(*transitions.columns).agg(F.count("*").alias("moves")),
        "moves",
    )
    # A search page can lead to any number of pages, so a window by source page would be skewed.
    totals = counts.rows.groupBy("from_page").agg(F.sum("moves").alias("total"))
    share = (F.col("moves") / F.col("total")).alias("share")
    return salted_join(counts, totals, "from_page").select(*counts.rows.columns, share)
