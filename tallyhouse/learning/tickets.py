"""Prediction models for new support tickets.

Both models train on tickets created before the warehouse's latest month and predict on that month's
tickets, whose outcomes are held out from training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.time import start_of_day_utc, utc_date
from tallyhouse.learning.text import TextClassifier
from tallyhouse.model import TICKETS
from tallyhouse.model.marts import is_closed
from tallyhouse.operators.skew import CountedFrame, salted_join
from tallyhouse.settings import Settings
from tallyhouse.sources.published import read_table_rows, read_deduplicated_rows
from tallyhouse.storage.scratch import materialize, materialize_with_metrics

# Minimum sample size for a per-group median.
MIN_TICKETS = 8


def classify_ticket_issue(spark: SparkSession, source: str) -> DataFrame:
    """Predict the issue type of each new ticket from the customer's first message.

    The prediction is null if there is no training data. ``source`` must point to the raw scans,
    which contain the messages.
    """
    output_columns = [*TICKETS.key, "issue_type"]
    is_new = _is_in_latest_month(spark)
    deduplicated_df = read_deduplicated_rows(
        spark, source, TICKETS, text=F.get("messages.message", 0)
    )
    tickets_df = materialize(deduplicated_df.select(*output_columns, "text"), "tickets")
    classifier = TextClassifier.fit(tickets_df.filter(~is_new), "text", "issue_type")
    return classifier.predict(tickets_df.filter(is_new), "text", "predicted_issue_type")


def predict_resolution_hours(spark: SparkSession, source: str) -> DataFrame:
    """Predict resolution hours for new tickets from earlier closed tickets.

    The prediction is the median by issue type and weekday/weekend: the median minimizes absolute
    error and is robust to outliers such as neglected tickets. Groups with too few tickets fall back
    to the issue type's median, then to the global median. It is null if there is no training data.
    """
    is_new = _is_in_latest_month(spark)
    is_weekend = F.weekday(utc_date("created_at")) >= 5
    actual_hours = F.when(is_closed(), F.col("resolution_hours")).alias("actual_hours")
    tickets_df, metrics = materialize_with_metrics(
        read_table_rows(spark, source, TICKETS).select(
            *TICKETS.key, "issue_type", actual_hours
        ),
        "tickets",
        new=F.count_if(is_new),
    )

    train_df = tickets_df.filter(~is_new)
    hours = F.col("actual_hours").cast("double")
    global_median = train_df.agg(_non_negative_median(hours, at_least=1)).scalar()
    type_medians_df = train_df.groupBy("issue_type").agg(
        _non_negative_median(F.when(is_weekend, hours)).alias("at_weekends"),
        _non_negative_median(F.when(~is_weekend, hours)).alias("on_weekdays"),
        _non_negative_median(hours).alias("on_any_day"),
    )
    new_tickets = CountedFrame(tickets_df.filter(is_new), metrics["new"])
    joined_df = salted_join(new_tickets, type_medians_df, "issue_type", "left")
    group_median = F.when(is_weekend, F.col("at_weekends")).otherwise(
        F.col("on_weekdays")
    )
    predicted_hours = F.coalesce(group_median, "on_any_day", global_median).alias(
        "predicted_hours"
    )
    return joined_df.select(*TICKETS.key, "actual_hours", predicted_hours)


def _is_in_latest_month(spark: SparkSession) -> Column:
    return F.col("created_at") >= start_of_day_utc(Settings(spark).months.last)


def _non_negative_median(hours: Column, at_least: int = MIN_TICKETS) -> Column:
    """Return the approximate median floored at 0, or null with fewer than ``at_least`` values."""
    median = F.greatest(F.percentile_approx(hours, 0.5, accuracy=1_000), F.lit(0.0))
    return F.when(F.count(hours) >= at_least, median)
