"""Streaming jobs that deduplicate and count events from the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.time import utc_hour, utc_month
from tallyhouse.model import EVENTS, TableSpec
from tallyhouse.model.tables import (
    BIGINT,
    DATE,
    TIMESTAMP,
    TEXT,
    concat_schemas,
    struct_of,
)
from tallyhouse.operators.projection import flatten
from tallyhouse.operators.validation import Constraints
from tallyhouse.sources.scans import ScanFolder
from tallyhouse.storage.table import Table, Version
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.batches import SeenKeys, run_stream

EVENT_KEYS = struct_of(event_id=TEXT, event_ts=TIMESTAMP)
DEDUPLICATED_EVENT_COLUMNS = concat_schemas(
    EVENT_KEYS, struct_of(ingest_seq=BIGINT, event_type=TEXT, page_url=TEXT)
)

LANDED_KEYS, COUNTED_KEYS = (
    TableSpec(f"seen.{name}", EVENT_KEYS, EVENTS.table.key, time_column="event_ts")
    for name in ("landed_events", "counted_events")
)

# A year has under 9,000 hours, so the table needs no partitioning.
HOURLY_COUNTS = TableSpec(
    name="mart.event_counts_hourly",
    columns=struct_of(hour_start=TIMESTAMP, events_cnt=BIGINT, deliveries=BIGINT),
    key=("hour_start",),
)


def stream_dedup_events(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append new events to ``landed/events``, dropping duplicates however late they arrive."""
    warehouse = Warehouse(spark, target)
    partition_schema = struct_of(month=DATE, batch=TEXT)
    seen_keys = SeenKeys(warehouse, LANDED_KEYS)
    landing_zone = warehouse.landing(
        "events",
        concat_schemas(DEDUPLICATED_EVENT_COLUMNS, partition_schema),
        partition_schema.names,
    )

    def append_batch(events_df: DataFrame, batch_name: str) -> None:
        with seen_keys.first_sightings(events_df) as new_df:
            landing_zone.add(new_df.withColumn("batch", F.lit(batch_name)))

    run_stream(
        _read_valid_events(source, warehouse), warehouse, "first_copies", append_batch
    )
    return landing_zone.read().select(*DEDUPLICATED_EVENT_COLUMNS.names)


def stream_event_counts_hourly(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain counts of distinct events and total deliveries per event-time hour.

    Each batch increments the stored counts by its number of new keys and of rows, respectively.
    """
    warehouse = Warehouse(spark, target)
    seen_keys = SeenKeys(warehouse, COUNTED_KEYS)
    table = warehouse.table(HOURLY_COUNTS)
    hour = utc_hour("event_ts")
    columns = HOURLY_COUNTS.columns.names

    def count_batch(events_df: DataFrame, batch_name: str) -> None:
        with seen_keys.first_sightings(
            events_df.select(*EVENT_KEYS.names, "ingest_seq")
        ) as new_df:
            distinct_df = new_df.select(hour, F.lit(1), F.lit(0))
            deliveries_df = events_df.select(hour, F.lit(0), F.lit(1))
            _merge_batch_counts(
                table, distinct_df.union(deliveries_df).toDF(*columns), batch_name
            )

    run_stream(
        _read_valid_events(source, warehouse),
        warehouse,
        HOURLY_COUNTS.short_name,
        count_batch,
    )
    return table.read()


def _read_valid_events(source: str, warehouse: Warehouse) -> DataFrame:
    documents_df = ScanFolder(warehouse.spark, source).stream_documents(EVENTS)
    valid_df = Constraints(EVENTS, warehouse.months).accepted(documents_df)
    return flatten(valid_df, EVENTS, month=utc_month("timestamp"))


def _merge_batch_counts(table: Table, counts_df: DataFrame, batch_name: str) -> None:
    """Merge a batch's counts idempotently, committing its name so that a retry is skipped."""

    def merge_counts(base: Version) -> Version:
        if base.notes.get("last_batch") == batch_name:
            return base
        sums = (F.sum(name).alias(name) for name in ("events_cnt", "deliveries"))
        hourly_df = (
            table.read(base).unionByName(counts_df).groupBy("hour_start").agg(*sums)
        )
        return table.holding(base, hourly_df).noting(last_batch=batch_name)

    table.update(merge_counts)
