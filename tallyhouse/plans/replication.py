"""Replication of the source collections into the warehouse.

Each job incrementally loads new or changed scans in date order. Within a scan, the first valid
record for each key is kept. Later scans are upserted over earlier ones, and rows are never
deleted. Invalid documents go to the table's quarantine with their rejection reasons.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict
from datetime import date
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.frames import create_summary_df
from tallyhouse.model import (
    COLLECTIONS,
    EVENTS,
    PRODUCTS,
    SESSIONS,
    TICKETS,
    USERS,
    Collection,
    Grain,
    TableSpec,
)
from tallyhouse.model.collections import LOAD_TIMESTAMP_COLUMN, LOADED_IN_COLUMN
from tallyhouse.model.tables import BIGINT, DATE, INT, TEXT, concat_schemas, struct_of
from tallyhouse.operators.merge import FEW_ROWS
from tallyhouse.operators.skew import CountedFrame
from tallyhouse.plans.loader import Loader, LoadReport
from tallyhouse.plans.progress import (
    ScanChangeDetector,
    ScanLoad,
    with_loaded_scans,
    filter_by_scans,
    get_scan_loads,
)
from tallyhouse.session import map_concurrently, run_concurrently
from tallyhouse.sources.json_lines import (
    UNKNOWN_COLLECTION,
    is_known_collection,
    parse_documents,
)
from tallyhouse.sources.scans import LINE_COLUMNS, ScanFolder
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.table import Version
from tallyhouse.storage.warehouse import Warehouse

UNKNOWN_COLLECTION_LINES = TableSpec(
    name="quality.unclaimed_lines",
    columns=concat_schemas(LINE_COLUMNS, struct_of(reason=TEXT, deliveries=BIGINT)),
    key=("scan_date", "ingest_seq"),
    time_column="scan_date",
    nullable=("collection", "body"),
)

LOAD_REPORTS = struct_of(
    collection=TEXT,
    scan_date=DATE,
    rows_read=BIGINT,
    rejected=BIGINT,
    duplicates=BIGINT,
    inserted=BIGINT,
    updated=BIGINT,
    rows_after=BIGINT,
)
STRICT_OUTCOMES = struct_of(
    collection=TEXT, scan_date=DATE, outcome=TEXT, violations=BIGINT, rows_after=BIGINT
)
RELOAD_REPORTS = struct_of(
    collection=TEXT,
    scan_date=DATE,
    run_number=INT,
    rejected=BIGINT,
    inserted=BIGINT,
    updated=BIGINT,
    repaired=BIGINT,
    rows_after=BIGINT,
)


def load_scans(source: ScanFolder, loader: Loader) -> list[LoadReport]:
    """Load a collection's pending scans into its table."""
    return loader.load_scans(source.documents(loader.collection))


def load_lines(source: ScanFolder, loader: Loader) -> list[LoadReport]:
    """Load a collection's pending JSON lines exports into its table.

    Unparseable lines are quarantined with their raw body, never loaded as rows of default values.
    """
    lines = source.lines().filter(F.col("collection") == loader.collection.name)
    pending_scans = ScanChangeDetector(lines, loader.table.version()).find_due()
    documents = parse_documents(
        filter_by_scans(lines, pending_scans), loader.collection
    )
    # Materialize because a load makes up to three passes, and parsing costs more than all of them.
    # Only the quarantine needs the raw bodies.
    documents = documents.withColumn(
        "body", F.when(loader.constraints.unfit, F.col("body"))
    )
    parsed = materialize(documents, "parsed", partition_by=["scan_date"])
    return [
        loader.load(batch)
        for batch in loader.prepare(parsed, whole=pending_scans).by_scan()
    ]


def quarantine_unclaimed_lines(source: ScanFolder, warehouse: Warehouse) -> DataFrame:
    """Quarantine pending lines with an unknown collection and report them as rejected."""
    table = warehouse.table(UNKNOWN_COLLECTION_LINES, Grain.DAY)
    lines = source.lines().filter(~is_known_collection())
    pending_scans = ScanChangeDetector(lines, table.version()).find_due()
    partitions = [scan.isoformat() for scan in pending_scans]
    reason = F.lit(UNKNOWN_COLLECTION).alias("reason")
    grouped_lines = filter_by_scans(lines, pending_scans).groupBy(*lines.columns)
    deduplicated = grouped_lines.agg(reason, F.count("*").alias("deliveries"))

    def overwrite_partitions(base: Version) -> Version:
        written, metrics = table.write(base, deduplicated, rows=F.count("*"))
        row_count = base.rows - table.read(base, partitions).count() + metrics["rows"]
        return with_loaded_scans(
            base.rewritten(partitions, written, row_count), pending_scans
        )

    quarantined = table.read(
        table.update(overwrite_partitions) if pending_scans else None, partitions
    )
    return quarantined.groupBy(F.col("reason").alias("collection"), "scan_date").agg(
        *(F.sum("deliveries").alias(name) for name in ("rows_read", "rejected")),
        *(
            F.lit(0).alias(name)
            for name in ("duplicates", "inserted", "updated", "rows_after")
        ),
    )


def replicate(
    source: ScanFolder, warehouse: Warehouse, collection: Collection
) -> DataFrame:
    """Load a collection's scans and return its published table."""
    load_scans(source, Loader(warehouse, collection))
    return warehouse.read(collection.table)


def replicate_lines(
    source: ScanFolder, warehouse: Warehouse, collection: Collection
) -> DataFrame:
    """Load a collection from exported JSON lines and return its published table."""
    load_lines(source, Loader(warehouse, collection))
    return warehouse.read(collection.table)


def replicate_all(
    source: ScanFolder,
    warehouse: Warehouse,
    load_fn: Callable[[ScanFolder, Loader], list[LoadReport]],
    report_schema: StructType = LOAD_REPORTS,
) -> DataFrame:
    """Load all five tables concurrently and return a report. If one fails, the rest still finish."""
    spark = warehouse.spark
    reports = map_concurrently(
        spark,
        lambda collection: load_fn(source, Loader(warehouse, collection)),
        COLLECTIONS,
    )
    report_rows = (
        {**asdict(report), "outcome": report.outcome}
        for report in chain.from_iterable(reports)
    )
    return create_summary_df(spark, report_rows, report_schema)


def replication_run(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load all five collections and report row counts by outcome, per collection and scan."""
    return replicate_all(
        ScanFolder(spark, source), Warehouse(spark, target), load_scans
    )


def replication_run_from_json(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load all five collections from exported JSON lines and report line counts by outcome.

    A line that is delivered twice counts twice. Lines with an unknown collection are stored in
    ``quality.unclaimed_lines`` and reported under ``unknown_collection``.
    """
    scans = ScanFolder(spark, source)
    warehouse = Warehouse(spark, target)
    load_report, unknown_collection_report = run_concurrently(
        spark,
        lambda: replicate_all(scans, warehouse, load_lines),
        lambda: quarantine_unclaimed_lines(scans, warehouse),
    )
    return load_report.unionByName(unknown_collection_report)


def replication_all_or_nothing(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load all five collections in strict mode and report which loads committed or aborted."""
    warehouse = Warehouse(spark, target, strict=True)
    return replicate_all(
        ScanFolder(spark, source), warehouse, load_scans, STRICT_OUTCOMES
    )


def same_day_reload(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Reload scans that were repaired, edited or appended to, and report the results.

    Loads the same data as ``replication_run``. ``run_number`` counts a scan's loads. ``repaired``
    counts the keys that are now accepted but had only invalid records in the previous load.
    """
    scans = ScanFolder(spark, source)
    warehouse = Warehouse(spark, target)

    def reload_collection(collection: Collection) -> list[dict]:
        loader = Loader(warehouse, collection)
        base_version = loader.table.version()
        report_rows = []
        for batch in loader.pending(scans.documents(collection)).by_scan():
            report = loader.load(batch)
            previous_load = get_scan_loads(base_version).get(report.scan_date)
            repaired = (
                _count_repaired_keys(
                    loader, report.scan_date, previous_load, base_version
                )
                if previous_load
                else 0
            )
            run_number = previous_load.run_number + 1 if previous_load else 1
            report_rows.append(
                {**asdict(report), "run_number": run_number, "repaired": repaired}
            )
        return report_rows

    report_rows = chain.from_iterable(
        map_concurrently(spark, reload_collection, COLLECTIONS)
    )
    return create_summary_df(spark, report_rows, RELOAD_REPORTS)


def replicate_users(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replicate the users into ``dds.users``."""
    return replicate(ScanFolder(spark, source), Warehouse(spark, target), USERS)


def replicate_products(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replicate the catalogue into ``dds.products``, with prices as exact money."""
    return replicate(ScanFolder(spark, source), Warehouse(spark, target), PRODUCTS)


def replicate_sessions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replicate the sessions into ``dds.user_sessions``, with durations, counts and defaults."""
    return replicate(ScanFolder(spark, source), Warehouse(spark, target), SESSIONS)


def replicate_events(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replicate the event log into ``dds.event_logs``, flattened and with a default type."""
    return replicate(ScanFolder(spark, source), Warehouse(spark, target), EVENTS)


def replicate_tickets(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replicate the tickets into ``dds.support_tickets``, with message counts and elapsed hours."""
    return replicate(ScanFolder(spark, source), Warehouse(spark, target), TICKETS)


def replicate_users_from_json(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replicate the users from exported JSON lines."""
    return replicate_lines(ScanFolder(spark, source), Warehouse(spark, target), USERS)


def replicate_products_from_json(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replicate the catalogue from exported JSON lines."""
    return replicate_lines(
        ScanFolder(spark, source), Warehouse(spark, target), PRODUCTS
    )


def replicate_sessions_from_json(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replicate the sessions from JSON lines and return them without arrays or load timestamp."""
    sessions = replicate_lines(
        ScanFolder(spark, source), Warehouse(spark, target), SESSIONS
    )
    return sessions.drop("pages_visited", "actions", LOAD_TIMESTAMP_COLUMN)


def replicate_events_from_json(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replicate the event log from exported JSON lines, with times parsed to absolute timestamps."""
    return replicate_lines(ScanFolder(spark, source), Warehouse(spark, target), EVENTS)


def replicate_tickets_from_json(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replicate the tickets from JSON lines and return them without the load timestamp."""
    tickets = replicate_lines(
        ScanFolder(spark, source), Warehouse(spark, target), TICKETS
    )
    return tickets.drop(LOAD_TIMESTAMP_COLUMN)


def _count_repaired_keys(
    loader: Loader, scan_date: date, previous_load: ScanLoad, base_version: Version
) -> int:
    """Count the keys that had only rejected records in ``previous_load`` and are now loaded."""
    table = loader.table
    key_columns = loader.table.spec.sort_key
    current_version = table.version()
    changed_partitions = current_version.changed_since(base_version)
    in_scan = F.col("scan_date") == scan_date
    quarantined = loader.quarantined(base_version).filter(in_scan)
    keys = quarantined.select(*map(loader.collection.warehouse_column, key_columns))
    rejected = CountedFrame.of(keys.distinct(), "rejected-keys")

    def read_loaded_rows(version: Version, condition: Column) -> DataFrame:
        lookup_keys = rejected.rows if rejected.count <= FEW_ROWS else None
        return table.read(
            version, changed_partitions, bookkeeping=True, like=lookup_keys
        ).filter(in_scan & condition)

    newly_loaded = read_loaded_rows(
        current_version, F.col(LOADED_IN_COLUMN) > base_version.number
    )
    previously_loaded = read_loaded_rows(
        base_version, F.col(LOADED_IN_COLUMN) == previous_load.version
    )
    return (
        rejected.rows.join(newly_loaded, key_columns, "semi")
        .join(previously_loaded, key_columns, "anti")
        .count()
    )
