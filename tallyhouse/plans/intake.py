"""Ingestion jobs that run before replication: seeding and scanning a document store."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import create_summary_df, union_all
from tallyhouse.model import COLLECTIONS, SESSIONS, Collection
from tallyhouse.model.tables import BIGINT, DATE, TEXT, struct_of
from tallyhouse.operators.validation import Constraints
from tallyhouse.plans.progress import filter_by_scans
from tallyhouse.session import map_concurrently
from tallyhouse.settings import Settings
from tallyhouse.sources.document_store import DocumentStore
from tallyhouse.sources.scans import ScanFolder, list_scan_dates
from tallyhouse.storage.scratch import new_scratch_path

SEED_REPORTS = struct_of(
    scan_date=DATE, collection=TEXT, offered=BIGINT, appended=BIGINT, rows_after=BIGINT
)


def seed_if_empty(source: ScanFolder, store: ScanFolder, scan_date: date) -> bool:
    """Append a scan's documents, unchanged, to the five collections unless the store has sessions.

    Sessions are written last. Until then the store counts as empty, so an interrupted call can be
    retried, and collections that were already seeded don't append the same scan twice.
    """
    if not store.landing(SESSIONS).read().isEmpty():
        return False

    def append_scan(collection: Collection) -> None:
        documents = source.documents(collection, store_id=True)
        store.landing(collection).add(documents.filter(F.col("scan_date") == scan_date))

    map_concurrently(
        store.spark, append_scan, [c for c in COLLECTIONS if c is not SESSIONS]
    )
    append_scan(SESSIONS)
    return True


def seed_collections_if_empty(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Try to seed the store from each scan in date order; a non-empty store is left unchanged.

    The store is ``target``, the ``scans`` setting or a scratch folder. Returns the source, appended
    and resulting row counts per scan and collection.
    """
    scans = ScanFolder(spark, source)
    store = _resolve_scan_folder(spark, target)
    source_counts = _count_by_scan(scans.documents)

    def count_stored() -> dict[str, int]:
        counts = _count_by_scan(
            lambda collection: store.landing(collection).read()
        ).items()
        names = (collection.name for collection in COLLECTIONS)
        return {
            name: sum(n for (_, coll_name), n in counts if coll_name == name)
            for name in names
        }

    reports, stored_counts = [], count_stored()
    for scan in sorted({scan for scan, _ in source_counts}):
        previous_counts = stored_counts
        if seed_if_empty(scans, store, scan):
            stored_counts = count_stored()
        reports += [
            {
                "scan_date": scan,
                "collection": name,
                "offered": source_counts.get((scan, name), 0),
                "appended": row_count - previous_counts[name],
                "rows_after": row_count,
            }
            for name, row_count in stored_counts.items()
        ]
    return create_summary_df(spark, reports, SEED_REPORTS)


def scan_document_store(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Read the five collections concurrently from a document store and land them as a scan.

    The store is configured by the ``store.*`` settings. Without them, ``source`` is read as a dump,
    whose scans keep their dates and order. Otherwise the scan date is the ``scanDate`` setting,
    which defaults to today. Each date is scanned once unless ``rescan`` is set.

    A live store changes while it is read, so replication uses the landed snapshot, which is stable
    across task retries. Returns, per collection, the number of documents landed and how many of
    them a load will reject.
    """
    store = DocumentStore.from_settings(spark, source)
    scans = _resolve_scan_folder(spark, target)
    settings = Settings(spark)
    scan_date = settings.scan_date
    months = settings.months
    if not settings.store_format and scans.path == ScanFolder(spark, source).path:
        raise ValueError(
            "name the store with the setting store.format, or a dump as the source"
        )

    def scan_collection(collection: Collection) -> DataFrame:
        landing = scans.landing(collection)
        documents = store.scan(collection, scan_date)
        dates = list_scan_dates(documents) if store.dump else [scan_date]
        pending = [
            d for d in dates if settings.rescan or landing.read(scan_date=[d]).isEmpty()
        ]
        if pending:
            landing.add(filter_by_scans(documents, pending), supersede=settings.rescan)
        return landing.read(scan_date=dates).agg(
            F.lit(collection.name).alias("collection"),
            F.count("*").alias("documents"),
            F.count_if(Constraints(collection, months).unfit).alias("unfit_documents"),
        )

    return union_all(map_concurrently(spark, scan_collection, COLLECTIONS))


def _resolve_scan_folder(spark: SparkSession, path: str | None) -> ScanFolder:
    return ScanFolder(
        spark, path or Settings(spark).scans or new_scratch_path(spark, "scans")
    )


def _count_by_scan(
    read_fn: Callable[[Collection], DataFrame],
) -> dict[tuple[date, str], int]:
    dfs = (
        read_fn(c).select("scan_date", F.lit(c.name).alias("name")) for c in COLLECTIONS
    )
    counts = union_all(dfs).groupBy("scan_date", "name").count()
    return {(scan, name): n for scan, name, n in counts.collect()}
