"""Audits of the raw scans: rejected records, duplicates, default values and late-arriving data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.frames import union_all
from tallyhouse.functions.documents import fingerprint
from tallyhouse.functions.time import utc_date
from tallyhouse.model import COLLECTIONS, EVENTS, Collection, TableSpec
from tallyhouse.model.collections import FieldDefault
from tallyhouse.model.tables import BIGINT, DATE, TEXT, struct_of
from tallyhouse.operators.validation import Constraints
from tallyhouse.sources.published import read_valid_rows
from tallyhouse.sources.scans import ScanFolder, previous_scan_date, list_scan_dates
from tallyhouse.storage.warehouse import Warehouse

VIOLATIONS = TableSpec(
    name="quality.violations",
    columns=struct_of(
        collection=TEXT, ingest_seq=BIGINT, field=TEXT, scan_date=DATE, rule=TEXT
    ),
    key=("collection", "scan_date", "ingest_seq", "field"),
)


def quarantine_report(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Store and return every field-level rule violation so that the documents can be repaired.

    The rules are ``required``, ``partition_range`` and ``numeric_range``. Every row of every scan
    is validated, including duplicates.
    """
    scans = ScanFolder(spark, source)
    warehouse = Warehouse(spark, target)

    def find_violations(collection: Collection) -> DataFrame:
        rejected = Constraints(collection, warehouse.months).rejected(
            scans.documents(collection)
        )
        return rejected.select(
            _collection_name_column(collection),
            "ingest_seq",
            "scan_date",
            F.inline("reasons"),
        )

    table = warehouse.table(VIOLATIONS)
    return table.read(table.replace_all(union_all(map(find_violations, COLLECTIONS))))


def duplicate_key_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count duplicate business keys, and those with conflicting records, per collection and scan.

    Deduplication only loses information when the records conflict. They are compared by a
    64-bit hash to avoid shuffling whole documents.
    """
    scans = ScanFolder(spark, source)
    record_count = F.col("copies")

    def compute_key_stats(collection: Collection) -> DataFrame:
        non_key_fields = (
            field for field in collection.fields if field.name not in collection.key
        )
        content_hash = F.xxhash64(
            *(fingerprint(F.col(f.name), f.dataType) for f in non_key_fields)
        )
        keyed_documents = scans.documents(collection).dropna(
            subset=list(collection.key)
        )
        has_conflict = F.min("content") < F.max("content")
        return (
            keyed_documents.select(
                "scan_date", *collection.key, content_hash.alias("content")
            )
            .groupBy("scan_date", *collection.key)
            .agg(F.count("*").alias("copies"), has_conflict.alias("differ"))
            .select(
                _collection_name_column(collection), "scan_date", "copies", "differ"
            )
        )

    key_stats = union_all(map(compute_key_stats, COLLECTIONS))
    return key_stats.groupBy("collection", "scan_date").agg(
        F.count("*").alias("keys_cnt"),
        F.count_if(record_count > 1).alias("repeated_keys"),
        F.sum(record_count - 1).alias("surplus_rows"),
        F.count_if("differ").alias("conflicting_keys"),
        F.max(record_count).alias("max_copies"),
    )


def defaults_applied(spark: SparkSession, source: str) -> DataFrame:
    """Count the missing values that warehouse defaults mask, per scan and optional field.

    ``lookalike_cnt`` counts the values that are present but equal to the default.
    """
    scans = ScanFolder(spark, source)

    def count_missing_values(collection: Collection) -> DataFrame:
        field_counts = (
            _missing_value_counts(collection, *optional)
            for optional in collection.optional.items()
        )
        counts = (
            scans.documents(collection)
            .groupBy("scan_date")
            .agg(F.array(*field_counts).alias("all"))
        )
        return counts.select(
            _collection_name_column(collection), "scan_date", F.inline("all")
        )

    return union_all(
        count_missing_values(collection)
        for collection in COLLECTIONS
        if collection.optional
    )


def late_event_arrivals(spark: SparkSession, source: str) -> DataFrame:
    """Count the late-arriving events missed by the previous scan, per scan and event date.

    An event's arrival is the first scan that contains it. ``known_before`` is the count previously
    reported for the event date, a baseline for measuring the impact of the late events.
    """
    scan_dates = list_scan_dates(ScanFolder(spark, source).documents(EVENTS))
    events_by_key = read_valid_rows(spark, source, EVENTS).groupBy(*EVENTS.table.key)
    arrivals = (
        events_by_key.agg(F.min("scan_date").alias("scan_date"))
        .groupBy("scan_date", utc_date("event_ts").alias("event_date"))
        .count()
    )
    running_total = F.sum("count").over(
        Window.partitionBy("event_date").orderBy("scan_date")
    )
    return arrivals.select(
        "scan_date",
        "event_date",
        F.col("count").alias("late_events"),
        (running_total - F.col("count")).alias("known_before"),
    ).filter(F.col("event_date") < previous_scan_date(F.col("scan_date"), scan_dates))


def _collection_name_column(collection: Collection) -> Column:
    return F.lit(collection.name).alias("collection")


def _missing_value_counts(
    collection: Collection, path: str, default: FieldDefault
) -> Column:
    value = F.col(path)
    if default is FieldDefault.EMPTY_LIST:
        element_type = collection.fields[path].dataType.elementType
        if isinstance(element_type, StructType):
            # One struct field is enough to get the array size, and lets Parquet prune the others.
            value = value[element_type.names[0]]
        equals_default = F.size(value) == 0
    else:
        equals_default = value == F.lit(default.value)
    return F.struct(
        F.lit(path).alias("field"),
        F.count("*").alias("rows_cnt"),
        F.count_if(value.isNull()).alias("missing_cnt"),
        F.count_if(equals_default).alias("lookalike_cnt"),
    )
