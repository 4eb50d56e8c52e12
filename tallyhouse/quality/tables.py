"""Audits of the warehouse tables, which neither propagate deletes nor enforce foreign keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.frames import union_all
from tallyhouse.functions.conditions import all_of
from tallyhouse.functions.time import utc_date
from tallyhouse.model import (
    COLLECTIONS,
    EVENTS,
    PRODUCTS,
    SESSIONS,
    TICKETS,
    USERS,
    Collection,
)
from tallyhouse.model.tables import TIMESTAMP
from tallyhouse.operators.skew import CountedFrame, salted_join
from tallyhouse.operators.validation import Constraints
from tallyhouse.session import map_concurrently
from tallyhouse.settings import Settings
from tallyhouse.sources.published import read_valid_rows, read_deduplicated_rows
from tallyhouse.sources.scans import ScanFolder, next_scan_date, list_scan_dates

# Each collection's foreign key fields and the collections they reference.
FOREIGN_KEYS = {
    SESSIONS: {"user_id": USERS},
    TICKETS: {"user_id": USERS},
    EVENTS: {"details.user_id": USERS, "details.product_id": PRODUCTS},
}


def source_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the keys loaded into each table from all scans with the latest scan.

    A loaded key is ``current`` if that scan has a valid record, ``outdated`` if it has only invalid
    ones and ``gone`` if it has none. ``never_loaded`` counts its keys that never had a valid record.
    """
    scans = ScanFolder(spark, source)
    months = Settings(spark).months
    last_seen = F.col("last_seen")
    last_valid = F.col("last_fit")
    latest_scan = F.col("latest")

    def summarize_keys(collection: Collection) -> DataFrame:
        is_valid = ~Constraints(collection, months).unfit
        has_complete_key = all_of(map(F.isnotnull, collection.key)).alias("complete")
        documents = scans.documents(collection)
        name = F.lit(collection.name).alias("collection")
        keys = documents.groupBy(*collection.key).agg(
            F.max("scan_date").alias("last_seen"),
            F.max(F.when(is_valid, F.col("scan_date"))).alias("last_fit"),
        )
        return keys.select(name, last_seen, last_valid, has_complete_key)

    def count_keys_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    # Placeholder rows with null dates keep empty collections in the report without affecting counts.
    placeholders = spark.tvf.explode(
        F.lit([collection.name for collection in COLLECTIONS])
    ).toDF("collection")
    keys = union_all(map(summarize_keys, COLLECTIONS))
    # Pre-aggregate so that the window processes at most two rows per pair of scans.
    key_counts = (
        keys.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(*keys.columns)
        .count()
    )
    with_latest_scan = key_counts.withColumn(
        "latest", F.max(last_seen).over(Window.partitionBy("collection"))
    )
    in_warehouse = last_valid.isNotNull()
    in_source = last_seen == latest_scan
    return with_latest_scan.groupBy("collection").agg(
        count_keys_where(in_warehouse).alias("warehouse_rows"),
        count_keys_where(last_valid == latest_scan).alias("current_rows"),
        count_keys_where((last_valid < latest_scan) & in_source).alias("outdated_rows"),
        count_keys_where(in_warehouse & ~in_source).alias("gone_rows"),
        count_keys_where(~in_warehouse & in_source & F.col("complete")).alias(
            "never_loaded"
        ),
    )


def source_deletions(spark: SparkSession, source: str) -> DataFrame:
    """Find warehouse rows whose source documents were deleted. Loads don't propagate deletes.

    A key is deleted if the latest scan has none of the documents that ever had it. Documents are
    tracked by ``object_id``, so a corrected or corrupted key is not a deletion. ``missing_since``
    is the first scan after ``last_seen``. Documents that were past the source's retention period
    by then are excluded. ``key_time`` is null for users and products.
    """
    scans = ScanFolder(spark, source)
    months = Settings(spark).months

    def find_deletions(collection: Collection) -> DataFrame:
        documents = scans.documents(collection, store_id=True)
        time_field = collection.time_field
        is_valid = ~Constraints(collection, months).unfit
        document_keys = documents.groupBy("object_id", *collection.key).agg(
            F.bool_or(is_valid).alias("fit")
        )
        last_seen = documents.groupBy("object_id").agg(F.max("scan_date").alias("seen"))
        keys = (
            salted_join(CountedFrame.of(document_keys, "keys"), last_seen, "object_id")
            .groupBy(*collection.key)
            .agg(F.max("seen").alias("last_seen"), F.bool_or("fit").alias("loaded"))
        )
        candidates = keys.filter("loaded").select(
            F.lit(collection.name).alias("collection"),
            F.col(collection.key[0]).alias("id"),
            (F.col(time_field) if time_field else F.lit(None).cast(TIMESTAMP)).alias(
                "key_time"
            ),
            "last_seen",
            next_scan_date(F.col("last_seen"), list_scan_dates(documents)).alias(
                "missing_since"
            ),
        )
        if collection.kept_days:
            retention_cutoff = F.date_sub("missing_since", collection.kept_days)
            candidates = candidates.filter(utc_date("key_time") >= retention_cutoff)
        return candidates.filter(F.isnotnull("missing_since"))

    return union_all(map_concurrently(spark, find_deletions, COLLECTIONS))


def rekeyed_session_leftovers(spark: SparkSession, source: str) -> DataFrame:
    """Find sessions that are double-counted because their business key was later corrected.

    The upsert inserts the new key and leaves the old row in place. The source's immutable
    ``object_id`` links the two; each stale row is returned with the key that superseded it.
    """
    loaded = read_deduplicated_rows(
        spark, source, SESSIONS, object_id=F.col("object_id")
    )
    output_columns = ["session_id", "start_time", "user_id", "object_id"]
    sessions = CountedFrame.of(
        loaded.select(*output_columns, "scan_date", "ingest_seq"), "sessions"
    )
    latest_record = F.max(
        F.struct("scan_date", -F.col("ingest_seq"), "session_id", "start_time")
    )
    rekeyed = (
        sessions.rows.groupBy("object_id")
        .agg(latest_record.alias("new"), F.min("scan_date").alias("oldest"))
        .filter(F.col("oldest") < F.col("new.scan_date"))
    )
    return (
        salted_join(sessions, rekeyed, "object_id")
        .filter(F.col("scan_date") < F.col("new.scan_date"))
        .select(
            *output_columns,
            F.col("scan_date").alias("last_scan_date"),
            F.col("new.session_id").alias("new_session_id"),
            F.col("new.start_time").alias("new_start_time"),
        )
    )


def orphan_references(spark: SparkSession, source: str) -> DataFrame:
    """Find user and product ids in loaded sessions, tickets and events that have no parent row.

    References are aggregated by id before the join, so a hot key is joined as a single row.
    """

    def read_foreign_keys(collection: Collection) -> DataFrame:
        foreign_keys = FOREIGN_KEYS[collection]
        df = read_deduplicated_rows(
            spark, source, collection, ids=F.array(*foreign_keys)
        )
        references = (
            F.struct(
                F.lit(f"{collection.name}.{path}").alias("reference"),
                F.lit(parent.name).alias("owner"),
                F.col("ids")[index].alias("missing_id"),
            )
            for index, (path, parent) in enumerate(foreign_keys.items())
        )
        return df.select(F.inline(F.array(*references)))

    def read_parent_keys(parent: Collection) -> DataFrame:
        keys = read_valid_rows(spark, source, parent).select(
            F.lit(parent.name), *parent.key
        )
        return keys.toDF("owner", "missing_id")

    parent_keys = read_parent_keys(USERS).union(read_parent_keys(PRODUCTS)).distinct()
    return (
        union_all(map(read_foreign_keys, FOREIGN_KEYS))
        .filter(F.isnotnull("missing_id"))
        .groupBy("reference", "owner", "missing_id")
        .agg(F.count("*").alias("rows_cnt"))
        .join(parent_keys, ["owner", "missing_id"], "left_anti")
        .select("reference", "missing_id", "rows_cnt")
    )
