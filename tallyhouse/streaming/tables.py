"""Incrementally update warehouse tables and marts from document streams.

Every stored row records its source scan, so a late-arriving stale record never overwrites a newer
one, and the result doesn't depend on arrival order, batch boundaries or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import (
    SESSIONS,
    SUPPORT_EFFICIENCY,
    USER_ACTIVITY,
    Collection,
    Mart,
)
from tallyhouse.plans.loader import Loader
from tallyhouse.plans.refresher import Refresher
from tallyhouse.sources.scans import ScanFolder
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.batches import run_stream


def stream_table(
    source: ScanFolder, warehouse: Warehouse, collection: Collection
) -> DataFrame:
    """Upsert each batch of a collection's documents, and return the committed table."""
    loader = Loader(warehouse, collection)
    run_stream(
        source.stream_documents(collection),
        warehouse,
        collection.name,
        loader.load_part,
    )
    return loader.table.read()


def stream_mart(source: ScanFolder, warehouse: Warehouse, mart: Mart) -> DataFrame:
    """Upsert each batch into a mart's source table, and recompute the affected mart groups.

    Superseded records no longer contribute to the aggregates, and groups left empty are deleted.
    Returns the committed mart.
    """
    loader = Loader(warehouse, mart.source)
    refresher = Refresher(warehouse, mart)

    def load_and_refresh(documents_df: DataFrame, batch_name: str) -> None:
        loader.load_part(documents_df, batch_name)
        refresher.recompute()

    run_stream(
        source.stream_documents(mart.source), warehouse, mart.name, load_and_refresh
    )
    return refresher.table.read()


def stream_replicate_sessions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replicate sessions as they arrive, and return the table without its array columns."""
    sessions_df = stream_table(
        ScanFolder(spark, source), Warehouse(spark, target), SESSIONS
    )
    return sessions_df.drop("pages_visited", "actions")


def stream_user_activity_daily(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update the user activity mart from incoming sessions, including corrections."""
    return stream_mart(
        ScanFolder(spark, source), Warehouse(spark, target), USER_ACTIVITY
    )


def stream_support_efficiency_daily(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update the support mart from incoming tickets, regrouping those whose status changes."""
    return stream_mart(
        ScanFolder(spark, source), Warehouse(spark, target), SUPPORT_EFFICIENCY
    )
