"""History tables that track changes between scans, which the warehouse tables overwrite.

Each run loads only the scans missing from its table, so old scans need not be retained. Scans must
arrive in date order: one older than the last loaded scan is rejected, because its position in the
history can no longer be determined. If a scan changes, the history is rebuilt from that date, which
also requires the later scans.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model import PRODUCTS, TICKETS, TableSpec
from tallyhouse.model.tables import AMOUNT, DATE, TIMESTAMP, INT, TEXT, struct_of
from tallyhouse.operators.dedup import first_per_key, first_per_scan, scan_window
from tallyhouse.operators.history import apply_scd2_snapshot
from tallyhouse.operators.merge import INSERT, UPDATE
from tallyhouse.plans.progress import (
    ScanChangeDetector,
    ScanSignature,
    without_scans_since,
    get_loaded_scans,
    with_loaded_scans,
    filter_by_scans,
)
from tallyhouse.sources.published import read_valid_rows
from tallyhouse.sources.scans import list_scan_dates
from tallyhouse.storage.table import Table, Version
from tallyhouse.storage.warehouse import Warehouse

TICKET_PERIODS = TableSpec(
    name="history.ticket_status",
    columns=struct_of(
        ticket_id=TEXT,
        created_at=TIMESTAMP,
        version=INT,
        status=TEXT,
        issue_type=TEXT,
        valid_from=DATE,
        valid_to=DATE,
    ),
    key=("ticket_id", "created_at", "version"),
    time_column="created_at",
    nullable=("valid_to",),
)

PRODUCT_CHANGES = TableSpec(
    name="history.product_changes",
    columns=struct_of(
        scan_date=DATE,
        product_id=TEXT,
        change=TEXT,
        name=TEXT,
        category=TEXT,
        price=AMOUNT,
        old_category=TEXT,
        old_price=AMOUNT,
    ),
    key=("scan_date", "product_id"),
    time_column="scan_date",
    nullable=("old_category", "old_price"),
    bookkeeping=struct_of(created_at=TIMESTAMP),
)


def ticket_status_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of each ticket's status and issue type by scan date.

    Reverting to earlier values opens a new period. A ticket's absence from a scan closes no period.
    """
    table = Warehouse(spark, target).table(TICKET_PERIODS)
    tickets = read_valid_rows(spark, source, TICKETS)
    pending_scans = _rewind_and_get_pending_scans(table, tickets, _periods_before)
    affected_partitions = F.collect_set(
        table.partition_column(table.version()).cast("string")
    )
    by_scan = (
        filter_by_scans(tickets, pending_scans)
        .groupBy("scan_date")
        .agg(affected_partitions)
    )
    for scan, partitions in sorted(by_scan.collect()):
        table.update(
            partial(_merge_scan, table, tickets, scan, pending_scans[scan], partitions)
        )
    return table.read()


def product_change_feed(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Derive a change feed of inserts and updates from full scans of the product catalogue.

    Each product is compared with the last earlier scan that contained it. Absence from a scan does
    not count as a change.
    """
    table = Warehouse(spark, target).table(PRODUCT_CHANGES)
    products = read_valid_rows(spark, source, PRODUCTS)
    pending_scans = _rewind_and_get_pending_scans(table, products, _changes_before)
    return table.read(
        table.update(partial(_add_changes, table, products, pending_scans))
    )


def _rewind_and_get_pending_scans(
    table: Table, df: DataFrame, rewind_fn: Callable[[DataFrame, date], DataFrame]
) -> dict[date, ScanSignature]:
    """Rewind the history to before the earliest changed scan, if any, and return pending scans."""
    version = table.version()
    pending_scans = ScanChangeDetector(df, version).find_due()
    if not (
        since := min(
            pending_scans.keys() & get_loaded_scans(version).keys(), default=None
        )
    ):
        return pending_scans
    scans_to_reload = {scan for scan in get_loaded_scans(version) if scan >= since}
    if missing := scans_to_reload.difference(
        list_scan_dates(filter_by_scans(df, scans_to_reload))
    ):
        raise ValueError(
            f"the scan of {since} changed, but the later one of {min(missing)} is gone"
        )

    def rewind_history(base: Version) -> Version:
        rewound = rewind_fn(table.read(base, bookkeeping=True), since)
        return without_scans_since(table.holding(base, rewound), since)

    return ScanChangeDetector(df, table.update(rewind_history)).find_due()


def _periods_before(periods: DataFrame, scan: date) -> DataFrame:
    valid_to = F.when(F.col("valid_to") < scan, F.col("valid_to"))
    return periods.filter(F.col("valid_from") < scan).withColumn("valid_to", valid_to)


def _changes_before(changes: DataFrame, scan: date) -> DataFrame:
    return changes.filter(F.col("scan_date") < scan)


def _merge_scan(
    table: Table,
    tickets: DataFrame,
    scan: date,
    signature: ScanSignature,
    partitions: list[str],
    base: Version,
) -> Version:
    if scan in get_loaded_scans(base):
        return base
    _validate_scan_order(scan, base)
    key = TICKETS.table.sort_key
    snapshot = first_per_key(filter_by_scans(tickets, [scan]), key, "ingest_seq")
    existing = table.read(base, partitions)
    periods = apply_scd2_snapshot(
        existing, snapshot, key, ["status", "issue_type"], scan
    )
    written, counts = table.write(
        base, periods, begun=F.count_if(F.col("valid_from") == scan)
    )
    draft = base.rewritten(partitions, written, base.rows + counts["begun"])
    return with_loaded_scans(draft, {scan: signature})


def _add_changes(
    table: Table, products: DataFrame, due: dict[date, ScanSignature], base: Version
) -> Version:
    """Diff new scans against each other and each product's last stored change, and add the rows."""
    scans = sorted(due.keys() - get_loaded_scans(base).keys())
    incoming = filter_by_scans(products, scans)
    if not scans:
        return base
    _validate_scan_order(scans[0], base)

    key = PRODUCTS.key
    values = F.struct("name", "category", "price", "created_at")
    current = first_per_key(
        table.read(base, bookkeeping=True), key, F.desc("scan_date")
    )
    states = current.unionByName(
        first_per_scan(incoming, key), allowMissingColumns=True
    )
    with_previous = states.withColumn("old", F.lag(values).over(scan_window(key)))
    is_new = F.col("scan_date") >= scans[0]
    changes = with_previous.filter(
        is_new & ~values.eqNullSafe(F.col("old"))
    ).withColumns(
        {
            "change": F.when(F.isnull("old"), INSERT).otherwise(UPDATE),
            "old_category": F.col("old.category"),
            "old_price": F.col("old.price"),
        }
    )

    partitions = {base.grain.period_of(scan).isoformat() for scan in scans}
    existing = table.read(base, partitions, bookkeeping=True)
    combined = existing.unionByName(changes.select(*existing.columns))
    written, counts = table.write(base, combined, added=F.count_if(is_new))
    return with_loaded_scans(
        base.rewritten(partitions, written, base.rows + counts["added"]), due
    )


def _validate_scan_order(scan: date, version: Version) -> None:
    latest = max(get_loaded_scans(version), default=scan)
    if scan < latest:
        raise ValueError(
            f"the scan of {scan} is older than the history, which ends on {latest}"
        )
