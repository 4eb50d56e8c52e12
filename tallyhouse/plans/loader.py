"""Load documents into a warehouse table: validate, deduplicate, flatten, upsert and commit."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from decimal import Decimal
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.model import Collection, MonthRange
from tallyhouse.model.collections import LOADED_IN_COLUMN, LINEAGE_SCHEMA
from tallyhouse.model.tables import BIGINT, TEXT, concat_schemas, struct_of
from tallyhouse.operators.dedup import latest_per_key
from tallyhouse.operators.merge import (
    FEW_ROWS,
    INSERT,
    UPDATE,
    upsert,
    upsert_few,
    get_upsert_changes,
)
from tallyhouse.operators.projection import flatten, with_load_timestamp
from tallyhouse.operators.validation import REASONS_TYPE, Constraints
from tallyhouse.plans.progress import (
    ScanChangeDetector,
    ScanSignature,
    with_last_scan,
    with_loaded_scans,
    filter_by_scans,
    rows_digest,
)
from tallyhouse.session import run_concurrently
from tallyhouse.settings import Settings
from tallyhouse.sources.scans import scan_schema
from tallyhouse.storage.table import Version
from tallyhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# An incoming row replaces the existing row unless the existing one is from a later scan. Repeated,
# overlapping or out-of-order loads therefore produce the same table.
_NOT_STALE_CONDITION = "new.scan_date >= old.scan_date"

# A partial scan may lack a key's first occurrence, so it must not overwrite a row that was ingested
# earlier in the same scan either.
_NOT_STALE_OR_DUPLICATE_CONDITION = (
    "new.scan_date > old.scan_date"
    " OR (new.scan_date = old.scan_date AND new.ingest_seq <= old.ingest_seq)"
)

# A scan's quarantine folders are compacted once partial loads have created more than this many.
MAX_QUARANTINE_PARTS = 8

COMMITTED, ABORTED = "committed", "aborted"

_ALL = "all"


class LoadAborted(RuntimeError):
    """Raised when a strict load finds violations in documents that won't be redelivered."""


@dataclass(frozen=True)
class ScanPartition:
    """Statistics for one scan's documents in one partition, which is None for invalid documents."""

    scan: date
    partition: str | None
    documents: int
    first_day: date
    last_day: date
    digest: Decimal


@dataclass(frozen=True)
class Batch:
    """Validated documents that are committed together.

    ``rows`` holds the valid documents, flattened. On its first call, ``set_aside`` quarantines the
    invalid ones for all scans in one pass; it returns a folder per scan. Complete scans have
    ``signatures``, and scans that a strict load must abort have ``violations``.
    """

    rows: DataFrame
    cells: Sequence[ScanPartition]
    set_aside: Callable[[], Mapping[date, str]] | None = None
    signatures: Mapping[date, ScanSignature] = field(default_factory=dict)
    violations: Mapping[date, int] = field(default_factory=dict)

    @property
    def scans(self) -> list[date]:
        return sorted({stat.scan for stat in self.cells})

    @property
    def partitions(self) -> Counter[str]:
        """The number of valid rows in the batch for each affected table partition."""
        row_counts = Counter()
        for stat in self.cells:
            row_counts[stat.partition] += stat.documents
        del row_counts[None]
        return row_counts

    @property
    def rows_read(self) -> int:
        return sum(stat.documents for stat in self.cells)

    @property
    def flawed_scans(self) -> list[date]:
        """The scans with at least one invalid document."""
        return [stat.scan for stat in self.cells if not stat.partition]

    def quarantine_folders(self) -> dict[date, str]:
        """Return each scan's quarantine folder. No data is read if all documents are valid."""
        if not self.set_aside:
            return {}
        return {scan: self.set_aside()[scan] for scan in self.flawed_scans}

    def only(self, *scans: date) -> Batch:
        return replace(
            self,
            rows=filter_by_scans(self.rows, scans),
            cells=[stat for stat in self.cells if stat.scan in scans],
            signatures={
                scan: sig for scan, sig in self.signatures.items() if scan in scans
            },
            violations={
                scan: count for scan, count in self.violations.items() if scan in scans
            },
        )

    def by_scan(self) -> list[Batch]:
        """Split into one batch per scan, in date order."""
        return [self.only(scan) for scan in self.scans]


@dataclass(frozen=True)
class LoadReport:
    """Row counts for a load. ``duplicates`` counts valid rows neither inserted nor updated."""

    collection: str
    scan_date: date | None
    rows_read: int
    rejected: int
    duplicates: int
    inserted: int
    updated: int
    rows_after: int
    violations: int

    @property
    def outcome(self) -> str:
        return ABORTED if self.violations else COMMITTED


class Loader:
    """Loads one collection into its table, which is created if absent.

    Each load commits atomically, together with its quarantined documents. The load timestamp is
    ``loaded_at``, falling back to the ``loadedAt`` setting, then to 00:00 UTC on a row's scan date.

    A strict warehouse has no quarantine. There, a scan with a violation is skipped, logged as an
    error and retried on the next run, so it can be repaired.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        collection: Collection,
        loaded_at: datetime | None = None,
    ):
        self.spark = warehouse.spark
        self.collection = collection
        self.loaded_at = loaded_at
        self.table = warehouse.table(collection.table)
        version = self.table.version()
        self.constraints = Constraints(collection, version.months)
        self.strict = (
            version.notes.get("strict")
            if warehouse.strict is None
            else warehouse.strict
        )

    def load_scans(self, documents: DataFrame) -> list[LoadReport]:
        """Load the pending scans one at a time, in date order."""
        return [self.load(batch) for batch in self.pending(documents).by_scan()]

    def load_at_once(self, documents: DataFrame) -> LoadReport:
        """Load all pending scans in a single write, which is faster when catching up."""
        return self.load(self.pending(documents))

    def load_part(self, documents: DataFrame, name: str) -> LoadReport:
        """Load documents from partial scans. Reusing a ``name`` reruns that load."""
        batch = self.prepare(documents)
        if batch.violations:
            raise LoadAborted(f"{self.collection.name}: violations in {name}")
        return self.load(batch, part=name)

    def pending(self, documents: DataFrame) -> Batch:
        """Return a validated batch of the scans that are new or have changed since their load."""
        detector = ScanChangeDetector(documents, self.table.version())
        candidates = self._tally(detector.candidates, signed=True)
        digests = Counter()
        for stat in candidates.cells:
            digests[stat.scan] += int(stat.digest)
        pending = detector.due(digests)
        return self._checked(
            replace(candidates.only(*pending), signatures=pending), documents
        )

    def prepare(
        self, documents: DataFrame, whole: Mapping[date, ScanSignature] | None = None
    ) -> Batch:
        """Validate documents without writing. ``whole`` holds the signatures of complete scans."""
        return self._checked(
            replace(self._tally(documents), signatures=whole or {}), documents
        )

    def load(self, batch: Batch, part: str = _ALL) -> LoadReport:
        """Upsert a batch and commit the result. An empty batch commits nothing."""
        name = self.collection.name
        counts = {"inserted": 0, "updated": 0}
        for scan, violations in batch.violations.items():
            log.error("%s: %d violations abort the scan of %s", name, violations, scan)
        accepted = (
            batch.only(*(batch.scans - batch.violations.keys()))
            if batch.violations
            else batch
        )

        def apply_batch(base: Version) -> Version:
            draft, metrics = self._draft(base, accepted, part)
            counts.update(metrics)
            return with_loaded_scans(draft, accepted.signatures)

        committed = (
            self.table.update(apply_batch) if accepted.cells else self.table.version()
        )
        report = LoadReport(
            collection=name,
            scan_date=max(batch.scans, default=None),
            rows_read=batch.rows_read,
            rejected=batch.rows_read - accepted.partitions.total(),
            duplicates=accepted.partitions.total() - sum(counts.values()),
            rows_after=committed.rows,
            violations=sum(batch.violations.values()),
            **counts,
        )
        log.info("%s", report)
        return report

    def quarantined(self, version: Version | None = None) -> DataFrame:
        """Return the full rejected documents with their ``reasons``, deduplicated across loads.

        Documents that arrived as text also include their ``body``.
        """
        return self._rejected((version or self.table.version()).quarantine.values())

    def add_months(self, months: MonthRange) -> None:
        """Extend the table's partition range to cover ``months``. No data is rewritten."""
        version = self.table.update(
            lambda base: replace(base, months=base.months.spanning(months))
        )
        self.constraints = Constraints(self.collection, version.months)

    def replay_quarantine(self) -> None:
        """Move quarantined documents that are now valid to the table. The rest stay quarantined."""

        def replay(base: Version) -> Version:
            documents = self.quarantined(base).drop("reasons")
            batch = self._with_quarantine(self._tally(documents), documents)
            return (
                self._draft(replace(base, quarantine={}), batch)[0]
                if batch.partitions
                else base
            )

        self.table.update(replay)

    def _tally(self, documents: DataFrame, signed: bool = False) -> Batch:
        """Collect statistics by scan and partition. Both are dates, so the result stays small."""
        df = flatten(documents, self.collection, fit=~self.constraints.unfit)
        partition = F.when(
            F.col("fit"), self.table.partition_column(self.table.version())
        )
        day = (
            self.table.spec.day() if self.table.spec.time_column else F.col("scan_date")
        )
        day = F.when(F.col("fit"), day)
        digest = rows_digest(df) if signed else F.lit(0)
        aggs = F.count("*"), F.min(day), F.max(day), digest
        stats_df = df.groupBy("scan_date", partition).agg(*aggs)
        stats = [
            ScanPartition(scan, name and str(name), *rest)
            for scan, name, *rest in stats_df.collect()
        ]
        return Batch(df.filter("fit").drop("fit"), stats)

    def _checked(self, batch: Batch, documents: DataFrame) -> Batch:
        if not self.strict:
            return self._with_quarantine(batch, documents)
        # Separating first occurrences from duplicates needs a shuffle, so skip fully valid scans.
        counts = self.constraints.strict_violations(
            filter_by_scans(documents, batch.flawed_scans)
        )
        return replace(
            batch, violations=dict(counts.filter("violations > 0").collect())
        )

    def _with_quarantine(self, batch: Batch, documents: DataFrame) -> Batch:
        @cache
        def write_rejected() -> dict[date, str]:
            candidates = filter_by_scans(documents, batch.flawed_scans)
            return self.table.write_quarantine(self.constraints.rejected(candidates))

        return replace(batch, set_aside=write_rejected)

    def _rejected(self, folders: Iterable[str]) -> DataFrame:
        error_schema = struct_of(body=TEXT, defect=TEXT, reasons=REASONS_TYPE)
        df = self.table.read_quarantine(
            concat_schemas(scan_schema(self.collection), error_schema), folders
        )
        return df.dropDuplicates(LINEAGE_SCHEMA.names)

    def _draft(
        self, base: Version, batch: Batch, part: str = _ALL
    ) -> tuple[Version, Counter]:
        """Write a batch and return the uncommitted version along with the upsert counts."""
        (draft, counts), quarantine = run_concurrently(
            self.spark,
            lambda: self._upsert(base, batch),
            lambda: self._quarantine(base, batch, part),
        )
        return (
            with_last_scan(replace(draft, quarantine=quarantine), batch.scans[-1]),
            counts,
        )

    def _quarantine(self, base: Version, batch: Batch, part: str) -> dict[str, str]:
        """Return the updated quarantine folders. A complete scan replaces its earlier rejects."""
        prefixes = tuple(f"{scan}/" for scan in batch.signatures)
        folders = {
            key: path
            for key, path in base.quarantine.items()
            if not key.startswith(prefixes)
        }
        for scan, folder in batch.quarantine_folders().items():
            folders[f"{scan}/{part}"] = folder
            part_keys = [key for key in folders if key.startswith(f"{scan}/")]
            if len(part_keys) > MAX_QUARANTINE_PARTS:
                merged = self._rejected([folders.pop(key) for key in part_keys])
                folders[f"{scan}/merged"] = self.table.write_quarantine(merged)[scan]
        return folders

    def _upsert(self, base: Version, batch: Batch) -> tuple[Version, Counter]:
        """Rewrite heavily changed partitions and write deltas for the other affected ones."""
        sizes = batch.partitions
        draft = base
        counts = Counter()
        # If the mean size per partition is large, rewrite them all to avoid reading the batch twice.
        mean = sizes.total() // max(len(sizes), 1)
        delta_names = {
            name
            for name, size in sizes.items()
            if base.takes_delta(name, max(size, mean))
        }
        for names, write_fn in (
            (delta_names, self._amend),
            (sizes.keys() - delta_names, self._rewrite),
        ):
            if not names:
                continue
            df = batch.rows
            stats = [stat for stat in batch.cells if stat.partition in names]
            if len(names) < len(sizes):
                df = df.filter(self.table.partition_column(base).cast(TEXT).isin(names))
            draft, metrics = write_fn(draft, replace(batch, rows=df, cells=stats))
            counts.update(metrics)
        return replace(draft, rows=base.rows + counts["inserted"]), counts

    def _rewrite(self, base: Version, batch: Batch) -> tuple[Version, dict[str, int]]:
        """Upsert a batch by rewriting its partitions. No row is shuffled more than once."""
        existing = self.table.read(base, batch.partitions, bookkeeping=True)
        # upsert_few reads existing rows twice, which only pays off if they far outnumber the batch.
        upsert_fn = (
            upsert_few if batch.rows_read <= min(FEW_ROWS, base.rows // 10) else upsert
        )
        merged = upsert_fn(
            existing,
            self._incoming(base, batch),
            self.table.spec.sort_key,
            _update_condition(batch),
        )
        written, counts = self.table.write(base, merged, **_action_counts())
        return base.rewritten(batch.partitions, written, base.rows), counts

    def _amend(self, base: Version, batch: Batch) -> tuple[Version, dict[str, int]]:
        """Upsert as a delta: read only keys in the batch's date range and write only its rows."""
        spec = self.table.spec
        key = self.table.spec.sort_key
        batch_keys = batch.rows.select(*key) if batch.rows_read <= FEW_ROWS else None
        existing = self.table.read(
            base, batch.partitions, bookkeeping=True, like=batch_keys
        )
        if spec.time_column:
            days = [
                day for stat in batch.cells for day in (stat.first_day, stat.last_day)
            ]
            existing = existing.filter(spec.between(min(days), max(days)))
        lineage = existing.select(*key, *LINEAGE_SCHEMA.names)
        incoming = self._incoming(base, batch)
        changes = get_upsert_changes(lineage, incoming, key, _update_condition(batch))
        return self.table.amended(base, changes, batch.partitions, **_action_counts())

    def _incoming(self, base: Version, batch: Batch) -> DataFrame:
        deduped = latest_per_key(batch.rows, self.table.spec.sort_key)
        timestamped = with_load_timestamp(
            deduped, self.collection, self.loaded_at or Settings(self.spark).loaded_at
        )
        return timestamped.withColumn(
            LOADED_IN_COLUMN, F.lit(base.number + 1).cast(BIGINT)
        )


def _update_condition(batch: Batch) -> Column:
    return F.expr(
        _NOT_STALE_CONDITION if batch.signatures else _NOT_STALE_OR_DUPLICATE_CONDITION
    )


def _action_counts() -> dict[str, Column]:
    actions = {"inserted": INSERT, "updated": UPDATE}
    return {
        name: F.count_if(F.col("action") == action) for name, action in actions.items()
    }
