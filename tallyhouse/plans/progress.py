"""Load progress tracking. Progress is committed atomically with the data, so both stay consistent.

A scan can grow or be repaired after it has been loaded, so each table stores a signature per scan.
A scan whose signature has changed becomes pending again.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import astuple, dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.model.tables import TEXT_ARRAY
from tallyhouse.settings import Settings
from tallyhouse.storage.table import Version

_SCAN_FOLDER_PATTERN = r"(.*/scan_date=(\d{4}-\d\d-\d\d))/"


@dataclass(frozen=True)
class ScanSignature:
    """Digests of a scan's rows and, if it has its own folder, of its file listing."""

    rows: int
    files: int | None


@dataclass(frozen=True)
class ScanLoad:
    """The signature, table version and run number of a scan's latest load."""

    signature: ScanSignature
    version: int
    run_number: int


class ScanChangeDetector:
    """Detects source scans that are missing from a table or have changed since they were loaded.

    ``candidates`` holds the rows that need checking. A scan with its own folder is skipped without
    being read if its file names, sizes and modification times are unchanged.
    """

    def __init__(self, documents: DataFrame, version: Version):
        forced_scans = Settings(documents.sparkSession).reload
        loads = get_scan_loads(version).items()
        self._known = {
            scan: load.signature for scan, load in loads if scan not in forced_scans
        }
        self._files = _file_digests(documents)
        known_file_digests = {
            (scan, signature.files) for scan, signature in self._known.items()
        }
        unchanged = sorted(scan for scan, _ in known_file_digests & self._files.items())
        self.candidates = documents
        if unchanged:
            self.candidates = documents.filter(~F.col("scan_date").isin(unchanged))

    def due(self, digests: Mapping[date, int]) -> dict[date, ScanSignature]:
        """Return the pending scans in date order, given each candidate scan's ``rows_digest``."""
        known_digests = {
            scan: signature.rows for scan, signature in self._known.items()
        }
        changed = sorted(digests.items() - known_digests.items())
        return {
            scan: ScanSignature(int(digest), self._files.get(scan))
            for scan, digest in changed
        }

    def find_due(self) -> dict[date, ScanSignature]:
        """Return the pending scans like ``due``, computing the digests in a separate pass."""
        digests = self.candidates.groupBy("scan_date").agg(rows_digest(self.candidates))
        return self.due(dict(digests.collect()))


def rows_digest(df: DataFrame) -> Column:
    """Build an aggregate hash of all columns that ignores row order. Partial digests are additive."""
    # Spark's hash functions skip nulls, so encode them explicitly.
    values = (
        (
            F.array_join(field.name, "\x1f", "\x00")
            if field.dataType == TEXT_ARRAY
            else F.col(field.name)
        )
        for field in df.schema
    )
    return F.sum(F.xxhash64(*map(F.isnull, df.columns), *values).cast("decimal(28)"))


def filter_by_scans(documents: DataFrame, scans: Iterable[date]) -> DataFrame:
    """Filter rows to the given scans. The predicate is pushed down, so no other scan is read."""
    return documents.filter(F.col("scan_date").isin(list(scans)))


def get_loaded_scans(version: Version) -> dict[date, int]:
    """Map each fully loaded scan date to the table version that completed it."""
    recorded = version.notes.get("scans", {})
    return {
        date.fromisoformat(scan): version_number
        for scan, version_number in recorded.items()
    }


def get_scan_loads(version: Version) -> dict[date, ScanLoad]:
    return {
        date.fromisoformat(scan): ScanLoad(
            ScanSignature(row_digest, file_digest), *rest
        )
        for scan, (row_digest, file_digest, *rest) in version.notes.get(
            "loads", {}
        ).items()
    }


def with_loaded_scans(draft: Version, scans: Mapping[date, ScanSignature]) -> Version:
    """Mark the given scans as fully loaded in the draft of a table's next version."""
    completed, loads = (dict(draft.notes.get(name, {})) for name in ("scans", "loads"))
    next_version = draft.number + 1
    prior_loads = get_scan_loads(draft)
    for scan, signature in scans.items():
        day = scan.isoformat()
        runs = prior_loads[scan].run_number if scan in prior_loads else 0
        loads[day] = [*astuple(signature), next_version, runs + 1]
        # Once later scans are loaded, a new version no longer represents the table as of this day.
        if day not in completed or day == max(completed):
            completed[day] = next_version
    return draft.noting(scans=completed, loads=loads)


def without_scans_since(draft: Version, since: date) -> Version:
    """Remove scans dated on or after ``since`` from the draft's progress metadata."""
    recorded = {name: draft.notes.get(name, {}).items() for name in ("scans", "loads")}
    retained = {
        name: {d: v for d, v in items if d < since.isoformat()}
        for name, items in recorded.items()
    }
    return draft.noting(**retained)


def get_last_scan(version: Version) -> date | None:
    """Return the date of the latest fully or partially loaded scan."""
    recorded = version.notes.get("last_scan")
    return date.fromisoformat(recorded) if recorded else None


def with_last_scan(draft: Version, scan: date | None) -> Version:
    """Record ``scan`` as the table's last scan, unless a later one is already recorded."""
    if not scan:
        return draft
    return draft.noting(last_scan=max(scan, get_last_scan(draft) or scan).isoformat())


def _file_digests(documents: DataFrame) -> dict[date, int]:
    """Hash each scan's file metadata if the source is partitioned by scan. No file is opened."""
    matches = (re.match(_SCAN_FOLDER_PATTERN, file) for file in documents.inputFiles())
    if not (folders := {match[1] for match in matches if match}):
        return {}
    reader = documents.sparkSession.read.format("binaryFile").option(
        "recursiveFileLookup", True
    )
    files = reader.load([unquote(folder) for folder in folders])
    scan_date = F.regexp_extract("path", _SCAN_FOLDER_PATTERN, 2).cast("date")
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return dict(files.groupBy(scan_date).agg(digest).collect())
