"""Versioned Parquet tables with atomic commits.

Spark's built-in overwrite commits one partition at a time. Here each write goes to a new directory,
and a small versioned manifest maps each partition to its directory::

    dds/user_sessions/data/write=<id>/month=2024-03-01/*.parquet
    dds/user_sessions/quarantine/write=<id>/scan=2024-04-01/*.parquet
    dds/user_sessions/versions/0000000007/manifest.json

Readers use the latest manifest. Data files are immutable, so readers are isolated from concurrent
loads, and a failed job leaves only unreferenced files.

A change that is small relative to its partition is written as a *delta*: a directory of only the
changed rows, which is merged on read until the partition is next rewritten.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, date, datetime, timedelta
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from tallyhouse.frames import create_empty_df
from tallyhouse.model import Grain, MonthRange, TableSpec
from tallyhouse.model.tables import BIGINT, concat_schemas, struct_of
from tallyhouse.operators.dedup import first_per_key
from tallyhouse.operators.merge import split_by_keys
from tallyhouse.storage.files import Folder
from tallyhouse.storage.parquet import write_parquet

log = logging.getLogger(__name__)

# Name of the single partition of a table without a time column.
UNPARTITIONED = "whole"

MANIFEST = "manifest.json"
MAX_ATTEMPTS = 20

# Extra columns on delta rows: the version that wrote them, and a tombstone flag.
DELTA_COLUMNS = struct_of(delta_version=BIGINT, removed=BooleanType())

# A partition is rewritten once its deltas would exceed this share of an average partition's rows.
MAX_DELTA_SHARE = 0.2


class WriteConflict(RuntimeError):
    """Raised when every commit attempt conflicts with a concurrent writer."""


class Delta(NamedTuple):
    """A directory of changes to one partition, with an upper bound on its row count."""

    folder: str
    rows: int


@dataclass(frozen=True)
class Version:
    """A committed table snapshot, as recorded in its manifest.

    ``partitions`` maps a period's start date to its directory, and ``deltas`` maps it to subsequent
    changes, oldest first. ``quarantine`` maps a load to the directory of its rejected rows, and
    ``notes`` holds job metadata needed by later runs. The files of versions before ``oldest_kept``
    may have been deleted.
    """

    number: int
    grain: Grain
    months: MonthRange
    rows: int = 0
    partitions: Mapping[str, str] = field(default_factory=dict)
    quarantine: Mapping[str, str] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)
    deltas: Mapping[str, list[Delta]] = field(default_factory=dict)
    oldest_kept: int = 0

    def folders(self, partition: str) -> list[str]:
        """Return a partition's base directory, then its delta directories; empty if absent."""
        if partition not in self.partitions:
            return []
        return [
            self.partitions[partition],
            *(d.folder for d in self.deltas.get(partition, ())),
        ]

    def takes_delta(self, partition: str, rows: int) -> bool:
        """Return whether ``rows`` changes are few enough for a delta instead of a rewrite."""
        delta_rows = rows + sum(delta.rows for delta in self.deltas.get(partition, ()))
        max_delta_rows = MAX_DELTA_SHARE * self.rows / max(len(self.partitions), 1)
        return partition in self.partitions and delta_rows <= max_delta_rows

    def within(self, periods: Iterable[str], grain: Grain) -> list[str]:
        """Return the partitions in ``periods``. ``grain`` must be no finer than the table's."""
        periods = set(periods)
        return [name for name in self.partitions if period_name(name, grain) in periods]

    def changed_since(self, earlier: Version) -> list[str]:
        """Return the partitions added, changed or dropped since an earlier version."""
        names = self.partitions.keys() | earlier.partitions.keys()
        return sorted(
            name for name in names if self.folders(name) != earlier.folders(name)
        )

    def rewritten(
        self, replaced: Iterable[str], written: Mapping[str, str], rows: int
    ) -> Version:
        """Return a copy with the ``replaced`` partitions swapped for the ``written`` ones."""
        replaced = {*replaced, *written}
        unchanged = {
            name: path for name, path in self.partitions.items() if name not in replaced
        }
        deltas = {
            name: entries
            for name, entries in self.deltas.items()
            if name not in replaced
        }
        partitions = dict(sorted({**unchanged, **written}.items()))
        return replace(self, partitions=partitions, deltas=deltas, rows=rows)

    def noting(self, **notes: Any) -> Version:
        return replace(self, notes={**self.notes, **notes})


def period_name(partition: str, grain: Grain) -> str:
    return grain.period_of(date.fromisoformat(partition)).isoformat()


# Called with the staged version after its data is written. May read it, and raise to abort.
PrePublishCheck = Callable[["Table", Version], None]


class Table:
    """A versioned table. To modify it, call ``write`` from a callback passed to ``update``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        gate: PrePublishCheck | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self.folder = Folder(spark, path)
        self._gate = gate

    def exists(self) -> bool:
        return self.folder.exists(_version_folder(0))

    def create_if_absent(self, grain: Grain, months: MonthRange, **notes: Any) -> None:
        if not self.exists():
            self.folder.make("versions")
            self._publish(Version(0, grain, months, notes=notes))

    def version(self, number: int | None = None) -> Version:
        """Load a committed version, by default the latest."""
        number = self._latest_number() if number is None else number
        manifest = json.loads(
            self.folder.read_text(f"{_version_folder(number)}/{MANIFEST}")
        )
        del manifest["writer"]
        manifest.update(
            grain=Grain(manifest["grain"]), months=MonthRange.parse(manifest["months"])
        )
        for deltas in manifest.get("deltas", {}).values():
            deltas[:] = map(Delta._make, deltas)
        return Version(**manifest)

    def read(
        self,
        version: Version | None = None,
        partitions: Iterable[str] | None = None,
        bookkeeping: bool = False,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Read a version, by default the latest. Unselected partitions are pruned before listing.

        ``like`` holds lookup values for some columns and must be known to have at most ``FEW_ROWS``
        rows. It is an approximate prefilter that drops nearly all other rows before any shuffle.
        """
        version = version or self.version()
        names = version.partitions if partitions is None else partitions
        partition_dirs = [dirs for name in names if (dirs := version.folders(name))]
        schema = self.spec.stored_columns if bookkeeping else self.spec.columns

        def prefilter(rows: DataFrame) -> DataFrame:
            return rows if like is None else split_by_keys(rows, like, like.columns)[0]

        compacted_df = prefilter(
            self._scan((base for base, *deltas in partition_dirs if not deltas), schema)
        )
        if not (with_deltas := [dirs for dirs in partition_dirs if len(dirs) > 1]):
            return compacted_df
        key = self.spec.sort_key
        delta_df = self.read_folders(d for _, *deltas in with_deltas for d in deltas)
        if like is not None and set(like.columns) <= set(key):
            delta_df = prefilter(delta_df)
        base_df = prefilter(self._scan((dirs[0] for dirs in with_deltas), schema))
        upserts_df = prefilter(self._latest(delta_df).filter(~F.col("removed"))).select(
            *schema.names
        )
        return compacted_df.unionByName(
            base_df.join(delta_df, key, "left_anti")
        ).unionByName(upserts_df)

    def read_folders(self, folders: Iterable[str]) -> DataFrame:
        """Read partition and delta directories without merging, including superseded rows."""
        return self._scan(
            folders, concat_schemas(self.spec.stored_columns, DELTA_COLUMNS)
        )

    def read_months(self, months: MonthRange) -> DataFrame:
        version = self.version()
        periods = (month.isoformat() for month in months.months())
        return self.read(version, version.within(periods, Grain.MONTH))

    def read_quarantine(self, schema: StructType, folders: Iterable[str]) -> DataFrame:
        return self._scan(folders, schema)

    def partition_column(self, version: Version) -> Column:
        """Return the partition expression: a date, or a constant if there is no time column."""
        if not self.spec.time_column:
            return F.lit(UNPARTITIONED)
        return version.grain.period_column(self.spec.day())

    def write(
        self, base: Version, rows: DataFrame, /, **metrics: Column
    ) -> tuple[dict[str, str], dict[str, Any]]:
        """Stage rows without committing. Return the written partitions and the metric values.

        Metrics may reference columns that are not stored.
        """
        return self._write(base, rows, self.spec.stored_columns.names, metrics)

    def amended(
        self,
        base: Version,
        changes_df: DataFrame,
        row_counts: Mapping[str, int],
        /,
        **metrics: Column,
    ) -> tuple[Version, dict[str, Any]]:
        """Write changes as deltas. Return the staged version (row count not updated) and metrics.

        ``row_counts`` is an upper bound on the changes per partition, and an optional ``removed``
        column marks deleted keys. A new delta is compacted with earlier ones up to twice its size,
        so both the deltas per partition and the rewrites per row grow logarithmically.
        """
        if not row_counts:
            return base, dict.fromkeys(metrics, 0)
        deltas = {name: list(entries) for name, entries in base.deltas.items()}
        row_counts = dict(row_counts)
        dirs_to_compact = []
        for name in row_counts:
            while deltas.get(name) and deltas[name][-1].rows <= 2 * row_counts[name]:
                dirs_to_compact.append(deltas[name][-1].folder)
                row_counts[name] += deltas[name].pop().rows

        delta_df = changes_df.withColumn(
            "delta_version", F.lit(base.number + 1).cast(BIGINT)
        )
        if "removed" not in delta_df.columns:
            delta_df = delta_df.withColumn("removed", F.lit(False))
        if dirs_to_compact:
            existing_df = self.read_folders(dirs_to_compact)
            delta_df = self._latest(
                delta_df.unionByName(existing_df, allowMissingColumns=True)
            )
        columns = concat_schemas(self.spec.stored_columns, DELTA_COLUMNS).names
        written, metric_values = self._write(base, delta_df, columns, metrics)
        for name in written.keys() & base.partitions.keys():
            deltas.setdefault(name, []).append(
                Delta(written.pop(name), row_counts[name])
            )
        return (
            replace(base, deltas=deltas).rewritten([], written, base.rows),
            metric_values,
        )

    def write_quarantine(self, rejected_df: DataFrame) -> dict[date, str]:
        """Stage rejected rows without committing. Return a directory per scan with rejects."""
        folder = self.folder.new_name("quarantine/write=")
        quarantine_df = rejected_df.withColumn("scan", F.col("scan_date"))
        write_parquet(quarantine_df, self.folder / folder, ["*"], ["scan"])
        return {
            date.fromisoformat(scan): path
            for scan, path in self._subfolders(folder).items()
        }

    def update(self, update_fn: Callable[[Version], Version]) -> Version:
        """Commit ``update_fn(latest version)`` as the next version and return it.

        Uses optimistic concurrency: if another writer commits first, ``update_fn`` is retried on
        that writer's version, so no update is lost. Returning the input unchanged skips the commit.
        """
        for _ in range(MAX_ATTEMPTS):
            base = self.version()
            staged = update_fn(base)
            if staged == base:
                return base
            staged = replace(staged, number=base.number + 1)
            if self._gate:
                self._gate(self, staged)
            if self._publish(staged):
                log.info("%s: published version %d", self.spec.name, staged.number)
                return staged
            log.warning(
                "%s: another writer published first; starting over", self.spec.name
            )
        raise WriteConflict(
            f"{self.spec.name} changed during each of {MAX_ATTEMPTS} attempts"
        )

    def holding(self, base: Version, rows: DataFrame) -> Version:
        """Stage a full overwrite with ``rows`` and return the uncommitted version."""
        written, counts = self.write(base, rows, rows=F.count("*"))
        return base.rewritten(base.partitions, written, counts["rows"])

    def replace_all(self, rows: DataFrame) -> Version:
        """Overwrite the entire table with ``rows`` and commit."""
        return self.update(lambda base: self.holding(base, rows))

    def oldest_needed(self, versions_kept: int, retention: timedelta) -> int:
        """Return the oldest version in the last ``versions_kept`` or there within ``retention``."""
        if versions_kept < 1:
            raise ValueError("the latest version must be kept")
        latest = self.version()
        cutoff = datetime.now(UTC) - retention
        number = max(latest.number - versions_kept + 1, latest.oldest_kept)
        while number > latest.oldest_kept and self._modified(
            _version_folder(number), cutoff
        ):
            number -= 1
        return number

    def unreferenced(
        self, versions_kept: int = 1, retention: timedelta = timedelta()
    ) -> list[str]:
        """Return the directories older than ``retention`` that no retained version references.

        They are superseded or orphaned, provided that no load runs for longer than ``retention``.
        """
        numbers = range(
            self.oldest_needed(versions_kept, retention), self.version().number + 1
        )
        referenced = set()
        cutoff = datetime.now(UTC) - retention
        for version in map(self.version, numbers):
            referenced.update(
                version.quarantine.values(), *map(version.folders, version.partitions)
            )
        writes = [
            *self._subfolders("data").values(),
            *self._subfolders("quarantine").values(),
        ]
        expired = (write for write in writes if not self._modified(write, cutoff))
        paths = [
            path
            for write in expired
            for path in self._subfolders(write).values() or [write]
        ]
        return [self.folder / path for path in paths if path not in referenced]

    def _modified(self, folder: str, since: datetime) -> bool:
        return self.folder.modified_at(folder) > since

    def _write(
        self,
        base: Version,
        rows: DataFrame,
        columns: list[str],
        metrics: Mapping[str, Column],
    ) -> tuple[dict[str, str], dict[str, Any]]:
        folder = self.folder.new_name("data/write=")
        path = self.folder / folder
        if not self.spec.time_column:
            return {UNPARTITIONED: folder}, write_parquet(
                rows, path, columns, **metrics
            )
        period_col = base.grain.value
        # If the partition column is present, the caller has already partitioned the data.
        if period_col not in rows.columns:
            rows = rows.withColumn(period_col, self.partition_column(base))
            if base.grain is Grain.DAY:
                # Rebalance to avoid one small file per task per day. Skewed days are split.
                rows = rows.hint("rebalance", period_col)
        metric_values = write_parquet(
            rows, path, [*columns, period_col], [period_col], **metrics
        )
        return self._subfolders(folder), metric_values

    def _latest(self, delta_df: DataFrame) -> DataFrame:
        return first_per_key(delta_df, self.spec.sort_key, F.desc("delta_version"))

    def _latest_number(self) -> int:
        """Find the latest version by exponential search; contiguous numbers need no listing."""
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self.folder.path}")
        number, step = 0, 1
        while step:
            if self.folder.exists(_version_folder(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return number

    def _subfolders(self, folder: str) -> dict[str, str]:
        """Return the paths of the ``name=value`` subdirectories, keyed by value."""
        names = (name for name in self.folder.list(folder) if "=" in name)
        return {name.partition("=")[2]: f"{folder}/{name}" for name in names}

    def _scan(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        paths = [self.folder / name for name in folders]
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _publish(self, version: Version) -> bool:
        manifest = {
            **asdict(version),
            "months": str(version.months),
            "writer": uuid.uuid4().hex,
        }
        text = json.dumps(manifest, indent=1)
        return self.folder.claim(_version_folder(version.number), MANIFEST, text)


def _version_folder(number: int) -> str:
    return f"versions/{number:010d}"
