"""Compaction: merge small files and deltas without changing any published rows."""

from __future__ import annotations

import heapq
import logging
import math
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import create_summary_df, union_all
from tallyhouse.functions.documents import fingerprint
from tallyhouse.functions.time import format_month
from tallyhouse.model import COLLECTIONS, Collection
from tallyhouse.model.tables import BIGINT, TEXT, struct_of
from tallyhouse.operators.merge import full_outer_join_by_key
from tallyhouse.plans.loader import Loader
from tallyhouse.session import map_concurrently, overriding
from tallyhouse.settings import Settings
from tallyhouse.sources.scans import ScanFolder
from tallyhouse.storage.table import UNPARTITIONED, Table, Version
from tallyhouse.storage.warehouse import CORE_TABLES, Warehouse

log = logging.getLogger(__name__)

# When enabled, Spark runs a union of single-partition inputs as a single task.
_UNION_PARTITIONING_KEY = "spark.sql.unionOutputPartitioning"

COMPACTION_REPORTS = struct_of(
    table_name=TEXT,
    month=TEXT,
    row_count=BIGINT,
    changed_rows=BIGINT,
    files_before=BIGINT,
    files_after=BIGINT,
)


def compact(table: Table, file_bytes: int) -> tuple[Version, Version]:
    """Rewrite only the partitions that have deltas or too many files.

    Returns the versions before and after compaction, with no other commit between them.
    """
    base_versions = []

    def compact_version(base: Version) -> Version:
        base_versions.append(base)
        file_counts = {}
        for name in base.partitions:
            ideal_count = math.ceil(
                sum(map(table.folder.size, base.folders(name))) / file_bytes
            )
            # Sizes vary between rewrites, so tolerate a few extra files to avoid recompacting.
            if (
                num_files := _count_files(table, base, name)
            ) > 1.5 * ideal_count or name in base.deltas:
                file_counts[name] = min(ideal_count, num_files)
        if not file_counts:
            return base
        with_deltas, merged = sorted(file_counts.keys() & base.deltas.keys()), {}
        if with_deltas:
            # Merging deltas requires a join. Run it first so it isn't limited to one task per file.
            merged, _ = table.write(
                base, table.read(base, with_deltas, bookkeeping=True)
            )
        written = _rewrite_partitions(
            table,
            base.rewritten(with_deltas, merged, base.rows),
            file_counts,
            file_bytes,
        )
        for folder in {
            path.partition(f"/{base.grain.value}=")[0] for path in merged.values()
        }:
            table.folder.discard(folder)
        return base.rewritten(file_counts, written, base.rows)

    after = table.update(compact_version)
    return base_versions[-1], after


def vacuum(table: Table, retention: timedelta) -> list[str]:
    """Delete table data written by this run that has been unreferenced for ``retention``.

    A job never deletes another run's files. Expired paths from other runs are returned, so that
    the storage system's own retention tooling can handle them.
    """
    expired = [
        path.removeprefix(table.folder / "")
        for path in table.unreferenced(retention=retention)
    ]
    if owned := set(filter(table.folder.owns, expired)):
        oldest = table.oldest_needed(1, retention)
        table.update(
            lambda base: replace(base, oldest_kept=max(base.oldest_kept, oldest))
        )
        for name in owned:
            table.folder.discard(name)
    return [table.folder / name for name in expired if name not in owned]


def compact_warehouse(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compact a warehouse and return a per-month report verifying that no rows changed.

    ``source`` is either a warehouse or scans to load into ``target`` first. The target file size is
    ``compact.fileBytes``. Superseded data written by this run is deleted after ``retentionHours``,
    or immediately in a scratch warehouse. Use ``tallyhouse unreferenced`` to list superseded data
    from earlier runs.
    """
    settings = Settings(spark)
    published = Warehouse(spark, source)
    tables = [published.table(spec) for spec in CORE_TABLES if published.has(spec)]
    retention = (
        settings.retention if tables or target or settings.warehouse else timedelta()
    )
    if not tables:
        scans = ScanFolder(spark, source)
        warehouse = Warehouse(spark, target)

        def load_collection(collection: Collection) -> Table:
            loader = Loader(warehouse, collection)
            loader.load_scans(scans.documents(collection))
            return loader.table

        tables = map_concurrently(spark, load_collection, COLLECTIONS)

    def compact_and_vacuum(table: Table) -> DataFrame:
        report = _compare_versions(table, *compact(table, settings.file_bytes))
        if expired := vacuum(table, retention):
            log.warning(
                "%s: %d folders of earlier runs can be removed",
                table.spec.name,
                len(expired),
            )
        return report

    return union_all(map_concurrently(spark, compact_and_vacuum, tables))


def _rewrite_partitions(
    table: Table, version: Version, file_counts: dict[str, int], file_bytes: int
) -> dict[str, str]:
    """Rewrite delta-free partitions into at most ``file_counts[partition]`` sorted files each."""
    dfs = [
        df
        for name in sorted(file_counts.keys() & version.partitions.keys())
        for df in _split_by_output_file(
            table, version.partitions[name], file_counts[name], file_bytes
        )
    ]
    if not dfs:
        return {}
    partition_col = version.grain.value
    with overriding(table.spark, _UNION_PARTITIONING_KEY, "false"):
        df = union_all(dfs).withColumn(partition_col, table.partition_column(version))
        return table.write(
            version, df.sortWithinPartitions(partition_col, *table.spec.sort_key)
        )[0]


def _split_by_output_file(
    table: Table, folder: str, max_files: int, file_bytes: int
) -> list[DataFrame]:
    """Read a folder's rows with one task per output file, up to ``max_files``.

    Input files are bin-packed and read directly by each task, because rows are several times larger
    in a shuffle than in Parquet. Rows are shuffled only if an oversized file has to be split.
    """
    paths = (f"{folder}/{name}" for name in table.folder.list(folder))
    files = sorted(((table.folder.size(path), path) for path in paths), reverse=True)
    if any(size > 1.5 * file_bytes for size, _ in files):
        return [
            table.read_folders([folder]).repartition(max_files, *table.spec.sort_key)
        ]
    bins = [(0, index, []) for index in range(min(max_files, len(files)))]
    for size, path in files:
        bin_bytes, index, bin_paths = bins[0]
        bin_paths.append(path)
        heapq.heapreplace(bins, (bin_bytes + size, index, bin_paths))
    return [table.read_folders(bin_paths).coalesce(1) for *_, bin_paths in bins]


def _compare_versions(table: Table, before: Version, after: Version) -> DataFrame:
    """Compare two versions by month. Runs eagerly, as the old files are about to be vacuumed."""
    spec = table.spec
    rewritten = after.changed_since(before)
    month = format_month(spec.day()) if spec.time_column else F.lit("all")

    def read_digests(version: Version) -> DataFrame:
        digest = fingerprint(F.struct(*spec.stored_columns.names), spec.stored_columns)
        return table.read(version, rewritten, bookkeeping=True).select(
            *spec.key, digest.alias("row")
        )

    def count_by_month(df: DataFrame, present: Column, changed: Column) -> DataFrame:
        counts = F.count_if(present).alias("row_count"), F.count_if(changed).alias(
            "changed_rows"
        )
        return df.groupBy(month.alias("month")).agg(*counts)

    # Only rewritten partitions need comparing; the others still reference the same files.
    joined = full_outer_join_by_key(
        read_digests(before), read_digests(after), spec.sort_key
    )
    unchanged = table.read(after, after.partitions.keys() - rewritten)
    counts = count_by_month(
        joined, F.isnotnull("new"), ~F.col("old").eqNullSafe(F.col("new"))
    )
    counts = counts.union(count_by_month(unchanged, F.lit(True), F.lit(False)))
    monthly_stats: dict[str, Counter] = defaultdict(Counter)
    for label, row_count, changed_rows in counts.collect():
        monthly_stats[label].update(row_count=row_count, changed_rows=changed_rows)
    for column, version in (("files_before", before), ("files_after", after)):
        for partition in version.partitions:
            label = "all" if partition == UNPARTITIONED else partition[: len("yyyy-MM")]
            monthly_stats[label][column] += _count_files(table, version, partition)
    rows = (
        {"table_name": spec.short_name, "month": label, **stats}
        for label, stats in monthly_stats.items()
    )
    nonempty_months = (row for row in rows if "row_count" in row)
    return create_summary_df(table.spark, nonempty_months, COMPACTION_REPORTS)


def _count_files(table: Table, version: Version, partition: str) -> int:
    return sum(len(table.folder.list(folder)) for folder in version.folders(partition))
