"""Append-only directories of plain partitioned Parquet, readable by any tool."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.frames import create_empty_df
from tallyhouse.storage.files import Folder
from tallyhouse.storage.parquet import write_parquet


class LandingZone:
    """A directory to which data is appended in whole partitions.

    ``schema`` includes the ``partition_by`` columns, whose values must be path-safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str],
    ):
        self.spark = spark
        self.schema = schema
        self.partition_by = list(partition_by)
        self.folder = Folder(spark, path)
        self.folder.make()

    def read(self, **filters: Iterable[object]) -> DataFrame:
        """Read the partitions matching ``filters`` (default: all). Pruned ones are never listed."""
        depth = max(
            (self.partition_by.index(column) + 1 for column in filters), default=0
        )
        paths = [self.folder / name for name in self._partitions(".", depth, filters)]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths).select(*self.schema.names)

    def add(self, df: DataFrame, supersede: bool = False) -> None:
        """Append the partitions of ``df`` that don't exist yet.

        Each partition is staged and then atomically renamed into place, so retrying an interrupted
        call completes it without creating duplicates. With ``supersede``, existing partitions are
        replaced and their previous data is archived under ``_superseded``.
        """
        staging_dir = self.folder.new_name("_staging/")
        write_parquet(
            df, self.folder / staging_dir, self.schema.names, self.partition_by
        )
        for staged_path in self._partitions(staging_dir, len(self.partition_by), {}):
            partition = staged_path.removeprefix(f"{staging_dir}/")
            if supersede and self.folder.exists(partition):
                self.folder.move(
                    partition, staged_path.replace("_staging/", "_superseded/", 1)
                )
            if not self.folder.exists(partition):
                self.folder.move(staged_path, partition)
        self.folder.discard(staging_dir)

    def _partitions(
        self, root: str, depth: int, filters: Mapping[str, Iterable[object]]
    ) -> list[str]:
        paths = [root]
        for column in self.partition_by[:depth]:
            allowed_names = {f"{column}={value}" for value in filters.get(column, ())}
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in self.folder.list(path)
                if column not in filters or name in allowed_names
            ]
        return paths
