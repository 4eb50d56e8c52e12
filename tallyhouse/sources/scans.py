"""Scan directories, with one file or subdirectory per collection, such as ``users.parquet``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.model import Collection
from tallyhouse.model.collections import LINEAGE_SCHEMA
from tallyhouse.model.tables import TEXT, concat_schemas, struct_of
from tallyhouse.settings import Settings
from tallyhouse.storage.files import Folder
from tallyhouse.storage.landing import LandingZone

EXPORT_LINES = "export_lines"
LINE_COLUMNS = concat_schemas(LINEAGE_SCHEMA, struct_of(collection=TEXT, body=TEXT))


def scan_schema(collection: Collection, store_id: bool = False) -> StructType:
    """Build a collection's scan schema. The store's ID is not a business key, so it is opt-in."""
    id_schema = struct_of(object_id=TEXT) if store_id else StructType()
    return concat_schemas(LINEAGE_SCHEMA, id_schema, collection.fields)


def list_scan_dates(documents: DataFrame) -> list[date]:
    """Collect the distinct scan dates in ascending order (at most one per calendar day)."""
    return sorted(
        row.scan_date for row in documents.select("scan_date").distinct().collect()
    )


def is_latest_scan(documents: DataFrame) -> Column:
    """Return a predicate that matches the latest scan's rows and allows file pruning."""
    return F.col("scan_date") == max(list_scan_dates(documents), default=None)


def next_scan_date(scan_date: Column, scan_dates: Sequence[date]) -> Column:
    """Return the date after ``scan_date`` in ``scan_dates``, or null for the last."""
    date_array = F.lit(list(scan_dates)).cast("array<date>")
    return F.get(date_array, F.array_position(date_array, scan_date).cast("int"))


def previous_scan_date(scan_date: Column, scan_dates: Sequence[date]) -> Column:
    """Return the date before ``scan_date`` in ``scan_dates``, or null for the first."""
    return next_scan_date(scan_date, scan_dates[::-1])


class ScanFolder:
    """Batch and streaming reader for scans. Schemas are always explicit, never inferred.

    Partition large collections by ``scan_date``, as ``landing`` does, so that each load reads only
    the scan it needs.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.format = Settings(spark).format

    def documents(self, collection: Collection, store_id: bool = False) -> DataFrame:
        return self._read(collection.name, scan_schema(collection, store_id))

    def lines(self) -> DataFrame:
        return self._read(EXPORT_LINES, LINE_COLUMNS)

    def stream_documents(self, collection: Collection) -> DataFrame:
        return self._stream(collection.name, scan_schema(collection))

    def stream_lines(self) -> DataFrame:
        return self._stream(EXPORT_LINES, LINE_COLUMNS)

    def landing(self, collection: Collection) -> LandingZone:
        """Return the Parquet landing zone for a collection's new scans, creating it if needed."""
        path = f"{self.path}/{collection.name}.parquet"
        return LandingZone(
            self.spark, path, scan_schema(collection, store_id=True), ["scan_date"]
        )

    def _read(self, name: str, schema: StructType) -> DataFrame:
        # Without FAILFAST, text formats would read a malformed record as a row of nulls.
        reader = (
            self.spark.read.format(self.format)
            .schema(schema)
            .option("mode", "FAILFAST")
        )
        return reader.load(f"{self.path}/{name}.{self.format}")

    def _stream(self, name: str, schema: StructType) -> DataFrame:
        entry = f"{name}.{self.format}"
        if Folder(self.spark, self.path).is_file(entry):
            # The file stream source accepts a directory or a glob pattern, but not a single file.
            entry = f"{{{entry}}}"
        # Spark moves a partition column to the end once it is discovered, which would change the
        # schema of a stream that started on an empty directory.
        schema = StructType(sorted(schema, key=lambda field: field.name == "scan_date"))
        options = {"mode": "FAILFAST", **Settings(self.spark).stream_options}
        reader = (
            self.spark.readStream.format(self.format).schema(schema).options(**options)
        )
        return reader.load(f"{self.path}/{entry}")
