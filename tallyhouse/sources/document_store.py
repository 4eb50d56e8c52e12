"""Read a document store through any compatible Spark data source."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model import Collection
from tallyhouse.model.collections import LINEAGE_SCHEMA
from tallyhouse.model.tables import TEXT, concat_schemas, struct_of
from tallyhouse.settings import Settings


@dataclass(frozen=True)
class DocumentStore:
    """A data source and its options, where ``{collection}`` is replaced by the collection name.

    The data source partitions each collection across executors. ``id_field`` names the field with
    the store-assigned document ID. A ``dump`` may also include the scan date and ingestion order.
    """

    spark: SparkSession
    format: str
    options: Mapping[str, str] = field(repr=False)
    id_field: str = "_id"
    dump: bool = False

    @classmethod
    def from_settings(cls, spark: SparkSession, dump_dir: str) -> DocumentStore:
        """Create a store from the ``store.*`` settings, falling back to ``dump_dir``."""
        settings = Settings(spark)
        if settings.store_format:
            options = {"collection": "{collection}", **settings.store_options}
            return cls(spark, settings.store_format, options, settings.store_id_field)
        path = f"{dump_dir}/{{collection}}.{settings.format}"
        return cls(spark, settings.format, {"path": path}, "object_id", dump=True)

    def scan(self, collection: Collection, scan_date: date) -> DataFrame:
        """Read a full collection, assigning ``ingest_seq`` in read order unless a dump has it."""
        options = {
            name: value.replace("{collection}", collection.name)
            for name, value in self.options.items()
        }
        schema = concat_schemas(struct_of(**{self.id_field: TEXT}), collection.fields)
        lineage = {
            "ingest_seq": F.monotonically_increasing_id(),
            "scan_date": F.lit(scan_date),
        }
        if self.dump:
            schema = concat_schemas(LINEAGE_SCHEMA, schema)
            lineage = {
                name: F.coalesce(name, default) for name, default in lineage.items()
            }
        documents = (
            self.spark.read.format(self.format).schema(schema).options(**options).load()
        )
        return documents.select(
            *(value.alias(name) for name, value in lineage.items()),
            F.col(self.id_field).alias("object_id"),
            *collection.fields.names,
        )
