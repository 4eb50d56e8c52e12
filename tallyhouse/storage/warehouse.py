"""A directory of versioned tables, with one subdirectory per namespace."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.model import COLLECTIONS, MARTS, Grain, MonthRange, TableSpec
from tallyhouse.settings import Settings
from tallyhouse.storage.landing import LandingZone
from tallyhouse.storage.scratch import new_scratch_path
from tallyhouse.storage.table import PrePublishCheck, Table

# The cleaned collections (dds namespace) and the data marts built on them (mart namespace).
CORE_TABLES = tuple(dataset.table for dataset in (*COLLECTIONS, *MARTS))


class Warehouse:
    """Tables under ``path``, which defaults to the ``warehouse`` setting or a new scratch path.

    ``months`` and ``grain`` apply only to new tables and default to the settings. ``gate`` checks
    every version before it is committed. ``strict`` controls whether a constraint violation aborts
    a load and also defaults to the setting; if neither is set, each table uses the mode it was
    created with.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        months: MonthRange | None = None,
        grain: Grain | None = None,
        gate: PrePublishCheck | None = None,
        strict: bool | None = None,
    ):
        settings = Settings(spark)
        self.spark = spark
        self.path = path or settings.warehouse or new_scratch_path(spark, "warehouse")
        self.months = months or settings.months
        self.grain = grain or settings.grain
        self.strict = settings.strict if strict is None else strict
        self._gate = gate

    def has(self, spec: TableSpec) -> bool:
        return self._open(spec).exists()

    def table(self, spec: TableSpec, grain: Grain | None = None) -> Table:
        """Open a table for writing, creating it and its namespace if they do not exist."""
        table = self._open(spec)
        table.create_if_absent(
            grain or self.grain, self.months, strict=bool(self.strict)
        )
        return table

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the latest committed version of a table."""
        return self._open(spec).read()

    def landing(
        self, name: str, schema: StructType, partition_by: Sequence[str]
    ) -> LandingZone:
        """Return an append-only landing zone under the warehouse path."""
        return LandingZone(
            self.spark, f"{self.path}/landed/{name}", schema, partition_by
        )

    def register_views(self) -> list[str]:
        """Register the existing core tables as temporary SQL views, such as ``dds_users``."""
        specs = {
            spec.name.replace(".", "_"): spec for spec in CORE_TABLES if self.has(spec)
        }
        for view, spec in specs.items():
            self.read(spec).createOrReplaceTempView(view)
        return list(specs)

    def _open(self, spec: TableSpec) -> Table:
        return Table(
            self.spark, f"{self.path}/{spec.name.replace('.', '/')}", spec, self._gate
        )
