"""Table specifications and schema helpers."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tallyhouse.functions.time import start_of_day_utc, utc_date

TEXT = StringType()
TEXT_ARRAY = ArrayType(TEXT)
INT = IntegerType()
BIGINT = LongType()
DATE = DateType()
TIMESTAMP = TimestampType()
AMOUNT = DecimalType(12, 2)


def struct_of(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    return StructType(
        [struct_field for schema in schemas for struct_field in schema.fields]
    )


@dataclass(frozen=True, eq=False)
class TableSpec:
    """The schema, key and partitioning of a table named ``namespace.table``.

    ``time_column`` partitions the table. It is always part of the key, so an upsert never moves a
    row to another partition. If ``within_months`` is set, it must fall within the table's declared
    month range. ``bookkeeping`` columns are stored but hidden from readers. All columns are
    required except those listed in ``nullable``.
    """

    name: str
    columns: StructType
    key: tuple[str, ...]
    time_column: str | None = None
    within_months: bool = False
    nullable: tuple[str, ...] = ()
    bookkeeping: StructType = field(default_factory=StructType)

    @property
    def short_name(self) -> str:
        return self.name.partition(".")[2]

    @property
    def stored_columns(self) -> StructType:
        return concat_schemas(self.columns, self.bookkeeping)

    @property
    def sort_key(self) -> list[str]:
        """The key columns, with the time column first.

        Spark's sorter compares an eight-byte prefix of the first column before reading the full
        row. The prefix resolves nearly every comparison of times, but none of IDs that share a
        prefix. Each file is also written in time order, so time filters can skip most of its pages.
        """
        return sorted(self.key, key=lambda name: name != self.time_column)

    def day(self) -> Column:
        """Return the UTC date that determines a row's partition."""
        if self.columns[self.time_column].dataType == DATE:
            return F.col(self.time_column)
        return utc_date(self.time_column)

    def between(self, first: date, last: date) -> Column:
        """Build an inclusive date range predicate that can be pushed down to file statistics."""
        time = F.col(self.time_column)
        if self.columns[self.time_column].dataType == DATE:
            return time.between(first, last)
        return (time >= start_of_day_utc(first)) & (
            time < start_of_day_utc(last + timedelta(days=1))
        )
