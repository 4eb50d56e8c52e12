"""Definitions of the five source collections and their target warehouse tables.

Each replication run performs a full read of a collection, called a *scan*. In addition to the
document's fields, each scanned row records its scan date and ingestion sequence number.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType, StructType

from tallyhouse.functions.documents import UNKNOWN, list_length, or_empty, or_unknown
from tallyhouse.functions.numbers import to_money
from tallyhouse.functions.time import elapsed_hours, elapsed_seconds
from tallyhouse.model.tables import (
    AMOUNT,
    BIGINT,
    DATE,
    TIMESTAMP,
    INT,
    TEXT,
    TEXT_ARRAY,
    TableSpec,
    concat_schemas,
    struct_of,
)

# Lineage columns, stored on warehouse rows so that loads can arrive out of order.
LINEAGE_SCHEMA = struct_of(ingest_seq=BIGINT, scan_date=DATE)
LOAD_TIMESTAMP_COLUMN = "source_loaded_at"

# The table version in which the row was last loaded.
LOADED_IN_COLUMN = "loaded_in"
METADATA_SCHEMA = concat_schemas(LINEAGE_SCHEMA, struct_of(loaded_in=BIGINT))


class FieldDefault(Enum):
    """Default warehouse value for an optional field that is missing from a document."""

    NOTHING = None
    UNKNOWN = UNKNOWN
    EMPTY_LIST = ()


@dataclass(frozen=True)
class DerivedColumn:
    """A warehouse column computed from document fields.

    ``may_overflow`` indicates that the function returns null when a value overflows the column type.
    """

    function: Callable[..., Column]
    inputs: tuple[str, ...]
    may_overflow: bool = False

    def column(self) -> Column:
        return self.function(*map(F.col, self.inputs))


@dataclass(frozen=True, eq=False)
class Collection:
    """A source document collection and its mapping to a warehouse table.

    Table columns not listed in ``derived`` are copied from the field with the same name.
    ``optional`` lists the field paths that may be missing; all other top-level fields are required.
    ``kept_days`` is the source store's TTL: documents expire that many days after ``time_field``.
    """

    name: str
    fields: StructType
    key: tuple[str, ...]
    table: TableSpec
    time_field: str | None = None
    kept_days: int | None = None
    optional: Mapping[str, FieldDefault] = field(default_factory=dict)
    derived: Mapping[str, DerivedColumn] = field(default_factory=dict)

    @property
    def required(self) -> list[str]:
        optional_fields = {path.partition(".")[0] for path in self.optional}
        return [name for name in self.fields.names if name not in optional_fields]

    @property
    def stamped(self) -> bool:
        return LOAD_TIMESTAMP_COLUMN in self.table.columns.names

    def warehouse_column(self, name: str) -> Column:
        return (
            self.derived[name].column().alias(name)
            if name in self.derived
            else F.col(name)
        )


def _identity(value: Column) -> Column:
    return value


def _duration_seconds(start: Column, end: Column) -> Column:
    return elapsed_seconds(start, end).try_cast("int")


USERS = Collection(
    name="users",
    fields=struct_of(user_id=TEXT, name=TEXT, email=TEXT, created_at=TIMESTAMP),
    key=("user_id",),
    table=TableSpec(
        name="dds.users",
        columns=struct_of(user_id=TEXT, name=TEXT, email=TEXT, created_at=TIMESTAMP),
        key=("user_id",),
        bookkeeping=METADATA_SCHEMA,
    ),
)

PRODUCTS = Collection(
    name="products",
    fields=struct_of(
        product_id=TEXT,
        name=TEXT,
        category=TEXT,
        price=DoubleType(),
        created_at=TIMESTAMP,
    ),
    key=("product_id",),
    derived={"price": DerivedColumn(to_money, ("price",), may_overflow=True)},
    table=TableSpec(
        name="dds.products",
        columns=struct_of(
            product_id=TEXT,
            name=TEXT,
            category=TEXT,
            price=AMOUNT,
            created_at=TIMESTAMP,
        ),
        key=("product_id",),
        bookkeeping=METADATA_SCHEMA,
    ),
)

SESSIONS = Collection(
    name="user_sessions",
    fields=struct_of(
        session_id=TEXT,
        user_id=TEXT,
        start_time=TIMESTAMP,
        end_time=TIMESTAMP,
        pages_visited=TEXT_ARRAY,
        device=struct_of(type=TEXT),
        actions=TEXT_ARRAY,
    ),
    key=("session_id", "start_time"),
    time_field="start_time",
    kept_days=61,
    optional={
        "pages_visited": FieldDefault.EMPTY_LIST,
        "device.type": FieldDefault.UNKNOWN,
        "actions": FieldDefault.EMPTY_LIST,
    },
    derived={
        "session_duration_sec": DerivedColumn(
            _duration_seconds, ("start_time", "end_time"), may_overflow=True
        ),
        "pages_visited_count": DerivedColumn(list_length, ("pages_visited",)),
        "actions_count": DerivedColumn(list_length, ("actions",)),
        "device_type": DerivedColumn(or_unknown, ("device.type",)),
        "pages_visited": DerivedColumn(or_empty, ("pages_visited",)),
        "actions": DerivedColumn(or_empty, ("actions",)),
    },
    table=TableSpec(
        name="dds.user_sessions",
        columns=struct_of(
            session_id=TEXT,
            user_id=TEXT,
            start_time=TIMESTAMP,
            end_time=TIMESTAMP,
            session_duration_sec=INT,
            pages_visited_count=INT,
            actions_count=INT,
            device_type=TEXT,
            pages_visited=TEXT_ARRAY,
            actions=TEXT_ARRAY,
            source_loaded_at=TIMESTAMP,
        ),
        key=("session_id", "start_time"),
        time_column="start_time",
        within_months=True,
        bookkeeping=METADATA_SCHEMA,
    ),
)

EVENTS = Collection(
    name="event_logs",
    fields=struct_of(
        event_id=TEXT,
        timestamp=TIMESTAMP,
        event_type=TEXT,
        details=struct_of(page=TEXT, product_id=TEXT, user_id=TEXT),
    ),
    key=("event_id", "timestamp"),
    time_field="timestamp",
    kept_days=61,
    optional={"event_type": FieldDefault.UNKNOWN, "details.page": FieldDefault.NOTHING},
    derived={
        "event_ts": DerivedColumn(_identity, ("timestamp",)),
        "event_type": DerivedColumn(or_unknown, ("event_type",)),
        "page_url": DerivedColumn(_identity, ("details.page",)),
    },
    table=TableSpec(
        name="dds.event_logs",
        columns=struct_of(
            event_id=TEXT,
            event_ts=TIMESTAMP,
            event_type=TEXT,
            page_url=TEXT,
            source_loaded_at=TIMESTAMP,
        ),
        key=("event_id", "event_ts"),
        time_column="event_ts",
        within_months=True,
        nullable=("page_url",),
        bookkeeping=METADATA_SCHEMA,
    ),
)

TICKETS = Collection(
    name="support_tickets",
    fields=struct_of(
        ticket_id=TEXT,
        user_id=TEXT,
        status=TEXT,
        issue_type=TEXT,
        messages=ArrayType(struct_of(sender=TEXT, message=TEXT, timestamp=TIMESTAMP)),
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
    ),
    key=("ticket_id", "created_at"),
    time_field="created_at",
    optional={"messages": FieldDefault.EMPTY_LIST},
    derived={
        # Count messages.sender so that Parquet column pruning can skip the message bodies.
        "messages_count": DerivedColumn(list_length, ("messages.sender",)),
        "resolution_hours": DerivedColumn(
            elapsed_hours, ("created_at", "updated_at"), may_overflow=True
        ),
    },
    table=TableSpec(
        name="dds.support_tickets",
        columns=struct_of(
            ticket_id=TEXT,
            user_id=TEXT,
            status=TEXT,
            issue_type=TEXT,
            messages_count=INT,
            created_at=TIMESTAMP,
            updated_at=TIMESTAMP,
            resolution_hours=DecimalType(10, 2),
            source_loaded_at=TIMESTAMP,
        ),
        key=("ticket_id", "created_at"),
        time_column="created_at",
        within_months=True,
        bookkeeping=METADATA_SCHEMA,
    ),
)

COLLECTIONS = (USERS, PRODUCTS, SESSIONS, EVENTS, TICKETS)
