"""Builders for small test scan datasets. All names, emails and messages are synthetic."""

from __future__ import annotations

import itertools
import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.model import COLLECTIONS
from tallyhouse.sources.scans import EXPORT_LINES, LINE_COLUMNS, scan_schema

MARCH = date(2024, 3, 1)
APRIL = date(2024, 4, 1)
MAY = date(2024, 5, 1)

SCHEMAS = {
    EXPORT_LINES: to_arrow_schema(LINE_COLUMNS),
    **{
        collection.name: to_arrow_schema(scan_schema(collection, store_id=True))
        for collection in COLLECTIONS
    },
}


class Shop:
    """A source folder with an initially empty Parquet dataset for each collection."""

    def __init__(self, folder: Path):
        self.path = str(folder)
        self.folder = folder
        self._numbers = itertools.count(1)
        for name in SCHEMAS:
            (folder / f"{name}.parquet").mkdir(parents=True)

    def scan(self, day: date, **collections: list[dict]) -> Shop:
        """Append a file to each given collection, assigning ``ingest_seq`` in document order.

        A document may override the ingestion metadata columns.
        """
        for name, documents in collections.items():
            rows = [
                {"ingest_seq": n, "scan_date": day, "object_id": f"o{n}", **document}
                for document, n in zip(documents, self._numbers)
            ]
            file_path = (
                self.folder / f"{name}.parquet" / f"{next(self._numbers)}.parquet"
            )
            pq.write_table(pa.Table.from_pylist(rows[::-1], SCHEMAS[name]), file_path)
        return self


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_user(user_id, **fields) -> dict:
    defaults = {
        "name": "Анна",
        "email": f"{user_id}@shop.test",
        "created_at": at("2023-01-01"),
    }
    return {"user_id": user_id, **defaults, **fields}


def make_product(product_id, **fields) -> dict:
    defaults = {
        "name": "Lamp",
        "category": "home",
        "price": 10.0,
        "created_at": at("2023-01-01"),
    }
    return {"product_id": product_id, **defaults, **fields}


def session(session_id, start="2024-01-10 10:00", seconds=60, **fields) -> dict:
    return {
        "session_id": session_id,
        "user_id": "u1",
        "start_time": at(start),
        "end_time": at(start) + timedelta(seconds=seconds),
        "pages_visited": ["/home"],
        "device": {"type": "mobile"},
        "actions": ["login"],
        **fields,
    }


def make_event(event_id, event_time="2024-01-10 10:00", **fields) -> dict:
    defaults = {"event_type": "view", "details": {"page": "/home", "user_id": "u1"}}
    return {"event_id": event_id, "timestamp": at(event_time), **defaults, **fields}


def make_ticket(ticket_id, created="2024-01-10 10:00", seconds=3600, **fields) -> dict:
    return {
        "ticket_id": ticket_id,
        "user_id": "u1",
        "status": "open",
        "issue_type": "payment",
        "messages": [],
        "created_at": at(created),
        "updated_at": at(created) + timedelta(seconds=seconds),
        **fields,
    }


def make_line(collection: str | None, body: dict | str | None, **metadata) -> dict:
    text = (
        json.dumps(body, default=datetime.isoformat) if isinstance(body, dict) else body
    )
    return {"collection": collection, "body": text, **metadata}
