"""Tests for seeding and scanning a document store."""

from __future__ import annotations

import pytest
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tallyhouse.model import COLLECTIONS, SESSIONS, USERS
from tallyhouse.plans.intake import (
    scan_document_store,
    seed_collections_if_empty,
    seed_if_empty,
)
from tallyhouse.plans.replication import replicate_tickets, replicate_users
from tallyhouse.sources.scans import ScanFolder
from tallyhouse.storage.files import Folder
from tests.results import assert_matches_sql, rows
from tests.shop import APRIL, MARCH, MAY, make_event, session, make_user


def test_seeding_is_skipped_only_once_sessions_exist(spark, shop):
    shop.scan(MARCH, users=[make_user("u1")])
    shop.scan(
        APRIL, users=[make_user("u1"), make_user(None)], user_sessions=[session("s1")]
    )
    shop.scan(MAY, users=[make_user("u2")])
    report = seed_collections_if_empty(spark, shop.path).filter("collection = 'users'")
    assert rows(report.drop("collection")) == [
        (MARCH, 1, 1, 1),
        (APRIL, 2, 2, 3),
        (MAY, 1, 0, 3),
    ]


def test_interrupted_seeding_resumes_without_duplicates(
    spark, shop, tmp_path, monkeypatch
):
    shop.scan(
        MARCH,
        users=[make_user("u1")] * 2,
        user_sessions=[session("s1")],
        event_logs=[make_event("e")],
    )
    source = ScanFolder(spark, shop.path)
    store = ScanFolder(spark, str(tmp_path / "store"))
    original_move = Folder.move

    def fail_on_sessions(folder, *names):
        if SESSIONS.name in folder.path:
            raise ConnectionError("made-up power cut")
        original_move(folder, *names)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "move", fail_on_sessions)
        seed_if_empty(source, store, MARCH)
    assert store.documents(USERS).count() == 2

    assert seed_if_empty(source, store, MARCH)
    assert not seed_if_empty(source, store, MARCH)
    for collection in COLLECTIONS:
        stored_df, source_df = (
            folder.documents(collection, store_id=True) for folder in (store, source)
        )
        assert rows(stored_df, *source_df.columns) == rows(source_df)


def test_store_is_read_in_partitions_through_connector(spark, tmp_path, configure):
    documents = {
        "users": [
            {"_id": "a", **make_user("u1")},
            {"_id": "b", **make_user(None), "extra": 1},
        ]
    }

    class Reader(DataSourceReader):
        def __init__(self, options, names):
            assert options["address"] == "store.test"
            self.documents = documents.get(options["collection"], [])
            self.names = names

        def partitions(self):
            return [InputPartition(0), InputPartition(1)]

        def read(self, partition):
            for document in self.documents[partition.value :: 2]:
                yield tuple(map(document.get, self.names))

    class MadeUpStore(DataSource):
        def reader(self, schema):
            return Reader(self.options, schema.names)

    spark.dataSource.register(MadeUpStore)
    configure({"store.format": "MadeUpStore", "store.option.address": "store.test"})
    configure({"scanDate": MARCH, "scans": tmp_path})

    report = rows(scan_document_store(spark, "unused"))
    assert len(report) == len(COLLECTIONS) and ("users", 2, 1) in report
    landed_df = ScanFolder(spark, str(tmp_path)).documents(USERS, store_id=True)
    assert rows(landed_df, "object_id", "scan_date") == [("a", MARCH), ("b", MARCH)]
    assert rows(replicate_users(spark, str(tmp_path))) == [
        tuple(make_user("u1").values())
    ]


def test_date_is_scanned_once_unless_rescan_is_enabled(
    spark, shop, tmp_path, configure
):
    def run_scan(scan_date) -> list[tuple]:
        scan_document_store(
            spark, shop.scan(scan_date, users=[make_user("u1")]).path, landing_path
        )
        return rows(
            ScanFolder(spark, landing_path)
            .documents(USERS)
            .groupBy("scan_date")
            .count()
        )

    landing_path = str(tmp_path / "landed")
    assert run_scan(MARCH) == run_scan(MARCH) == [(MARCH, 1)]
    configure({"rescan": "true"})
    assert run_scan(APRIL) == [(MARCH, 2), (APRIL, 1)]


def test_replication_from_scanned_dump_matches_original_dump(
    spark, odd_scans, tmp_path
):
    scan_document_store(spark, odd_scans, str(tmp_path))
    assert_matches_sql(
        replicate_tickets(spark, str(tmp_path)), replicate_tickets, odd_scans
    )
