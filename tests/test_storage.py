"""Tests for the storage layer's guarantees to readers and concurrent writers."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.model import Grain, MonthRange, TableSpec
from tallyhouse.model.tables import DATE, INT, TEXT, struct_of
from tallyhouse.quality.integrity import find_integrity_errors
from tallyhouse.session import map_concurrently
from tallyhouse.storage.files import Folder
from tallyhouse.storage.scratch import SHARED_FOLDER, materialize
from tallyhouse.storage.table import WriteConflict
from tallyhouse.storage.warehouse import Warehouse
from tests.results import rows

VISITS = TableSpec(
    name="test.visits",
    columns=struct_of(visit_date=DATE, page=TEXT, visits=INT),
    key=("visit_date", "page"),
    time_column="visit_date",
    within_months=True,
)
JANUARY = (date(2024, 1, 31), "/", 1)
FEBRUARY = (date(2024, 2, 1), "/", 2)


@pytest.fixture
def visits(frame):
    return lambda *records: frame(VISITS.columns.toDDL(), list(records))


@pytest.fixture
def table(warehouse, visits):
    visits_table = warehouse.table(VISITS)
    visits_table.replace_all(visits(JANUARY, FEBRUARY))
    return visits_table


def test_missing_table_raises_and_new_table_is_empty(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.read(VISITS)
    df = warehouse.table(VISITS).read()
    assert df.schema == VISITS.columns and df.isEmpty()


def test_table_creation_preserves_existing_rows_and_partitioning(
    spark, warehouse, table
):
    reopened = Warehouse(
        spark, warehouse.path, MonthRange.parse("2030-01"), Grain.DAY
    ).table(VISITS)
    assert reopened.version() == table.version()
    assert rows(reopened.read()) == [JANUARY, FEBRUARY]


def test_read_months_prunes_partitions(table):
    february_df = table.read_months(MonthRange.parse("2024-02"))
    assert rows(february_df) == [FEBRUARY]
    assert all("/month=2024-02-01/" in file for file in february_df.inputFiles())


def test_readers_have_snapshot_isolation(table, visits):
    snapshot_df = table.read()
    table.replace_all(visits(FEBRUARY))
    assert rows(snapshot_df) == [JANUARY, FEBRUARY]
    assert rows(table.read()) == [FEBRUARY]


def test_failed_write_is_not_committed(table, visits):
    version_before = table.version()
    with pytest.raises(PySparkException, match="out of order"):
        table.replace_all(
            visits(JANUARY).repartition(2).filter(F.raise_error("out of order") == 1)
        )
    assert table.version() == version_before


def test_pre_commit_validator_can_read_and_reject_staged_version(
    spark, warehouse, table, visits
):
    def reject_row_count_decrease(target_table, staged_version):
        if target_table.read(staged_version).count() < target_table.read().count():
            raise ValueError("shrunk")

    validated_table = Warehouse(
        spark, warehouse.path, gate=reject_row_count_decrease
    ).table(VISITS)
    with pytest.raises(ValueError, match="shrunk"):
        validated_table.replace_all(visits(JANUARY))
    assert rows(table.read()) == [JANUARY, FEBRUARY]


def test_concurrent_writers_do_not_lose_updates(spark, warehouse):
    def increment_counter(_):
        writer_table = warehouse.table(VISITS)
        for _ in range(3):
            writer_table.update(
                lambda base: base.noting(count=base.notes.get("count", 0) + 1)
            )

    map_concurrently(spark, increment_counter, range(6))
    final_version = warehouse.table(VISITS).version()
    assert final_version.number == final_version.notes["count"] == 18


def test_update_raises_write_conflict_when_retries_are_exhausted(warehouse):
    def update_with_conflict(base):
        warehouse.table(VISITS).update(
            lambda version: version.noting(rival=version.number)
        )
        return base.noting(mine=True)

    with pytest.raises(WriteConflict):
        warehouse.table(VISITS).update(update_with_conflict)
    assert "mine" not in warehouse.table(VISITS).version().notes


def test_unreferenced_excludes_folders_used_by_retained_versions(table, visits):
    replaced_paths = [
        table.folder / path for path in table.version().partitions.values()
    ]
    table.replace_all(visits(FEBRUARY))
    assert table.unreferenced(versions_kept=2) == []
    assert table.unreferenced(versions_kept=1) == replaced_paths
    with pytest.raises(ValueError):
        table.unreferenced(versions_kept=0)


def test_detects_integrity_errors_in_stored_rows(table, visits):
    assert find_integrity_errors(table) == []
    table.replace_all(visits(JANUARY, JANUARY, (date(2024, 5, 1), "/", None)))
    table.update(lambda base: base.rewritten([], {}, rows=5))
    assert find_integrity_errors(table) == [
        "3 rows are stored, but 5 were published",
        "1 rows repeat a key",
        "1 rows lack a required value",
        "1 rows lie outside 2024-01..2024-04",
    ]


def test_landing_zone_writes_are_idempotent_per_partition(warehouse, visits):
    landing = warehouse.landing("visits", VISITS.columns, ["visit_date"])
    landing.add(visits(JANUARY))
    landing.add(visits(JANUARY, FEBRUARY))
    assert rows(landing.read()) == [JANUARY, FEBRUARY]
    assert rows(landing.read(visit_date=[FEBRUARY[0]])) == [FEBRUARY]
    assert landing.folder.list("_staging") == []


def test_folder_deletes_only_paths_it_generated(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    generated_name = folder.new_name("draft-")
    folder.make(generated_name)
    folder.make("foreign")
    with pytest.raises(PermissionError):
        folder.discard("foreign")
    folder.discard(generated_name)
    assert folder.list() == ["foreign"]


def test_materialize_writes_to_shared_folder(spark, visits):
    (file,) = materialize(visits(JANUARY), "visits").inputFiles()
    assert file.startswith(Path(spark.conf.get(SHARED_FOLDER)).as_uri())


def test_cluster_does_not_fall_back_to_local_storage(spark, monkeypatch):
    monkeypatch.setattr("tallyhouse.storage.scratch.SHARED_FOLDER", "spark.unset.dir")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="a folder that all executors can reach"):
        Warehouse(spark)


def test_commit_fails_on_filesystem_without_atomic_rename(warehouse, monkeypatch):
    monkeypatch.setattr("tallyhouse.storage.files.NO_ATOMIC_RENAME", ["file"])
    with pytest.raises(OSError, match="renames there aren't atomic"):
        warehouse.table(VISITS)


def test_concurrent_writes_preserve_spark_session_config(spark, visits):
    conf_before = spark.conf.getAll
    map_concurrently(spark, lambda _: materialize(visits(JANUARY), "visits"), range(3))
    assert spark.conf.getAll == conf_before
