"""Helpers for inspecting the disk usage of a local Spark session."""

from __future__ import annotations

import time
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.storage.parquet import write_parquet
from tallyhouse.storage.scratch import SHARED_FOLDER


def stored_tables(spark: SparkSession) -> set[Path]:
    return set(Path(spark.conf.get(SHARED_FOLDER)).iterdir())


def shuffle_files(spark: SparkSession) -> set[Path]:
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def shuffled_bytes(spark: SparkSession) -> int:
    """Return the session's cumulative shuffle write in bytes."""
    sc = spark._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()


def measure_peak_shuffle_bytes(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> tuple[DataFrame, int]:
    """Run a job and return its result and the peak shuffle bytes per materialized table."""
    shuffle_totals = [shuffled_bytes(spark)]

    def write_and_record(*args, **metrics):
        metric_values = write_parquet(*args, **metrics)
        shuffle_totals.append(shuffled_bytes(spark))
        return metric_values

    with patch("tallyhouse.storage.scratch.write_parquet", write_and_record):
        return job(), max(after - before for before, after in pairwise(shuffle_totals))


def wait_for(condition: Callable[[], bool], timeout_seconds: float = 10) -> bool:
    """Return whether a condition is met in time. Spark removes shuffle files asynchronously."""
    deadline = time.monotonic() + timeout_seconds
    while not condition() and time.monotonic() < deadline:
        time.sleep(0.1)
    return condition()
