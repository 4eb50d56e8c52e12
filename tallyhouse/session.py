"""SparkSession setup and helpers for running jobs concurrently."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Each task writes to only a few monthly partitions. One open writer per month avoids a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "6",
    # A daily run generates and reuses more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    # Recording the Python call site costs several JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps (session, config key) to the override's reference count and the original value.
_overrides: dict[tuple[int, str], tuple[int, str | None]] = {}
_overrides_lock = threading.Lock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Job results do not depend on them."""
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def overriding(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark config value and restore it when the last concurrent caller exits."""
    key = spark._jsparkSession.hashCode(), name
    with _overrides_lock:
        ref_count, original_value = _overrides.get(key) or (
            0,
            spark.conf.get(name, None),
        )
        _overrides[key] = ref_count + 1, original_value
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _overrides_lock:
            ref_count, original_value = _overrides.pop(key)
            if ref_count > 1:
                _overrides[key] = ref_count - 1, original_value
            elif original_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run a few independent steps concurrently so that their Spark jobs share the cluster.

    A failing step does not cancel the others; its exception is raised after all have finished.
    """
    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    errors = [future.exception() for future in futures if future.exception()]
    for error in errors[1:]:
        errors[0].add_note(f"Also failed: {error!r}")
    if errors:
        raise errors[0]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to a small number of items using ``run_concurrently``."""
    return run_concurrently(spark, *(partial(func, item) for item in items))
