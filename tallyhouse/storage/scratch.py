"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.session import overriding, is_local_mode
from tallyhouse.storage.files import Folder
from tallyhouse.storage.parquet import write_parquet

log = logging.getLogger(__name__)

SHARED_FOLDER = "spark.checkpoint.dir"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_intermediate_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "passing_results", default=None
)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory. It is not cleaned up automatically."""
    shared_dir = _shared_folder(spark)
    path = shared_dir / shared_dir.new_name(f"{label}-")
    log.info("using the scratch folder %s", path)
    return path


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``rows`` once and store them in the shared directory until the application exits."""
    return materialize_with_metrics(rows, label, partition_by)[0]


def materialize_with_metrics(
    rows: DataFrame, label: str, partition_by: Sequence[str] = (), /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return aggregate metrics collected in the same pass."""
    spark = rows.sparkSession
    shared_dir = _shared_folder(spark)
    name = shared_dir.new_name(f"{label}-")
    metric_values = write_parquet(
        rows, shared_dir / name, ["*"], partition_by, **metrics
    )
    if stack := _intermediate_cleanup_stack.get():
        stack.callback(shared_dir.discard, name)
    else:
        shared_dir.discard_on_exit(name)
    return spark.read.schema(rows.schema).parquet(shared_dir / name), metric_values


@contextmanager
def passing_results() -> Iterator[None]:
    """On exit, delete data this thread materialized in the block. Needed by long-running jobs."""
    with ExitStack() as stack:
        stack.callback(
            _intermediate_cleanup_stack.reset, _intermediate_cleanup_stack.set(stack)
        )
        yield


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build_df`` and free the disk space used by intermediate data.

    Shuffle files are deleted as soon as each step finishes, rather than at garbage collection.
    Intermediate tables materialized by ``build_df`` are deleted once the result is written.
    """
    with overriding(spark, SHUFFLE_CLEANUP, "true"), ExitStack() as stack:
        context = copy_context()
        context.run(_intermediate_cleanup_stack.set, stack)
        return materialize(context.run(build_df), label)


def _shared_folder(spark: SparkSession) -> Folder:
    path = spark.conf.get(SHARED_FOLDER, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not is_local_mode(spark):
            raise ValueError(
                f"set {SHARED_FOLDER} to a folder that all executors can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
        path = spark.sparkContext.getCheckpointDir()
    return Folder(spark, path)
