"""Write Parquet and collect metrics in the same pass."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation

from tallyhouse.session import overriding


def write_parquet(
    rows: DataFrame,
    path: str,
    columns: Sequence[str] = ("*",),
    partition_by: Sequence[str] = (),
    /,
    **metrics: Column,
) -> dict[str, Any]:
    """Write ``columns`` to a new directory and return ``metrics`` aggregated over the rows.

    The metrics are observed in the job's final stage, where Spark counts each task once regardless
    of retries, so they stay exact when executors are lost.
    """
    observation = Observation()
    if metrics:
        rows = rows.observe(
            observation, *(value.alias(name) for name, value in metrics.items())
        )
    # The default, INT96, has no min/max statistics, which prevents data skipping on time filters.
    with overriding(
        rows.sparkSession, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    ):
        rows.select(*columns).write.partitionBy(*partition_by).parquet(path)
    return observation.get if metrics else {}
