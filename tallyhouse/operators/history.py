"""SCD Type 2 history: validity periods that preserve values an upsert would overwrite."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_scd2_snapshot(
    history: DataFrame,
    snapshot: DataFrame,
    key: Sequence[str],
    tracked: Sequence[str],
    as_of: date,
) -> DataFrame:
    """Apply a snapshot taken on ``as_of`` to the history. The snapshot must be unique by key.

    A history row has the key, a ``version``, the tracked columns, ``valid_from`` and ``valid_to``.
    If the snapshot differs from a key's current version, that version is closed and a new one is
    opened. Keys missing from the snapshot stay open. Closed rows pass through without a shuffle.
    """
    is_open = F.isnull("valid_to")
    current = history.filter(is_open).select(
        *key, "version", "valid_from", F.struct(*tracked).alias("old")
    )
    joined = current.join(
        snapshot.select(*key, F.struct(*tracked).alias("new")), list(key), "full"
    )
    changed = F.isnotnull("new") & ~F.col("new").eqNullSafe(F.col("old"))
    existing_version = F.struct(
        "version",
        F.col("old").alias("values"),
        "valid_from",
        F.when(changed, F.lit(as_of)).alias("valid_to"),
    )
    new_version = F.struct(
        F.coalesce(F.col("version") + 1, F.lit(1)).alias("version"),
        F.col("new").alias("values"),
        F.lit(as_of).alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
    )
    versions = F.array(
        F.when(F.isnotnull("old"), existing_version), F.when(changed, new_version)
    )
    updated = joined.select(*key, F.inline(versions)).filter(F.isnotnull("version"))
    return history.filter(~is_open).unionByName(
        updated.select(*key, "version", "values.*", "valid_from", "valid_to")
    )
