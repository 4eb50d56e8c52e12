"""A salted lookup join that spreads hot keys across many tasks.

Spark only splits skewed join partitions automatically if both sides come directly from a shuffle.
It can't when the lookup side has just been grouped or deduplicated by the join key, which is the
usual case here.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.settings import Settings
from tallyhouse.storage.scratch import materialize_with_metrics

# A hot key holds more than 1 / MAX_HOT_KEYS of the rows, so there are fewer hot keys than this.
MAX_HOT_KEYS = 50_000


@dataclass(frozen=True)
class CountedFrame:
    """A materialized DataFrame, which is cheap to re-read, and its row count."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, df: DataFrame, label: str) -> CountedFrame:
        materialized, metrics = materialize_with_metrics(df, label, count=F.count("*"))
        return cls(materialized, metrics["count"])


def salted_join(
    left: CountedFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``left`` to ``lookup``, which must have no hot keys. ``how`` is inner or left.

    Hot keys are salted with a hash of the whole row, and their lookup rows are replicated for each
    salt; other keys add no overhead. Hashing keeps task retries deterministic but can't separate
    identical rows, so aggregate those first.
    """
    df = left.rows
    rows_per_salt = max(
        Settings(df.sparkSession).hot_key_rows, math.ceil(left.count / MAX_HOT_KEYS)
    )
    if left.count <= rows_per_salt:
        return df.join(lookup, key, how)

    # Safe to broadcast: two numbers for fewer than MAX_HOT_KEYS keys is about 1 MB at any scale.
    hot_keys = F.broadcast(
        df.groupBy(F.xxhash64(key).alias("_hot"))
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("_slices"))
        .filter(F.col("_slices") > 1)
    )

    def with_salt_count(side: DataFrame) -> DataFrame:
        return side.join(hot_keys, F.xxhash64(key) == F.col("_hot"), "left")

    salt_count = F.coalesce("_slices", F.lit(1))
    row_salt = F.pmod(F.xxhash64(*df.columns), salt_count)
    all_salts = F.explode(F.sequence(F.lit(0), salt_count - 1))
    salted = with_salt_count(df).select(*df.columns, row_salt.alias("_salt"))
    replicated = with_salt_count(lookup).select(
        *lookup.columns, all_salts.alias("_salt")
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")
