"""As-of join: match each row to the latest record for its key at or before its timestamp."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.skew import MAX_HOT_KEYS, CountedFrame
from tallyhouse.settings import Settings


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    at: str,
    name: str,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join each left row to the latest right record with the same key at or before its ``at``.

    The match is added as the struct column ``name``. The first non-key column of ``right`` is its
    timestamp; the remaining columns break ties in order, and the greatest record wins. A null key
    or timestamp never matches.

    Each row matches at most one record. Both sides are unioned and a running maximum forward-fills
    the records. This takes one shuffle, which rows with a null key bypass. Only hot keys are split
    across window partitions. ``profile``, a key and timestamp for roughly every row of both sides,
    is a cheaper input for hot key detection than the sides themselves; it never affects the result.
    """
    time_col, *value_cols = (column for column in right.columns if column != key)
    records = right.dropna(subset=[key, time_col]).select(
        key, F.col(time_col).alias(at), F.struct(time_col, *value_cols).alias(name)
    )
    keyed = left.filter(F.isnotnull(key))
    split_cols = []
    if profile is None:
        profile = keyed.select(key, at).union(records.select(key, at))
    splitter = _HotKeySplitter(profile.toDF(key, at), key, at)
    if splitter.hot_keys.count:
        keyed = splitter.place_rows(keyed)
        records = splitter.place_marks(records, name)
        split_cols = ["_span", "_salt"]

    # Sorting by the key's hash first reduces most comparisons to a single numeric comparison.
    running_window = (
        Window.partitionBy(F.xxhash64(key, *split_cols), key, *split_cols)
        .orderBy(at, F.isnull(name))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        keyed.unionByName(records, allowMissingColumns=True)
        .withColumn("_latest", F.max(name).over(running_window))
        .filter(F.isnull(name))
        .select(*left.columns, F.col("_latest").alias(name))
        .unionByName(left.filter(F.isnull(key)), allowMissingColumns=True)
    )


class _HotKeySplitter:
    """Splits each hot key's time range into equal spans and salts spans that are still skewed.

    Each hot key or skewed span holds more than ``1 / MAX_HOT_KEYS`` of the rows, which bounds the
    size of the two numeric lookup tables that are broadcast.
    """

    def __init__(self, profile: DataFrame, key: str, at: str):
        self.key, self.at = key, at
        min_rows = Settings(profile.sparkSession).hot_key_rows
        num_splits = F.ceil(
            F.count("*") / max(min_rows, math.ceil(profile.count() / MAX_HOT_KEYS))
        )
        non_null = profile.dropna()
        epoch_seconds = F.col(at).cast("long")
        spans = non_null.groupBy(F.xxhash64(key).alias("_hash")).agg(
            num_splits.alias("_spans"),
            F.min(epoch_seconds).alias("_from"),
            ((F.max(epoch_seconds) - F.min(epoch_seconds) + 1) / num_splits).alias(
                "_length"
            ),
        )
        self.hot_keys = CountedFrame.of(spans.filter("_spans > 1"), "hot-keys")
        if self.hot_keys.count:
            hot_rows = self._in_spans(non_null).filter(F.isnotnull("_spans"))
            salt_counts = hot_rows.groupBy("_hash", "_span").agg(
                num_splits.alias("_salts")
            )
            self._crowded = CountedFrame.of(
                salt_counts.filter("_salts > 1"), "crowded-spans"
            )

    def place_rows(self, df: DataFrame) -> DataFrame:
        """Assign a span and a salt to each left row."""
        salt = F.pmod(F.xxhash64(*df.columns), _salt_count()).alias("_salt")
        return self._with_salts(self._in_spans(df)).select(*df.columns, "_span", salt)

    def place_marks(self, records: DataFrame, name: str) -> DataFrame:
        """Replicate records across their span's salts and carry each span's latest one forward."""
        with_spans = self._in_spans(records)
        group_cols = ["_hash", self.key, "_spans", "_span"]
        non_hot = with_spans.filter(F.isnull("_spans")).select(
            *group_cols, self.at, name
        )
        # Only the greatest record per hot key and timestamp can match, so replicate only that one.
        hot = with_spans.filter(F.isnotnull("_spans")).groupBy(*group_cols, self.at)
        hot = hot.agg(F.max(name).alias(name))
        next_nonempty_span = F.lead("_span").over(
            Window.partitionBy(self.key).orderBy("_span")
        )
        carried_forward = (
            hot.groupBy(*group_cols)
            .agg(F.max(self.at).alias(self.at), F.max(name).alias(name))
            .withColumn("_until", F.coalesce(next_nonempty_span, F.col("_spans") - 1))
            .filter("_until > _span")
            .withColumn("_span", F.explode(F.sequence(F.col("_span") + 1, "_until")))
            .drop("_until")
        )
        salt = F.explode(F.sequence(F.lit(0), _salt_count() - 1)).alias("_salt")
        combined = self._with_salts(
            non_hot.unionByName(hot).unionByName(carried_forward)
        )
        return combined.select(*records.columns, "_span", salt)

    def _in_spans(self, df: DataFrame) -> DataFrame:
        span = F.floor(
            (F.col(self.at).cast("long") - F.col("_from")) / F.col("_length")
        )
        return (
            df.withColumn("_hash", F.xxhash64(self.key))
            .join(F.broadcast(self.hot_keys.rows), "_hash", "left")
            .withColumn(
                "_span", F.least(F.greatest(span, F.lit(0)), F.col("_spans") - 1)
            )
        )

    def _with_salts(self, df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(self._crowded.rows), ["_hash", "_span"], "left")


def _salt_count() -> Column:
    return F.coalesce("_salts", F.lit(1))
