"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import any_of


def exact_quantiles(
    df: DataFrame,
    key: Sequence[str],
    value: str,
    percents: Mapping[str, int],
    bucket_width: int,
) -> DataFrame:
    """Compute ``rows_cnt``, the values' ``total`` and each quantile in ``percents`` per key.

    A quantile is the smallest value with at least that percentage of the group at or below it.
    Spark's built-in exact percentile collects each group in one task. This function counts values
    by bucket first, then sorts only the buckets that contain a quantile, each independently.
    ``bucket_width`` bounds the number of distinct values in a bucket.
    """
    bucket = F.floor(F.col(value) / bucket_width).alias("_bucket")
    count = F.col("count")
    histogram = df.groupBy(*key, value).count().select("*", bucket)
    buckets = histogram.groupBy(*key, "_bucket").agg(
        F.sum(count).alias("_size"), F.sum(F.col(value) * count).alias("total")
    )
    key_window = Window.partitionBy(*key)
    bucket_offsets = buckets.withColumns(
        {
            "_before": F.sum("_size").over(key_window.orderBy("_bucket"))
            - F.col("_size"),
            "rows_cnt": F.sum("_size").over(key_window),
            "total": F.sum("total").over(key_window),
        }
    )

    def reaches_percentile(rank: Column, percent: int) -> Column:
        return rank * 100 >= F.col("rows_cnt") * percent

    offset = F.col("_before")
    has_quantile = (
        ~reaches_percentile(offset, p) & reaches_percentile(offset + F.col("_size"), p)
        for p in percents.values()
    )
    candidates = histogram.join(
        bucket_offsets.filter(any_of(has_quantile)), [*key, "_bucket"]
    )
    rank = offset + F.sum(count).over(
        Window.partitionBy(*key, "_bucket").orderBy(value)
    )
    quantiles = (
        F.min(
            F.when(reaches_percentile(F.col("_position"), percent), F.col(value))
        ).alias(name)
        for name, percent in percents.items()
    )
    ranked = candidates.withColumn("_position", rank)
    return ranked.groupBy(*key, "rows_cnt", "total").agg(*quantiles)
