"""Size-limited sampling of classifier training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.joins import with_join_hint
from tallyhouse.operators.skew import CountedFrame

_HASH_RANGE = 2**52


def balanced_sample(df: DataFrame, max_rows: int, *extra_cols: Column) -> DataFrame:
    """Return a stratified sample of at most ``max_rows`` rows, with an equal quota per ``label``.

    Rows are sampled by a hash of ``id``, so the result is independent of partitioning. The output
    contains id, label, ``extra_cols`` and ``weight``, the number of input rows that each sampled
    row represents.
    """
    label_counts = CountedFrame.of(
        df.groupBy("label").agg(F.count("*").alias("size")), "labels"
    )
    rows_per_label = max_rows / max(label_counts.count, 1)
    weight = F.greatest(F.col("size") / rows_per_label, F.lit(1.0))
    sample_key = (
        F.pmod(F.xxhash64("id"), F.lit(_HASH_RANGE)) / _HASH_RANGE * F.col("weight")
    )
    sample_df = (
        df.join(with_join_hint(label_counts), "label")
        .withColumn("weight", weight)
        .filter(sample_key < 1)
    )
    sample_df = sample_df.select("id", "label", "weight", *extra_cols)
    return sample_df.orderBy(sample_key, *sample_df.columns).limit(max_rows)
