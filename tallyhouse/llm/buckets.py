"""Pairwise row comparison within buckets, using tiles of bounded size to handle skew."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.joins import with_join_hint
from tallyhouse.operators.skew import CountedFrame

TILE_ROWS = 2048

# Approximate rows sampled per tile to estimate bucket sizes. The estimates only affect tile layout.
_SAMPLES_PER_TILE = 32


def compare_in_tiles(
    entries_df: DataFrame,
    compare: Callable[[pa.RecordBatch], pa.RecordBatch],
    output_schema: StructType | str,
    tile_rows: int,
) -> DataFrame:
    """Compare each ``resident`` entry with all other entries in its ``bucket``, tile by tile.

    ``compare`` receives batches of complete tiles, sorted by ``tile`` with ``resident`` entries
    first. A normal bucket is a single tile. A skewed bucket is split into a grid of tiles
    distributed across the cluster, each pairing one slice of the ``resident`` entries with one
    slice of all entries.
    """

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(compare, _align_batches_to_tiles(batches))

    return (
        _assign_tiles(entries_df, tile_rows)
        .repartition("tile")
        .sortWithinPartitions("tile", F.desc("resident"))
        .mapInArrow(compare_partition, output_schema)
    )


def _assign_tiles(entries_df: DataFrame, tile_rows: int) -> DataFrame:
    sample_stride = max(1, tile_rows // _SAMPLES_PER_TILE)

    def hash_mod(salt: str, modulus: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(salt), *entries_df.columns), modulus)

    def estimate_slices(sample_count: Column) -> Column:
        return F.greatest(F.ceil(sample_count * sample_stride / tile_rows), F.lit(1))

    skewed_buckets = CountedFrame.of(
        entries_df.filter(hash_mod("count", F.lit(sample_stride)) == 0)
        .groupBy("bucket")
        .agg(
            estimate_slices(F.count_if("resident")).alias("height"),
            estimate_slices(F.count("*")).alias("width"),
        )
        .filter("width > 1"),
        "crowded",
    )
    if not skewed_buckets.count:
        return entries_df.withColumnRenamed("bucket", "tile")

    # Replicate each entry to every tile in one grid column. Resident entries are also replicated to
    # every tile in one grid row, and only those copies keep the resident flag.
    height = F.col("height")
    width = F.col("width")
    copy_index = F.col("copy")
    num_copies = height + F.when(F.col("resident"), width).otherwise(0)
    is_resident_copy = copy_index >= height
    grid_row = F.when(is_resident_copy, hash_mod("row", height)).otherwise(copy_index)
    grid_column = F.when(is_resident_copy, copy_index - height).otherwise(
        hash_mod("column", width)
    )
    return (
        entries_df.join(with_join_hint(skewed_buckets), "bucket", "left")
        .withColumn("copy", F.explode_outer(F.sequence(F.lit(0), num_copies - 1)))
        .select(
            F.nvl2(
                copy_index, F.xxhash64("bucket", grid_row, grid_column), "bucket"
            ).alias("tile"),
            F.coalesce(is_resident_copy, "resident").alias("resident"),
            *(
                name
                for name in entries_df.columns
                if name not in ("bucket", "resident")
            ),
        )
    )


def _align_batches_to_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield batches of complete tiles, buffering the last tile in case the next batch continues it."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*buffer, batch])
        tile_ids = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        buffer = [batch[last_tile_start:]]
        yield batch[:last_tile_start]
    yield from buffer
