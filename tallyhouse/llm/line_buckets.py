"""Cluster similar lines within each bucket, skipping pairs that are already connected.

Each line is first compared with the leaders of its buckets, which connects a large cluster of
near-duplicates in roughly one comparison per line. All pairs in a bucket that remain unconnected
are then compared. A line is identified by its 64-bit ``tag``. Lines are shuffled to their buckets,
and candidate pairs are generated only within tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.frames import union_all
from tallyhouse.llm.buckets import compare_in_tiles
from tallyhouse.llm.joins import with_join_hint, join_lookup
from tallyhouse.llm.kernels.arrays import UnionFind, lengths_to_offsets, mix64_in_place
from tallyhouse.llm.kernels.edits import max_allowed_edits, are_similar
from tallyhouse.llm.kernels.text import binary_array, to_utf8_buffers
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.skew import CountedFrame
from tallyhouse.storage.scratch import materialize, materialize_with_metrics

PACKED_SCHEMA = "cell int, entries binary"

# Target number of (tag, bucket) entries per cell (shuffle partition).
ENTRIES_PER_CELL = 1_000_000
ENTRY_BYTES = 16

# Edit distance is expensive to compute, so these tiles are smaller than fingerprint tiles.
LINE_TILE_ROWS = 512

# Each pass shuffles an average of two copies per line, or this many rows, whichever is larger.
WAVE_ROWS = 1_000_000

_PAIR_BATCH_SIZE = 8192


def pack_entries(tags: np.ndarray, buckets: np.ndarray, cells: int) -> pa.RecordBatch:
    """Pack entries into one binary row per cell. A bucket always maps to the same cell."""
    cell_ids = ((buckets >> 32).astype(np.uint32) % cells).astype(
        np.min_scalar_type(cells)
    )
    cell_sizes = np.bincount(cell_ids)
    nonempty_cells = np.flatnonzero(cell_sizes)
    entries = np.column_stack((tags, buckets)).take(
        np.argsort(cell_ids, kind="stable"), axis=0
    )
    rows = binary_array(
        entries.view(np.uint8).ravel(),
        lengths_to_offsets(cell_sizes[nonempty_cells]) * ENTRY_BYTES,
    )
    return pa.record_batch({"cell": nonempty_cells.astype(np.int32), "entries": rows})


def map_cells(
    entries: DataFrame,
    cells: int,
    kernel: Callable[[np.ndarray, np.ndarray], pa.RecordBatch],
    output_schema: str,
) -> DataFrame:
    """Partition ``pack_entries`` output and apply ``kernel`` to each cell's tags and buckets."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if buffers := [to_utf8_buffers(batch["entries"])[0] for batch in batches]:
            yield kernel(*np.concatenate(buffers).view(np.int64).reshape(-1, 2).T)

    return entries.repartitionById(cells, "cell").mapInArrow(
        process_partition, output_schema
    )


def find_shared_buckets(entries: DataFrame, cells: int) -> DataFrame:
    """Return the ``tag`` and ``bucket`` of packed entries in buckets with multiple distinct tags.

    Buckets are rekeyed by a hash of their tags, so bands that contain the same near-duplicates
    collapse into one bucket.
    """

    def filter_shared_buckets(tags: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
        indices = _find_candidate_duplicates(buckets)
        indices = indices[np.lexsort((tags[indices], buckets[indices]))]
        tags, buckets = tags[indices], buckets[indices]
        is_first = np.ones(len(indices), bool)
        is_first[1:] = (buckets[1:] != buckets[:-1]) | (tags[1:] != tags[:-1])
        tags = tags[is_first]
        bucket_sizes = np.unique(buckets[is_first], return_counts=True)[1]
        bucket_keys = np.add.reduceat(
            mix64_in_place(tags.astype(np.uint64)),
            lengths_to_offsets(bucket_sizes)[:-1],
        )
        rekeyed = pa.record_batch(
            {"tag": tags, "bucket": np.repeat(bucket_keys.view(np.int64), bucket_sizes)}
        )
        return rekeyed.filter(np.repeat(bucket_sizes > 1, bucket_sizes))

    return map_cells(entries, cells, filter_shared_buckets, "tag long, bucket long")


def _find_candidate_duplicates(hashes: np.ndarray) -> np.ndarray:
    """Return the indices of hashes that share their high bits with another hash.

    Row indices are packed into the low bits because sort is several times faster than argsort.
    """
    index_bits = len(hashes).bit_length()
    indexed_hashes = np.sort(hashes & (-1 << index_bits) | np.arange(len(hashes)))
    high_bits = indexed_hashes >> index_bits
    matches_previous = np.zeros(len(hashes) + 1, bool)
    matches_previous[1:-1] = high_bits[1:] == high_bits[:-1]
    return indexed_hashes[matches_previous[1:] | matches_previous[:-1]] & ~(
        -1 << index_bits
    )


def shared_buckets(entries: DataFrame) -> DataFrame:
    """Pair each ``bucket``'s ``leader`` (its minimum tag) with every other ``tag`` in the bucket."""
    deduplicated = entries.repartition("bucket").distinct()
    with_leader = deduplicated.withColumn(
        "leader", F.min("tag").over(Window.partitionBy("bucket"))
    )
    return materialize(with_leader.filter("tag != leader"), "shared-buckets")


def connect_buckets(
    bucket_members: DataFrame,
    lines: DataFrame,
    edges: DataFrame,
    min_similarity: float,
    tile_rows: int = LINE_TILE_ROWS,
) -> DataFrame:
    """Map each connected node (``place``) to its ``root``, the minimum node in its component.

    ``lines`` holds the ``tag``, ``place`` and normalized ``line`` of every line in a shared bucket.
    ``edges`` holds the known edges between nodes.
    """
    verify = partial(
        _verify_candidates, min_similarity=min_similarity, tile_rows=tile_rows
    )
    edges = edges.union(verify(_build_leader_buckets(bucket_members), lines))
    roots = connected_components(edges).select(F.col("node").alias("place"), "root")
    roots = CountedFrame.of(roots, "first-roots")

    # Replace each line's node with its root, so only whole components remain to be connected.
    tag_roots = lines.join(with_join_hint(roots), "place", "left").select(
        "tag", F.coalesce("root", "place")
    )
    root_lookup = with_join_hint(
        CountedFrame.of(tag_roots.toDF("tag", "place"), "rooted-tags")
    )
    edges = verify(
        _find_unresolved_buckets(bucket_members, root_lookup),
        lines.drop("place").join(root_lookup, "tag"),
    )
    merged_roots = connected_components(edges)
    merged_roots = CountedFrame.of(
        merged_roots.select("node", "root").toDF("root", "merged"), "merged-roots"
    )
    updated_roots = join_lookup(roots, merged_roots, "root", "left").select(
        "place", F.coalesce("merged", "root")
    )
    newly_linked = merged_roots.rows.toDF("place", "root").join(
        roots.rows, "place", "left_anti"
    )
    return newly_linked.union(updated_roots)


def _build_leader_buckets(bucket_members: DataFrame) -> DataFrame:
    """Combine buckets that have the same leader, flagging all non-leader lines as ``guest``."""
    tag = F.explode(F.array("tag", "leader")).alias("tag")
    assignments = bucket_members.select(tag, F.col("leader").alias("bucket"))
    return assignments.withColumn("guest", F.col("tag") != F.col("bucket"))


def _find_unresolved_buckets(
    bucket_members: DataFrame, root_lookup: DataFrame
) -> DataFrame:
    """Find buckets spanning multiple components, flagging lines in the largest one as ``guest``."""
    components = root_lookup.select("tag", F.xxhash64("place").alias("group"))
    members = CountedFrame.of(
        bucket_members.drop("leader").join(components, "tag"), "members"
    )
    bucket_flags = members.rows.groupBy("bucket").agg(
        (F.min("group") < F.max("group")).alias("divided")
    )
    unresolved = CountedFrame.of(
        bucket_flags.filter("divided").select("bucket"), "divided-buckets"
    )
    members = CountedFrame.of(
        join_lookup(members, unresolved, "bucket"), "divided-members"
    )
    component_sizes = members.rows.groupBy("bucket", "group").count()
    largest_components = component_sizes.groupBy("bucket").agg(
        F.max_by("group", "count").alias("largest")
    )
    assignments = join_lookup(
        members, CountedFrame(largest_components, unresolved.count), "bucket"
    )
    return assignments.select(
        "tag", "bucket", (F.col("group") == F.col("largest")).alias("guest")
    )


def _verify_candidates(
    seats: DataFrame, lines: DataFrame, min_similarity: float, tile_rows: int
) -> DataFrame:
    """Return enough edges between nodes to connect the similar lines in each bucket.

    ``seats`` assigns lines to buckets. Pairs in which both lines are flagged ``guest`` are skipped.
    Each line is replicated once per bucket, so large inputs are processed in sequential passes.
    """
    assignments_expr = F.sort_array(F.collect_set(F.struct("guest", "bucket"))).alias(
        "seats"
    )
    assigned_lines, metrics = materialize_with_metrics(
        lines.select("tag", "place", "line").join(
            seats.groupBy("tag").agg(assignments_expr), "tag"
        ),
        "seated-lines",
        lines=F.count("*"),
        seats=F.sum(F.size("seats")),
    )
    # This list only avoids redundant comparisons, so its size is capped at the size of the line.
    earlier_buckets = F.expr(
        "slice(seats.bucket, 1, least(pos, int(length(line) / 8))) AS earlier"
    )
    entries = assigned_lines.select(
        "*", F.posexplode("seats").alias("pos", "seat")
    ).select(
        "tag",
        "place",
        "line",
        "seat.*",
        earlier_buckets,
        F.xxhash64("place").alias("group"),
        F.col("seat.bucket").alias("home"),
        (~F.col("seat.guest")).alias("resident"),
    )
    kernel = partial(_link_tiles, min_similarity=min_similarity)
    output_schema = assigned_lines.select("place", "place").toDF("node", "other").schema
    num_passes = ceil((metrics["seats"] or 1) / max(2 * metrics["lines"], WAVE_ROWS))
    batches = (
        entries.filter(F.pmod(F.xxhash64("bucket"), num_passes) == i)
        for i in range(num_passes)
    )
    return union_all(
        materialize(compare_in_tiles(batch, kernel, output_schema, tile_rows), "links")
        for batch in batches
    )


def _link_tiles(tiles: pa.RecordBatch, min_similarity: float) -> pa.RecordBatch:
    """Return edges connecting the similar lines in each tile.

    Pairs that share an ``earlier`` bucket are skipped here and left to that bucket. A leader's own
    bucket is always first in its list.
    """
    lines, earlier_buckets = tiles["line"].to_pylist(), tiles["earlier"].to_numpy(
        zero_copy_only=False
    )
    earlier_buckets = [set(buckets.tolist()) for buckets in earlier_buckets]
    lengths = np.array([len(line) for line in lines])
    max_edits = np.array(
        [max_allowed_edits(len(line), min_similarity) for line in lines]
    )
    _, first_indices, component_ids = np.unique(
        tiles["group"], return_index=True, return_inverse=True
    )
    union_find = UnionFind(len(first_indices))

    def iter_unresolved_pairs() -> Iterator[tuple[int, int]]:
        for left, right in _iter_candidate_pairs(tiles):
            should_compare = abs(lengths[left] - lengths[right]) <= np.maximum(
                max_edits[left], max_edits[right]
            )
            should_compare &= (
                union_find.roots[component_ids[left]]
                != union_find.roots[component_ids[right]]
            )
            pairs = zip(left[should_compare].tolist(), right[should_compare].tolist())
            yield from (
                (a, b)
                for a, b in pairs
                if earlier_buckets[a].isdisjoint(earlier_buckets[b])
            )

    pending_pairs = iter_unresolved_pairs()
    while batch := list(islice(pending_pairs, _PAIR_BATCH_SIZE)):
        is_similar = are_similar(
            [(lines[a], lines[b]) for a, b in batch], min_similarity
        )
        union_find.unite(*component_ids[np.array(batch)[is_similar]].T)
    return union_find.links(tiles["place"].take(first_indices))


def _iter_candidate_pairs(
    tiles: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index pairs assigned to these tiles, in batches no larger than the row count.

    When a bucket is split into a grid, two ``resident`` rows are replicated to each other's tiles.
    The pair is compared only in the tile of the row with the smaller tag.
    """
    columns = "tile", "home", "tag", "resident", "guest"
    tile_ids, home_ids, tags, is_resident, is_guest = (
        tiles[column].to_numpy(zero_copy_only=False) for column in columns
    )
    tile_ends = np.searchsorted(tile_ids, tile_ids, "right")
    is_single_tile = tile_ids == home_ids
    left, step = np.flatnonzero(is_resident), 1
    while len(left := left[left + step < tile_ends[left]]):
        right, step = left + step, step + 1
        owns_pair = (
            is_single_tile[left]
            | is_guest[right]
            | (~is_resident[right] & (tags[left] < tags[right]))
        )
        yield left[owns_pair], right[owns_pair]
