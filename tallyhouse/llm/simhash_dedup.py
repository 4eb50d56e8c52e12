"""Near-duplicate detection using SimHash and an anchor-points similarity join.

The join follows Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using
MapReduce" (2014). Anchors are the codewords of a covering code. Each fingerprint is a resident of
its nearest (home) anchor. It is replicated to every anchor within the covering radius plus the
distance threshold and compared with that anchor's residents.

A code over all 64 bits would need either a huge replication factor or a few huge buckets. Instead,
the threshold is split across the two halves: fingerprints within Hamming distance 4 are within 2
on the first half or within 1 on the second. Each half uses the perfect Hamming code of length 31,
which has 2**26 anchors and covering radius 1.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import combinations
from operator import xor

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.buckets import TILE_ROWS, compare_in_tiles
from tallyhouse.llm.columns import map_texts
from tallyhouse.llm.groups import keep_one_per_group, with_components
from tallyhouse.llm.kernels.arrays import UnionFind
from tallyhouse.llm.kernels.simhash import find_near_pairs, compute_shingle_fingerprints
from tallyhouse.operators.skew import CountedFrame
from tallyhouse.storage.scratch import materialize

CODE_BITS = 31
COVERING_RADIUS = 1

# Larger distances would replicate each fingerprint to thousands of anchors. This limit also bounds
# the size of the broadcast bit-flip table.
MAX_DISTANCE = 7


def simhash_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each row's id, 64-bit ``fingerprint``, ``component_id`` and ``kept`` flag.

    Every pair of fingerprints within Hamming distance ``max_distance`` is linked, with no false
    negatives. The component id is the smallest id in the connected component, and that row is kept.

    Texts are hashed without truncation. Null, empty and blank texts get fingerprint zero and are
    linked like any other. The component id is null only if all ids in the component are null.
    Duplicate rows get the same result, and other columns are ignored. Empty input returns an empty
    result.
    """
    if not 0 <= max_distance <= MAX_DISTANCE or shingle_words < 1:
        raise ValueError(
            f"need shingle_words >= 1 and 0 <= max_distance <= {MAX_DISTANCE}"
        )

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(compute_shingle_fingerprints(texts, shingle_words))

    def find_spanning_edges(tiles: pa.RecordBatch) -> pa.RecordBatch:
        union_find = UnionFind(len(tiles))
        for left, right in find_near_pairs(tiles, max_distance):
            union_find.unite(left, right)
        return union_find.links(tiles["fingerprint"])

    fingerprint = map_texts(
        compute_fingerprints, F.col(text_col).cast("binary"), "long", 1 << 18
    )
    hashed_df = docs.select(F.col(id_col).alias("id"), fingerprint.alias("fingerprint"))
    doc_fingerprints = CountedFrame.of(hashed_df, "fingerprints")
    replicated_df = replicate_to_anchors(
        _distinct_fingerprints(doc_fingerprints.rows), max_distance
    )
    edges_df = compare_in_tiles(
        replicated_df, find_spanning_edges, "node long, other long", tile_rows
    )
    return with_components(doc_fingerprints, "fingerprint", edges_df).select(
        F.col("id").alias(id_col), "fingerprint", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one full row per near-duplicate group, by smallest id (nulls first)."""
    group_fn = partial(
        simhash_groups, shingle_words=shingle_words, max_distance=max_distance
    )
    return keep_one_per_group(docs, group_fn, id_col, text_col)


def replicate_to_anchors(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Replicate each ``fingerprint`` to the nearby anchors of each of its halves.

    ``bucket`` identifies the anchor and half, and ``resident`` marks the copy at the home anchor.
    A pair is compared at the larger of its two home anchors, so anchors below home are skipped.
    """
    half = F.col("half")
    word = F.col("word")
    syndrome = F.col("syndrome")
    halves = F.array(
        *(
            F.shiftright("fingerprint", shift).bitwiseAND(2**CODE_BITS - 1)
            for shift in (0, 32)
        )
    )
    # The syndrome is the 1-based position of the bit where a word differs from its home anchor.
    home_anchor = word.bitwiseXOR(
        F.shiftright(F.call_function("shiftleft", F.expr("1L"), syndrome), 1)
    )
    anchor = word.bitwiseXOR(F.col("flips"))
    return (
        fingerprints_df.select(
            "fingerprint", F.posexplode(halves).alias("half", "word")
        )
        .withColumn("syndrome", _syndrome(word))
        .join(
            F.broadcast(
                _build_bit_flip_table(fingerprints_df.sparkSession, max_distance)
            ),
            ["half", "syndrome"],
        )
        .filter(anchor >= home_anchor)
        .select(
            (anchor * 2 + half).alias("bucket"),
            (anchor == home_anchor).alias("resident"),
            "fingerprint",
        )
    )


def _distinct_fingerprints(df: DataFrame) -> DataFrame:
    # Each row is about to be replicated many times, so Spark must not coalesce the small partitions.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct_df = df.select("fingerprint").distinct()
    return materialize(
        distinct_df.repartition(num_partitions, F.xxhash64("fingerprint")), "distinct"
    )


def _syndrome(word: Column) -> Column:
    """Compute the Hamming syndrome (XOR of set-bit positions), zero iff ``word`` is an anchor."""
    syndrome = F.lit(0)
    for bit in range(CODE_BITS.bit_length()):
        parity_mask = sum(
            1 << (pos - 1) for pos in range(1, CODE_BITS + 1) if pos >> bit & 1
        )
        syndrome += F.bit_count(word.bitwiseAND(parity_mask)) % 2 * 2**bit
    return syndrome


def _build_bit_flip_table(spark: SparkSession, max_distance: int) -> DataFrame:
    """Build a lookup from half and syndrome to XOR masks (``flips``) for the anchors in range."""
    thresholds = max_distance // 2, (max_distance - 1) // 2
    flip_rows = [
        {
            "half": half,
            "syndrome": reduce(xor, positions, 0),
            "flips": sum(1 << (pos - 1) for pos in positions),
        }
        for half, threshold in enumerate(thresholds)
        if threshold >= 0
        for num_flips in range(COVERING_RADIUS + threshold + 1)
        for positions in combinations(range(1, CODE_BITS + 1), num_flips)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(flip_rows), "half int, syndrome int, flips long"
    )
