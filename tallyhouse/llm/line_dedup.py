"""Fuzzy deduplication of lines across a corpus.

Lines are normalised and fingerprinted with SimHash. When split into max_distance + k blocks, two
fingerprints within max_distance match on at least k blocks, so there is one join table for each
combination of k blocks (Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007). That
join shuffles only fingerprints.

Most similar lines exceed the Hamming distance that such a join can cover, so lines are also
bucketed independently of their fingerprints: by MinHash bands (Broder, 1997) and, for short lines,
by subsequences. Only lines in a candidate pair are read again to verify their edit similarity.

A line's position (``place``) is its document and line number. Each distinct line is identified by
the position of its first occurrence.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.frames import union_all
from tallyhouse.llm.buckets import TILE_ROWS, compare_in_tiles
from tallyhouse.llm.columns import document_key, sanitize_text
from tallyhouse.llm.joins import with_join_hint, join_lookup
from tallyhouse.llm.kernels.arrays import (
    UnionFind,
    positions_within_rows,
    mix64_in_place,
)
from tallyhouse.llm.kernels.edits import is_similar
from tallyhouse.llm.kernels.line_keys import compute_band_keys, compute_subsequence_keys
from tallyhouse.llm.kernels.simhash import compute_gram_fingerprints, find_near_pairs
from tallyhouse.llm.kernels.text import (
    byte_lengths,
    chunk_by_size,
    normalize_words,
    split_lines,
)
from tallyhouse.llm.line_buckets import (
    ENTRIES_PER_CELL,
    ENTRY_BYTES,
    LINE_TILE_ROWS,
    PACKED_SCHEMA,
    find_shared_buckets,
    connect_buckets,
    map_cells,
    pack_entries,
    shared_buckets,
)
from tallyhouse.operators.skew import MAX_HOT_KEYS, CountedFrame
from tallyhouse.session import overriding
from tallyhouse.storage.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
)

GRAM_BYTES = 5

# Tables covering all lines store the position and the 128-bit line hash as flat columns, which are
# cheaper to store, shuffle and sort than struct and binary columns.
_PLACE = ["id", "version", "number"]
_KEY = ["tag", "check"]

# Hashes rarely repeat, so Parquet would build a dictionary for each column only to discard it.
_PARQUET_DICTIONARY_KEY = "parquet.enable.dictionary"

# Approximate cost of shuffling and sorting one row, measured in fingerprint comparisons.
_COMPARISONS_PER_ROW = 400

# Each band pass shuffles roughly the total size of the lines or this many bytes, whichever is more.
WAVE_BYTES = 1 << 26

# Chunk sizes in bytes for normalising text and for fingerprinting lines.
_TEXT_BYTES, _LINE_BYTES = 1 << 21, 1 << 17

# Approximate number of copies that makes a line a hot key, and the matching threshold in a sample.
# These only affect how the copies are partitioned across tasks.
_FREQUENT_COPIES, _SAMPLED_COPIES = 1000, 16


def dedup_lines(
    docs: DataFrame,
    *,
    max_distance: int = 3,
    min_similarity: float = 0.8,
    bands: int = 32,
    band_grams: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
    key_blocks: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each row's id, deduplicated text, ``n_lines`` and ``removed_lines`` (line numbers).

    Lines are split on line feeds, numbered from zero, and compared by their lower-cased words. Two
    lines are linked if they are candidates and their edit similarity is at least
    ``min_similarity``. In each connected component, only the occurrence with the smallest id and
    line number is kept.

    Candidates are lines whose fingerprints differ in at most ``max_distance`` bits, all similar
    short lines (up to 14 characters at 0.8), and lines that match on one of ``bands`` bands of
    ``band_grams`` sampled n-grams. Banding finds 99% of the pairs that share three quarters of
    their n-grams and 22% of those that share half, so pairs with edits scattered throughout the
    line can be missed. More or narrower bands improve recall. ``key_blocks`` (by default the
    cheapest for the number of distinct lines) and ``tile_rows`` affect cost but never the result.

    Lines without words are always kept. A null text stays null and has no lines; an empty text has
    one line. Texts and lines are never truncated. Null ids sort first. Rows with the same id and
    text are treated as one document and all get the same result. Other columns are ignored, and
    empty input produces an empty result.
    """
    texts = docs.select(
        document_key(id_col, text_col).alias("doc"),
        F.col(text_col).cast("string").alias("text"),
    )

    def find_duplicate_lines() -> DataFrame:
        lines, metrics = materialize_with_metrics(
            _extract_line_occurrences(texts),
            "lines",
            count=F.count("*"),
            bytes=F.sum("bytes"),
        )
        occurrences = CountedFrame(lines.drop("bytes"), metrics["count"])
        entries = union_all(
            _build_bucket_entries(
                texts, occurrences.count, min_similarity, bands, band_grams, band_slice
            )
            for band_slice in _plan_band_passes(
                bands, occurrences.count, metrics["bytes"] or 0
            )
        )
        shared_entries = shared_buckets(entries)
        distinct, exact_duplicates = _split_distinct_and_duplicates(occurrences)
        masks = block_masks(
            max_distance, key_blocks or _choose_key_blocks(max_distance, distinct.count)
        )
        join = _BlockJoin(masks, max_distance, min_similarity, tile_rows)
        near_duplicates = (
            _find_group_roots(join, shared_entries, distinct, texts)
            .filter("place != root")
            .select("place")
        )
        return _collect_by_document(
            exact_duplicates.union(near_duplicates), F.col("place.number")
        )

    with overriding(docs.sparkSession, _PARQUET_DICTIONARY_KEY, "false"):
        duplicates = materialize_with_cleanup(
            docs.sparkSession, find_duplicate_lines, "repeated-lines"
        )
    removed_numbers = F.coalesce(F.array_sort("listed"), F.array())
    retained_numbers = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "listed"
    )
    deduped_text = F.array_join(
        F.transform(retained_numbers, lambda number: F.col("lines")[number]), "\n"
    )
    # A large fraction of documents have lines removed, so these lists are never broadcast.
    return (
        texts.join(duplicates.hint("shuffle_hash"), "doc", "left")
        .withColumn("lines", _split_once(F.col("text")))
        .select(
            F.col("doc.id").alias(id_col),
            F.nvl2("listed", deduped_text, "text").alias(text_col),
            F.coalesce(F.array_size("lines"), F.lit(0)).alias("n_lines"),
            removed_numbers.alias("removed_lines"),
        )
    )


def normalize_lines(lines: pa.Array) -> pa.Array:
    """Return each line's lower-cased words, joined by single spaces, as bytes."""
    return normalize_words(lines)


def block_masks(max_distance: int, key_blocks: int) -> np.ndarray:
    """Return bit masks such that fingerprints within ``max_distance`` match under at least one."""
    n_blocks = max_distance + key_blocks
    blocks = [
        sum(1 << bit for bit in range(start, 64, n_blocks)) for start in range(n_blocks)
    ]
    return np.array(list(map(sum, combinations(blocks, key_blocks))), np.uint64).view(
        np.int64
    )


@dataclass(frozen=True)
class _BlockJoin:
    """Self-join on SimHash blocks.

    Each mask defines a ``table``, and a pair is assigned to the first table in which it matches.
    """

    masks: np.ndarray
    max_distance: int
    min_similarity: float
    tile_rows: int

    def buckets(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return one row of bucket ids per table. An id modulo the table count gives its table."""
        n_tables = len(self.masks)
        hashes = mix64_in_place(
            (self.masks[:, None] & fingerprints).view(np.uint64)
        ).view(np.int64)
        return hashes // (2 * n_tables) * n_tables + np.arange(n_tables)[:, None]

    def sift(self, fingerprints: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
        """Apply ``flag`` to buckets that fit in a tile and pass the rest through as ``crowded``."""
        order = np.argsort(buckets)
        fingerprints = fingerprints[order]
        buckets = buckets[order]
        bucket_sizes = np.unique(buckets, return_counts=True)[1]
        is_oversized = np.repeat(bucket_sizes > self.tile_rows, bucket_sizes)
        tables = (buckets % len(self.masks)).astype(np.int32)
        tiles = pa.record_batch(
            {
                "fingerprint": fingerprints,
                "table": tables,
                "tile": buckets,
                "resident": ~is_oversized,
            }
        )
        matches = self.flag(tiles)
        result = pa.concat_batches(
            [matches, tiles.select(matches.column_names).filter(is_oversized)]
        )
        return result.append_column(
            "crowded", pa.array(np.arange(len(result)) >= len(matches))
        )

    def flag(self, tiles: pa.RecordBatch) -> pa.RecordBatch:
        has_match = np.zeros(len(tiles), bool)
        for left, right in find_near_pairs(tiles, self.max_distance):
            is_first_match = self._belongs_here(tiles, left, right)
            has_match[left[is_first_match]] = has_match[right[is_first_match]] = True
        return tiles.select(["fingerprint", "table"]).filter(has_match)

    def verify(self, tiles: pa.RecordBatch) -> pa.RecordBatch:
        lines = tiles["line"].to_pylist()
        union_find = UnionFind(len(tiles))
        for left, right in find_near_pairs(tiles, self.max_distance):
            is_disconnected = union_find.roots[left] != union_find.roots[right]
            left = left[is_disconnected]
            right = right[is_disconnected]
            is_match = self._belongs_here(tiles, left, right)
            for pair in np.flatnonzero(is_match):
                is_match[pair] = is_similar(
                    lines[left[pair]], lines[right[pair]], self.min_similarity
                )
            union_find.unite(left[is_match], right[is_match])
        return union_find.links(tiles["place"])

    def _belongs_here(
        self, tiles: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        fingerprints = tiles["fingerprint"].to_numpy()
        mask_matches = (fingerprints[left] ^ fingerprints[right])[
            :, None
        ] & self.masks == 0
        return mask_matches.argmax(axis=1) == tiles["table"].to_numpy()[left]


def _split_distinct_and_duplicates(
    occurrences: CountedFrame,
) -> tuple[CountedFrame, DataFrame]:
    """Return the first occurrence of each line and the ``place`` of every later occurrence.

    A frequent line's first position is precomputed, so its duplicates can be salted across tasks
    to avoid skew. Duplicate input rows repeat the same position, which is counted only once.
    """
    is_known_duplicate = F.coalesce(F.col("first") != _place(), F.lit(False))
    salted_key = F.when(is_known_duplicate, F.xxhash64("tag", *_PLACE)).otherwise(
        F.col("tag")
    )
    window = Window.partitionBy("spread", *_KEY).orderBy(*_PLACE)
    marked, metrics = materialize_with_metrics(
        occurrences.rows.join(
            F.broadcast(_find_frequent_lines(occurrences)), _KEY, "left"
        )
        .withColumns({"spread": salted_key, "copy": is_known_duplicate})
        .withColumns(
            {"rank": F.rank().over(window), "row": F.row_number().over(window)}
        )
        .filter("rank = row")
        .select("tag", *_PLACE, "fingerprint", F.expr("copy OR rank > 1 AS copy")),
        "marked-lines",
        distinct=F.count_if(~F.col("copy")),
    )
    first_occurrences = marked.filter("NOT copy").select("tag", _place(), "fingerprint")
    return CountedFrame(first_occurrences, metrics["distinct"]), marked.filter(
        "copy"
    ).select(_place())


def _find_frequent_lines(occurrences: CountedFrame) -> DataFrame:
    """Return the key and ``first`` position of up to ``MAX_HOT_KEYS`` most frequent lines."""
    rows = occurrences.rows
    hot_threshold = max(_FREQUENT_COPIES, occurrences.count // MAX_HOT_KEYS)
    sample = rows.filter(
        F.xxhash64(*_PLACE) % (hot_threshold // _SAMPLED_COPIES + 1) == 0
    )
    hot_tags = sample.groupBy("tag").count().filter(F.col("count") >= _SAMPLED_COPIES)
    hot_rows = rows.join(F.broadcast(hot_tags), "tag", "left_semi")
    return materialize(
        hot_rows.groupBy(_KEY).agg(F.min(_place()).alias("first")), "frequent-lines"
    )


def _place() -> Column:
    return F.struct(F.struct("id", "version").alias("doc"), "number").alias("place")


def _find_group_roots(
    join: _BlockJoin,
    shared_entries: DataFrame,
    distinct: CountedFrame,
    texts: DataFrame,
) -> DataFrame:
    """Return the ``place`` and component ``root`` of each distinct line with a near duplicate."""
    simhash_matches = CountedFrame.of(_find_candidates(join, distinct), "near")
    shared_tags = shared_entries.select(
        F.explode(F.array("tag", "leader")).alias("sharer")
    ).distinct()
    candidates = (
        join_lookup(distinct, simhash_matches, "fingerprint", "left")
        .join(
            with_join_hint(CountedFrame.of(shared_tags, "sharers")),
            F.col("tag") == F.col("sharer"),
            "left",
        )
        .filter("tables IS NOT NULL OR sharer IS NOT NULL")
    )
    lines = materialize(_with_lines(candidates, texts), "suspect-lines")
    links = _build_verified_links(join, lines.drop("tag"))
    tile_rows = min(join.tile_rows, LINE_TILE_ROWS)
    return connect_buckets(shared_entries, lines, links, join.min_similarity, tile_rows)


def _find_candidates(join: _BlockJoin, lines: CountedFrame) -> DataFrame:
    """Return each fingerprint that has a near match, with the ``tables`` in which it matches.

    Fingerprints are shuffled in packed form (see ``pack_entries``). Only oversized buckets are
    expanded into rows for tiled comparison.
    """
    n_cells = _choose_cell_count(lines.rows, lines.count * len(join.masks))

    def generate_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            yield pack_entries(
                np.tile(fingerprints, len(join.masks)),
                join.buckets(fingerprints).ravel(),
                n_cells,
            )

    match_schema = "fingerprint long, table int"
    entries = lines.rows.select("fingerprint").mapInArrow(
        generate_entries, PACKED_SCHEMA
    )
    prefiltered, metrics = materialize_with_metrics(
        map_cells(entries, n_cells, join.sift, f"{match_schema}, crowded boolean"),
        "sifted-fingerprints",
        crowded=F.count_if("crowded"),
    )
    matches = prefiltered.filter("NOT crowded").drop("crowded")
    if metrics["crowded"]:
        oversized = prefiltered.filter("crowded").select(
            "fingerprint", F.array("table").alias("tables")
        )
        tiled_matches = compare_in_tiles(
            _entries(join, oversized), join.flag, match_schema, join.tile_rows
        )
        matches = matches.union(tiled_matches)
    return matches.groupBy("fingerprint").agg(F.collect_set("table").alias("tables"))


def _choose_cell_count(rows: DataFrame, entries: int) -> int:
    return max(
        rows.sparkSession.sparkContext.defaultParallelism, entries // ENTRIES_PER_CELL
    )


def _build_verified_links(join: _BlockJoin, candidates: DataFrame) -> DataFrame:
    """Return enough edges between line positions to connect all candidates verified as similar."""
    position_type = candidates.schema["place"].dataType
    output_schema = StructType().add("node", position_type).add("other", position_type)
    return compare_in_tiles(
        _entries(join, candidates), join.verify, output_schema, join.tile_rows
    )


def _entries(join: _BlockJoin, lines: DataFrame) -> DataFrame:
    mask = F.array(*(F.lit(mask).cast("long") for mask in join.masks.tolist()))[
        F.col("table")
    ]
    bucket = F.xxhash64("table", F.col("fingerprint").bitwiseAND(mask))
    return (
        lines.withColumn("table", F.explode("tables"))
        .drop("tables")
        .withColumns({"bucket": bucket, "resident": F.lit(True)})
    )


def _choose_key_blocks(max_distance: int, lines: int) -> int:
    """Choose the cheapest key length in blocks. Longer keys need more tables but collide less."""

    def estimate_cost(key_blocks: int) -> float:
        n_buckets = 2 ** (64 * key_blocks / (max_distance + key_blocks))
        n_tables = comb(max_distance + key_blocks, key_blocks)
        return n_tables * (_COMPARISONS_PER_ROW + lines / n_buckets)

    return min(range(1, 8), key=estimate_cost)


def _extract_line_occurrences(texts: DataFrame) -> DataFrame:
    """Return the position, key, ``fingerprint`` and ``bytes`` of every line that contains words."""
    output_schema = texts.select(
        "doc.*",
        F.lit(0).alias("number"),
        *(F.lit(0).cast("long").alias(name) for name in (*_KEY, "fingerprint")),
        F.lit(0).alias("bytes"),
    ).schema.toNullable()
    return texts.withColumn("text", sanitize_text("text")).mapInArrow(
        _hash_lines, output_schema
    )


def _hash_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(batches):
        lines, offsets = split_lines(chunk["text"])
        lines, line_counts = normalize_lines(lines), np.diff(offsets)
        non_empty = np.flatnonzero(byte_lengths(lines))
        if not len(non_empty):
            continue
        docs = chunk["doc"].take(
            np.repeat(np.arange(len(chunk)), line_counts)[non_empty]
        )
        lines = lines.take(non_empty)
        sizes = byte_lengths(lines)
        fingerprint_chunks = [
            compute_gram_fingerprints(lines[span], GRAM_BYTES)
            for span in chunk_by_size(sizes, _LINE_BYTES)
        ]
        yield pa.record_batch(
            {
                **dict(
                    zip(
                        _PLACE,
                        [
                            *docs.flatten(),
                            positions_within_rows(line_counts)[non_empty].astype("i4"),
                        ],
                    )
                ),
                **dict(zip(_KEY, _keys(lines))),
                "fingerprint": np.concatenate(fingerprint_chunks),
                "bytes": sizes,
            }
        )


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[span]
            for span in chunk_by_size(byte_lengths(batch["text"]), _TEXT_BYTES)
        )


def _keys(lines: pa.Array) -> np.ndarray:
    """Return the lines' 128-bit hashes as 64-bit halves: a ``tag`` row and a ``check`` row."""
    digests = b"".join(map(xxhash.xxh3_128_digest, lines.to_numpy(False)))
    return np.frombuffer(digests, np.int64).reshape(-1, 2).T


def _plan_band_passes(bands: int, n_lines: int, n_bytes: int) -> list[slice]:
    """Split the bands into passes over the texts, as a line's band keys can far exceed its size."""
    n_passes = ceil(n_lines * bands * ENTRY_BYTES / max(n_bytes, WAVE_BYTES))
    n_passes = max(1, min(n_passes, bands))
    return [slice(start, None, n_passes) for start in range(n_passes)]


def _build_bucket_entries(
    texts: DataFrame,
    n_lines: int,
    min_similarity: float,
    bands: int,
    band_grams: int,
    band_slice: slice,
) -> DataFrame:
    """Return each line's ``tag`` for every ``bucket`` it shares, at most once per chunk of texts.

    Covers only the bands in ``band_slice``. Subsequence buckets are included in the first pass.
    """
    n_cells = _choose_cell_count(texts, n_lines * len(range(bands)[band_slice]))

    def build_packed_entries(lines: pa.Array) -> pa.RecordBatch:
        band_keys = compute_band_keys(lines, GRAM_BYTES, bands, band_grams, band_slice)
        line_indices = np.tile(np.arange(len(lines)), len(band_keys))
        buckets = band_keys.ravel()
        if not band_slice.start:
            short_indices, subsequence_keys = compute_subsequence_keys(
                lines, min_similarity
            )
            line_indices = np.append(line_indices, short_indices)
            buckets = np.append(buckets, subsequence_keys)
        return pack_entries(_keys(lines)[0][line_indices], buckets, n_cells)

    def generate_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            lines = normalize_lines(split_lines(chunk["text"])[0]).unique()
            if len(lines := lines.filter(byte_lengths(lines) > 0)):
                yield build_packed_entries(lines)

    sanitized = texts.select(sanitize_text("text").alias("text"))
    return materialize(
        find_shared_buckets(
            sanitized.mapInArrow(generate_entries, PACKED_SCHEMA), n_cells
        ),
        "bucket-entries",
    )


def _with_lines(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch the normalised ``line`` at each candidate's position."""
    doc_candidates = _collect_by_document(
        candidates, F.struct("place", "tag", "fingerprint", "tables")
    )
    doc_candidates, metrics = materialize_with_metrics(
        doc_candidates, "wanted-lines", lines=F.sum(F.size("listed"))
    )
    output_schema = doc_candidates.select(
        F.inline("listed"), F.lit("").alias("line")
    ).schema.toNullable()

    def fetch_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            lines, offsets = split_lines(chunk["text"])
            candidate_batch = pa.RecordBatch.from_struct_array(
                chunk["listed"].flatten()
            )
            starts = np.repeat(offsets[:-1], chunk["listed"].value_lengths())
            lines = lines.take(
                starts + candidate_batch["place"].field("number").to_numpy()
            )
            yield candidate_batch.append_column(
                "line", normalize_lines(lines).view(pa.string())
            )

    source_docs = texts.join(
        with_join_hint(CountedFrame(doc_candidates, metrics["lines"] or 0)), "doc"
    )
    return source_docs.select("listed", sanitize_text("text").alias("text")).mapInArrow(
        fetch_lines, output_schema
    )


def _collect_by_document(lines: DataFrame, value: Column) -> DataFrame:
    """Group lines by ``doc`` and collect their distinct values into ``listed``."""
    return lines.groupBy(F.col("place.doc").alias("doc")).agg(
        F.collect_set(value).alias("listed")
    )


def _split_once(text: Column) -> Column:
    """Split text into lines, using a generator so Spark can't inline it into a per-line loop."""
    return F.explode(F.array(F.split(text, "\n")))
