"""SimHash fingerprints (Charikar, 2002) of word shingles and byte n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash

from tallyhouse.llm.kernels.arrays import (
    lengths_to_offsets,
    split_rows,
    positions_within_rows,
    row_sums,
    mix64_in_place,
)
from tallyhouse.llm.kernels.text import to_utf8_buffers

SHINGLE_SEED = 42
_LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)


def compute_shingle_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute SimHash fingerprints from the XXH64 hashes of word shingles.

    Only A-Z is lowercased, and words are split on ASCII whitespace only. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint zero.
    """
    raw_texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    normalized = [b" ".join([*text.lower().split(), b""]) for text in raw_texts]
    joined = b"".join(normalized)
    word_starts = np.append(
        0, np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" ")) + 1
    )
    text_offsets = np.searchsorted(
        word_starts, lengths_to_offsets([len(text) for text in normalized])
    )
    word_counts = np.diff(text_offsets)
    shingle_sizes = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - shingle_sizes + 1, 0)
    first_word_indices = np.repeat(
        text_offsets[:-1], shingle_counts
    ) + positions_within_rows(shingle_counts)
    shingle_ends = (
        word_starts[first_word_indices + np.repeat(shingle_sizes, shingle_counts)] - 1
    )
    shingles = (
        joined[start:end]
        for start, end in zip(
            memoryview(word_starts[first_word_indices]), memoryview(shingle_ends)
        )
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED))
    return majority_bits(
        np.fromiter(hashes, np.uint64, len(first_word_indices)),
        lengths_to_offsets(shingle_counts),
    )


def compute_gram_fingerprints(texts: pa.Array, gram_bytes: int) -> np.ndarray:
    """Compute SimHash fingerprints from the n-grams (up to eight bytes) starting at each byte."""
    return majority_bits(*hash_grams(texts, gram_bytes))


def hash_grams(texts: pa.Array, gram_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the n-gram starting at each byte, and the per-text offsets."""
    data, offsets = to_utf8_buffers(texts)
    padded = np.append(data, np.zeros(8, np.uint8))
    windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    grams = windows & np.uint64(256**gram_bytes - 1)
    for remaining in range(1, gram_bytes):
        # Truncate trailing n-grams so they do not include bytes from the next text.
        grams[offsets[1:][np.diff(offsets) >= remaining] - remaining] &= np.uint64(
            256**remaining - 1
        )
    return mix64_in_place(grams), offsets


def majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one int64 per row containing the bits set in more than half of the row's hashes."""
    # Each addition counts eight bit positions in separate byte lanes, which hold sums up to 255.
    chunk_starts, chunk_counts = split_rows(offsets, 255)
    partial_sums = np.empty((len(chunk_starts), 8, 8), np.uint8)
    for bit in range(8):
        lanes = hashes >> np.uint64(bit)
        lanes &= _LOW_BIT_OF_EACH_BYTE
        partial_sums[:, :, bit] = (
            np.add.reduceat(lanes, chunk_starts).view(np.uint8).reshape(-1, 8)
        )
    bit_counts = row_sums(
        partial_sums.reshape(-1, 64), lengths_to_offsets(chunk_counts), np.int32
    )
    is_majority = bit_counts > (np.diff(offsets) // 2)[:, None]
    return np.packbits(is_majority, axis=1, bitorder="little").view(np.int64).ravel()


def find_near_pairs(
    tiles: pa.RecordBatch, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row index pairs whose fingerprints are within Hamming distance ``max_distance``.

    Each ``resident`` row is compared with the later rows in its tile. Rows must be sorted by tile,
    with ``resident`` rows first. No batch contains more pairs than there are input rows.
    """
    tile_ids = tiles["tile"].to_numpy()
    fingerprints = tiles["fingerprint"].to_numpy().view(np.uint64)
    left = np.flatnonzero(tiles["resident"].to_numpy(zero_copy_only=False))
    candidate_counts = np.searchsorted(tile_ids, tile_ids[left], "right") - left - 1
    order = np.argsort(candidate_counts, kind="stable")
    left = left[order]
    candidate_counts = candidate_counts[order]
    left_fingerprints = fingerprints[left]
    steps = np.arange(1, candidate_counts.max(initial=0) + 1)
    for step, start in zip(
        steps.tolist(), np.searchsorted(candidate_counts, steps).tolist()
    ):
        is_match = (
            np.bitwise_count(
                left_fingerprints[start:] ^ fingerprints[step:].take(left[start:])
            )
            <= max_distance
        )
        if len(matches := left[start:][is_match]):
            yield matches, matches + step
