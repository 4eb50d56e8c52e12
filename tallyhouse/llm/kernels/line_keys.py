"""Blocking keys for similar lines: MinHash LSH bands, and subsequence hashes for short lines."""

from __future__ import annotations

from functools import cache
from itertools import combinations, pairwise, takewhile
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.kernels.arrays import GOLDEN_RATIO_64, mix64_in_place
from tallyhouse.llm.kernels.edits import max_allowed_edits
from tallyhouse.llm.kernels.simhash import hash_grams
from tallyhouse.llm.kernels.text import byte_lengths, chunk_by_size

# Limits on subsequence enumeration: line length, and subsequences of any one size per line.
_SHORT_LINE_CHARS = 32
_MAX_SUBSEQUENCES = 100

# N-grams per chunk, sized so their hashes stay in CPU cache across all MinHash permutations.
_CACHED_GRAMS = 200_000


def compute_band_keys(
    lines: pa.Array,
    gram_bytes: int,
    num_bands: int,
    rows_per_band: int,
    band_slice: slice = slice(None),
) -> np.ndarray:
    """Return LSH keys of shape (band, line) for the bands in ``band_slice``.

    Lines must be non-empty. Two lines with n-gram Jaccard similarity j share a band's key with
    probability j**rows_per_band.
    """
    seeds = np.arange(num_bands * rows_per_band).reshape(rows_per_band, num_bands)[
        :, band_slice
    ]
    signatures = np.empty((seeds.size, len(lines)), "u4")
    for chunk in chunk_by_size(byte_lengths(lines), _CACHED_GRAMS):
        hashes, offsets = hash_grams(lines[chunk], gram_bytes)
        permuted = hashes.astype(np.uint32)
        starts = offsets[:-1]
        for multiplier, row in zip(
            _incremental_multipliers(*seeds.ravel().tolist()), signatures[:, chunk]
        ):
            permuted *= multiplier
            np.minimum.reduceat(permuted, starts, out=row)
    keys = np.zeros((seeds.shape[1], len(lines)), np.uint64)
    for minhashes in signatures.reshape(*seeds.shape, len(lines)):
        keys = (keys + minhashes) * GOLDEN_RATIO_64
    return keys.view(np.int64)


@cache
def _incremental_multipliers(*draws: int) -> list[np.ndarray]:
    """Return the factors that advance the hashes from each MinHash permutation to the next.

    Each permutation multiplies the hashes by an odd number derived from its seed in ``draws``.
    """
    multipliers = [1, *(xxhash.xxh32_intdigest(b"", seed) | 1 for seed in draws)]
    return [
        np.array(pow(prev, -1, 2**32) * curr % 2**32, np.uint32)
        for prev, curr in pairwise(multipliers)
    ]


def compute_subsequence_keys(
    lines: pa.Array, min_similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and keys such that any two similar short lines share a key.

    A single edit changes most n-grams of a short line. However, two lines within k edits, the
    longer having n characters, always have a common subsequence of length n - k.
    """
    min_common = {
        n: n - max_allowed_edits(n, min_similarity)
        for n in range(1, _SHORT_LINE_CHARS + 1)
    }
    eligible_lengths = list(
        takewhile(lambda n: comb(n, min_common[n]) <= _MAX_SUBSEQUENCES, min_common)
    )
    lines = lines.cast(pa.string())
    line_lengths = pc.utf8_length(lines).to_numpy()
    row_indices = [np.empty(0, np.int64)]
    keys = [np.empty(0, np.uint64)]
    for length in np.intersect1d(line_lengths, [0, *eligible_lengths]).tolist():
        rows = np.flatnonzero(line_lengths == length)
        codes = np.frombuffer(
            "".join(lines.take(rows).to_pylist()).encode("utf-32-le"), np.uint32
        )
        for size in {
            min_common[n] for n in eligible_lengths if n >= length >= min_common[n]
        }:
            hashes = _hash_subsequences(codes.reshape(len(rows), length), size)
            row_indices.append(np.repeat(rows, hashes.shape[1]))
            keys.append(hashes.ravel())
    return np.concatenate(row_indices), np.concatenate(keys).view(np.int64)


def _hash_subsequences(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash every subsequence of length ``size`` in each row of character codes."""
    return mix64_in_place(
        mix64_in_place(codes + GOLDEN_RATIO_64)
        @ _subsequence_weights(codes.shape[1], size)
    )


@cache
def _subsequence_weights(length: int, size: int) -> np.ndarray:
    """Return one column per subsequence, weighting each selected position by its rank's factor."""
    factors = np.array(
        [xxhash.xxh64_intdigest(b"", rank) | 1 for rank in range(size)], np.uint64
    )
    weights = np.zeros((comb(length, size), length), np.uint64)
    for row, positions in zip(weights, combinations(range(length), size)):
        row[list(positions)] = factors
    return weights.T
