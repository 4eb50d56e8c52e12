"""Ragged arrays, hash lookups and union-find in NumPy.

A ragged array is a flat array with ``offsets``: row i runs from offsets[i] to offsets[i + 1].
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Fibonacci hashing multiplier (2**64 / golden ratio). Spreads keys evenly over the high bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64_in_place(keys: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit keys in place, so that every output bit depends on every input bit."""
    for _ in range(2):
        keys *= GOLDEN_RATIO_64
        keys ^= keys >> np.uint64(32)
    return keys


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def positions_within_rows(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its row, e.g. [0, 1, 2, 0, 1] for lengths [3, 2]."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def split_rows(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Split rows into chunks of at most ``size``; return chunk start offsets and chunks per row."""
    chunk_counts = -(-np.diff(offsets) // size)
    return (
        np.repeat(offsets[:-1], chunk_counts)
        + size * positions_within_rows(chunk_counts),
        chunk_counts,
    )


def row_sums(values: np.ndarray, offsets: np.ndarray, dtype: type) -> np.ndarray:
    """Sum each row along the first axis. Empty rows sum to zero."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros((len(non_empty), *values.shape[1:]), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


class SortedKeyIndex:
    """Lookup index over distinct, uniformly distributed 64-bit hashes.

    A directory keyed on the high bits points into the sorted keys, so most probes take one step.
    """

    def __init__(self, keys: np.ndarray):
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.uint64(2**64 - 1))
        self._places = np.append(order, -1).astype(np.int32)
        prefix_bits = len(keys).bit_length() + 2
        self._shift = np.uint64(64 - prefix_bits)
        lower_bounds = np.arange(1 << prefix_bits, dtype=np.uint64) << self._shift
        self._directory = np.searchsorted(self._keys, lower_bounds).astype(np.int32)

    def find(self, probes: np.ndarray) -> np.ndarray:
        """Return each probe's index in the original key array, or -1 if it is not found."""
        flat_probes = probes.ravel()
        slots = self._directory.take((flat_probes >> self._shift).view(np.int64))
        pending = np.flatnonzero(self._keys.take(slots) < flat_probes)
        while len(pending):
            slots[pending] += 1
            pending = pending[self._keys[slots[pending]] < flat_probes[pending]]
        indices = np.where(
            self._keys.take(slots) == flat_probes, self._places.take(slots), -1
        )
        return indices.reshape(probes.shape)


class UnionFind:
    """Union-find over 0..size-1. ``roots`` always maps each element to its set's smallest member."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while (disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[disjoint]]
            right = self.roots[right[disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def links(self, nodes: pa.Array) -> pa.RecordBatch:
        """Return a spanning forest, with one edge from each non-root member to its root."""
        non_roots = np.flatnonzero(self.roots != np.arange(len(self.roots)))
        return pa.record_batch(
            {"node": nodes.take(non_roots), "other": nodes.take(self.roots[non_roots])}
        )
