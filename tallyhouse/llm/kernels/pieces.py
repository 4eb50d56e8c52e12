"""SentencePiece vocabulary parsing and tokenization using batched Viterbi search.

For a unigram model, the best path has the highest total score. A BPE model's scores are only merge
ranks, but its segmentation is the unique path in which no two adjacent pieces would have merged
across their boundary (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The search
disallows all other transitions, so it produces the same token IDs as standard BPE merging.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tallyhouse.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    SortedKeyIndex,
    list_array,
    lengths_to_offsets,
)
from tallyhouse.llm.kernels.text import binary_array, to_utf8_buffers

# Piece type and model type enum values used in the model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2

_NO_MERGE_RANK = 2**31 - 1
_MEMO_BITS = 20

# Words over this many bytes rarely share a length, so they are encoded individually, in blocks.
_LONG_WORD_THRESHOLD = 128
_BLOCK_SIZE = 1 << 14


@dataclass(frozen=True)
class Vocabulary:
    """The surface bytes, score and type of each piece, indexed by token ID."""

    surfaces: list[bytes]
    scores: list[float]
    kinds: list[int]
    model: int = UNIGRAM
    dummy_prefix: bool = True

    @classmethod
    def parse(cls, content: bytes) -> Vocabulary:
        """Parse a ``.model`` file. It must be lossless: byte fallback and no normalization."""
        sections = list(_iter_protobuf_fields(content))
        pieces = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in sections
            if field_number == 1
        ]
        trainer_spec, normalizer_spec = (
            dict(_iter_protobuf_fields(dict(sections).get(field_number, b"")))
            for field_number in (2, 3)
        )
        model_type = trainer_spec.get(3, UNIGRAM)
        whitespace_as_suffix = trainer_spec.get(24, False)
        charsmap = normalizer_spec.get(2)
        remove_extra_whitespace = normalizer_spec.get(4, True)
        kinds = [piece.get(3, NORMAL) for piece in pieces]
        if charsmap or remove_extra_whitespace or kinds.count(BYTE) != 256:
            raise ValueError(
                "the model must have byte fallback and must not normalise text"
            )
        if (
            model_type not in (UNIGRAM, BPE)
            or whitespace_as_suffix
            or set(kinds) - {NORMAL, UNKNOWN, CONTROL, BYTE}
        ):
            raise ValueError("only plain unigram and BPE models are supported")
        return cls(
            [
                _piece_to_bytes(piece[1].decode(), kind)
                for piece, kind in zip(pieces, kinds)
            ],
            [struct.unpack("<f", piece.get(2, bytes(4)))[0] for piece in pieces],
            kinds,
            model_type,
            bool(normalizer_spec.get(3, True)),
        )


class PieceCodec:
    """Encodes and decodes batches of texts."""

    def __init__(self, vocabulary: Vocabulary):
        surfaces = vocabulary.surfaces
        kinds = np.array(vocabulary.kinds)
        self.dummy_prefix = vocabulary.dummy_prefix
        self._surfaces = pa.array(
            [*surfaces, _piece_to_bytes("", UNKNOWN)], pa.binary()
        )
        self._sizes = np.array([len(surface) for surface in surfaces])
        self._hashes = np.array(
            [_polynomial_hash(surface) for surface in surfaces], np.uint64
        )
        self._powers = GOLDEN_RATIO_64 ** np.arange(
            self._sizes.max() + 1, dtype=np.uint64
        )

        is_usable = kinds == NORMAL
        scores = np.array(vocabulary.scores)
        self._merges = _MergeTable.of(vocabulary) if vocabulary.model == BPE else None
        if self._merges:
            is_usable = self._merges.reachable
            scores = np.zeros(len(scores))
        # Penalize byte fallback pieces. The trailing -inf is the score for a failed lookup.
        self._scores = np.append(
            np.where(kinds == BYTE, scores.min() - 10, scores), -np.inf
        )
        candidate_ids = [*np.flatnonzero(kinds == BYTE), *np.flatnonzero(is_usable)]
        piece_ids = np.array(
            list({surfaces[piece_id]: piece_id for piece_id in candidate_ids}.values())
        )
        self._keys = SortedKeyIndex(self._hashes[piece_ids])
        self._pieces = np.append(piece_ids, -1).astype(np.int32)

        # Text can be split safely between two bytes that are never adjacent within a piece.
        self._cuts = np.ones(1 << 16, bool)
        bigrams = {
            pair
            for piece_id in piece_ids
            for pair in zip(surfaces[piece_id], surfaces[piece_id][1:])
        }
        self._cuts[[first << 8 | second for first, second in bigrams]] = False

    def encode(self, texts: pa.Array, whole: bool = True) -> pa.ListArray:
        """Encode texts as token IDs. Use ``whole=False`` for fragments to omit the dummy prefix."""
        data, offsets = to_utf8_buffers(texts)
        if whole and self.dummy_prefix:
            is_nonempty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
            offsets = offsets + lengths_to_offsets(is_nonempty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)]
        )

    def decode(self, ids: pa.ListArray, whole: bool = True) -> pa.Array:
        """Decode each list of token IDs to bytes. Invalid IDs decode as the unknown token."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocabulary = (flat_ids >= 0) & (flat_ids < len(self._sizes))
        data, piece_offsets = to_utf8_buffers(
            self._surfaces.take(np.where(in_vocabulary, flat_ids, len(self._sizes)))
        )
        offsets = piece_offsets[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        if whole and self.dummy_prefix:
            has_prefix = np.diff(offsets) > 0
            has_prefix[has_prefix] = data[offsets[:-1][has_prefix]] == ord(" ")
            data = np.delete(data, offsets[:-1][has_prefix])
            offsets = offsets - lengths_to_offsets(has_prefix)
        return binary_array(data, offsets)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = to_utf8_buffers(words)
        order = np.argsort(np.diff(offsets), kind="stable")
        lengths, group_starts = np.unique(np.diff(offsets)[order], return_index=True)
        paths = [pa.array([], pa.list_(pa.int32()))]
        for length, group in zip(lengths, np.split(order, group_starts[1:])):
            if length > _LONG_WORD_THRESHOLD:
                paths += [
                    self._viterbi_alone(data[start : start + length])
                    for start in offsets[group]
                ]
            else:
                paths.append(
                    self._viterbi(data[offsets[group] + np.arange(length)[:, None]])
                )
        return pa.concat_arrays(paths).take(np.argsort(order))

    def _viterbi(self, words: np.ndarray) -> pa.ListArray:
        """Find the best paths for a batch of equal-length words with shape (position, word)."""
        length, num_words = words.shape
        word_indices = np.arange(num_words)
        prefix_hashes = np.zeros((length + 1, num_words), np.uint64)
        best_scores = np.zeros((length + 1, num_words))
        backpointers = np.full((length + 1, num_words), -1, np.int32)
        for end in range(1, length + 1):
            prefix_hashes[end] = (
                prefix_hashes[end - 1] + words[end - 1] + np.uint64(1)
            ) * GOLDEN_RATIO_64
            lookback = min(end, len(self._powers) - 1)
            starts = slice(end - lookback, end)
            candidate_ids = self._find(
                prefix_hashes[end]
                - prefix_hashes[starts] * self._powers[lookback:0:-1, None]
            )
            path_scores = best_scores[starts] + self._scores[candidate_ids]
            if self._merges:
                prev_ids = backpointers[starts]
                transitions = np.flatnonzero((candidate_ids >= 0) & (prev_ids >= 0))
                path_scores.put(
                    transitions[
                        self._would_merge(
                            prev_ids.take(transitions), candidate_ids.take(transitions)
                        )
                    ],
                    -np.inf,
                )
            best_indices = path_scores.argmax(axis=0)
            best_scores[end], backpointers[end] = (
                path_scores[best_indices, word_indices],
                candidate_ids[best_indices, word_indices],
            )

        on_path = np.zeros((num_words, length + 1), bool)
        ends = np.full(num_words, length)
        while len(word_indices):
            on_path[word_indices, ends] = True
            ends = ends - self._sizes[backpointers[ends, word_indices]]
            word_indices = word_indices[ends > 0]
            ends = ends[ends > 0]
        return list_array(
            backpointers.T[on_path], lengths_to_offsets(on_path.sum(axis=1))
        )

    def _viterbi_alone(self, word: np.ndarray) -> pa.ListArray:
        """Run Viterbi search on one word, using vectorized lookups and then a sequential scan."""
        best_scores = memoryview(np.append(0, np.full(len(word), -np.inf)))
        backpointers, sizes = map(memoryview, np.zeros((2, len(word) + 1), np.int32))
        for block_start in range(0, len(word), _BLOCK_SIZE):
            for end, size, piece_id, score, disallowed in zip(
                *self._lattice(word, block_start)
            ):
                path_score = best_scores[end - size] + score
                if path_score >= best_scores[end] and not disallowed[sizes[end - size]]:
                    best_scores[end], backpointers[end], sizes[end] = (
                        path_score,
                        piece_id,
                        size,
                    )
        path, end = [], len(word)
        while end:
            path.append(backpointers[end])
            end -= sizes[end]
        return pa.array([path[::-1]], pa.list_(pa.int32()))

    def _lattice(self, word: np.ndarray, block_start: int) -> list[list]:
        """Build the lattice of pieces that end in a block.

        Returns parallel lists of end positions, sizes, IDs, scores and masks of disallowed
        predecessor sizes.
        """
        num_sizes = len(self._powers)
        offset = max(0, block_start - 2 * num_sizes)
        chunk = word[offset : block_start + _BLOCK_SIZE]
        candidate_ids = np.full((len(chunk) + 1, num_sizes), -1)
        hashes = np.zeros(len(chunk) + 1, np.uint64)
        for size in range(1, min(num_sizes, len(chunk) + 1)):
            hashes = (hashes[:-1] + chunk[size - 1 :] + np.uint64(1)) * GOLDEN_RATIO_64
            candidate_ids[size:, size] = self._find(hashes)
        ends, sizes = np.nonzero(candidate_ids[block_start - offset + 1 :] >= 0)
        ends += block_start - offset + 1
        piece_ids = candidate_ids[ends, sizes]
        prev_ids = candidate_ids[ends - sizes]
        disallowed = np.zeros(prev_ids.shape, bool)
        if self._merges:
            rows, columns = np.nonzero(prev_ids >= 0)
            disallowed[rows, columns] = self._would_merge(
                prev_ids[rows, columns], piece_ids[rows]
            )
        masks = disallowed.view(f"V{num_sizes}").ravel()
        return [
            array.tolist()
            for array in (
                ends + offset,
                sizes,
                piece_ids,
                self._scores[piece_ids],
                masks,
            )
        ]

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        return self._pieces.take(self._keys.find(hashes))

    @cached_property
    def _memo(self) -> np.ndarray:
        """Cache of recently checked piece pairs, with the merge result in the lowest bit."""
        return np.full(1 << _MEMO_BITS, -2, np.int64)

    def _would_merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) * len(self._sizes) + right
        slots = (
            pair_keys.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(64 - _MEMO_BITS)
        ).view(np.int64)
        cached = self._memo.take(slots)
        if len(misses := np.flatnonzero(cached >> 1 != pair_keys)):
            cached[misses] = pair_keys[misses] << 1 | self._replay(
                left[misses], right[misses]
            )
            self._memo[slots[misses]] = cached[misses]
        return (cached & 1).astype(bool)

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges to check whether a cross-boundary merge takes priority."""
        merges = self._merges
        merged = np.zeros(len(left), bool)
        active_pairs = np.arange(len(left))
        left = merges.right_edges[left]
        right = merges.left_edges[right]
        while len(active_pairs):
            left_symbol, left_max_rank = merges.steps[:, left]
            right_symbol, right_max_rank = merges.steps[:, right]
            pair_hashes = (
                self._hashes[left_symbol] * self._powers[self._sizes[right_symbol]]
                + self._hashes[right_symbol]
            )
            rank = merges.ranks[self._find(pair_hashes)]
            # Break rank ties in favor of the leftmost merge.
            merged[active_pairs] = should_merge = (rank < left_max_rank) & (
                rank <= right_max_rank
            )
            is_active = ~should_merge & (
                np.minimum(left_max_rank, right_max_rank) < _NO_MERGE_RANK
            )
            advance_left = left_max_rank <= right_max_rank
            left = (left + advance_left)[is_active]
            right = (right + ~advance_left)[is_active]
            active_pairs = active_pairs[is_active]
        return merged


@dataclass(frozen=True)
class _MergeTable:
    """BPE merge history at the left and right edges of each piece.

    ``steps`` has two rows: an edge symbol, and the maximum rank of the piece's internal merges
    while that symbol is at the edge. ``left_edges`` and ``right_edges`` hold each piece's start
    offsets into ``steps``.
    """

    ranks: np.ndarray
    reachable: np.ndarray
    steps: np.ndarray
    left_edges: np.ndarray
    right_edges: np.ndarray

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> _MergeTable:
        ranks = np.unique(-np.array(vocabulary.scores), return_inverse=True)[1].tolist()
        normal_ids = [
            piece_id for piece_id, kind in enumerate(vocabulary.kinds) if kind == NORMAL
        ]
        piece_to_id = {
            vocabulary.surfaces[piece_id].decode(): piece_id for piece_id in normal_ids
        }
        piece_to_rank = {
            piece: ranks[piece_id] for piece, piece_id in piece_to_id.items()
        }
        reachable = np.zeros(len(ranks), bool)
        steps = [(piece_id, _NO_MERGE_RANK) for piece_id in range(len(ranks))]
        edge_offsets = np.tile(np.arange(len(ranks), dtype=np.int32), (2, 1))
        for piece, piece_id in piece_to_id.items():
            if histories := _trace_edge_merges(piece, piece_to_rank):
                reachable[piece_id] = True
                for side, history in enumerate(histories):
                    edge_offsets[side, piece_id] = len(steps)
                    steps += [
                        (piece_to_id[symbol], max_rank) for symbol, max_rank in history
                    ]
        return cls(
            np.array([*ranks, _NO_MERGE_RANK]),
            reachable,
            np.array(steps, np.int32).T,
            *edge_offsets,
        )


def _trace_edge_merges(
    piece: str, piece_to_rank: dict[str, int]
) -> list[list[list]] | None:
    """Return a piece's left and right edge merge histories, or None if BPE cannot produce it."""
    symbols = list(piece)
    histories = [[[symbols[0], -1]], [[symbols[-1], -1]]]
    while len(symbols) > 1:
        ranks = [
            piece_to_rank.get(left + right, _NO_MERGE_RANK)
            for left, right in zip(symbols, symbols[1:])
        ]
        if (rank := min(ranks)) == _NO_MERGE_RANK:
            return None
        pos = ranks.index(rank)
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        for history, symbol in zip(histories, (symbols[0], symbols[-1])):
            history[-1][1] = max(history[-1][1], rank)
            if symbol != history[-1][0]:
                history.append([symbol, -1])
    for history in histories:
        history[-1][1] = _NO_MERGE_RANK
    return histories


def _polynomial_hash(surface: bytes) -> int:
    """Compute a polynomial hash, so any substring's hash can be derived from two prefix hashes."""
    value, base = 0, int(GOLDEN_RATIO_64)
    for byte in surface:
        value = (value + byte + 1) * base % 2**64
    return value


def _piece_to_bytes(piece: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes([int(piece[1:-1], 16)])
    return {UNKNOWN: " ⁇ ", CONTROL: ""}.get(kind, piece.replace("▁", " ")).encode()


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialized protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while message[pos] & 0x80:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
        pos += 1
        return value | message[pos - 1] << shift

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            pos += size
            yield field_number, message[pos - size : pos]
