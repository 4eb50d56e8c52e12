"""Line similarity based on Levenshtein edit distance."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.kernels.text import chunk_by_size

_ANCHOR_LENGTH = 16

# Number of characters between early-exit checks in the exact distance computation.
_WINDOW_LENGTH = 24

# Batch sizes (of similar-length pairs) and maximum line length for which vectorising pays off.
_MIN_PAIRS = 40
_MAX_PAIRS = 1000
_MAX_CHARACTERS = 2048

# The vectorised path prunes pairs over their limit every _STEPS steps, and leaves the last
# _LAST_PAIRS or fewer to be checked individually.
_STEPS, _LAST_PAIRS = 48, 16

# Greedy alignment compares _STRIDE characters per step. On a mismatch it skips fewer than _REACH
# characters in either line, to resynchronise where _AGREEING characters match.
_STRIDE, _REACH, _AGREEING = 96, 24, 4

# Chunk size for greedy alignment, in total characters across all pairs.
_WALKED_CHARACTERS = 1 << 22

_ASCII_SIZE = 128
_LAST_ROW = np.array(63, np.uint64)


def is_similar(first: str, second: str, min_similarity: float) -> bool:
    """Return whether 1 - (Levenshtein distance / longer length) is at least ``min_similarity``."""
    return _is_within_distance(
        first, second, max_allowed_edits(max(len(first), len(second)), min_similarity)
    )


def are_similar(pairs: Sequence[tuple[str, str]], min_similarity: float) -> np.ndarray:
    """Evaluate ``is_similar`` in bulk. Only pairs that fail the greedy check get an exact check."""
    lengths = np.array([max(map(len, pair)) for pair in pairs], int)
    max_edits = np.array(
        [max_allowed_edits(length, min_similarity) for length in lengths.tolist()]
    )
    passed = np.zeros(len(pairs), bool)
    for chunk in chunk_by_size(2 * lengths, _WALKED_CHARACTERS):
        passed[chunk] = _greedy_within_limits(pairs[chunk], max_edits[chunk])
    unresolved = np.flatnonzero(~passed)
    passed[unresolved] = _exact_within_limits(
        [pairs[i] for i in unresolved], max_edits[unresolved].tolist()
    )
    return passed


def _greedy_within_limits(
    pairs: Sequence[tuple[str, str]], max_edits: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs that a vectorised greedy alignment finds within their limits.

    Skipped characters count as substitutions, so the distance is never underestimated.
    """
    if len(pairs) <= _LAST_PAIRS:
        return np.zeros(len(pairs), bool)
    text = "".join(line for pair in pairs for line in pair) + "\0" * _STRIDE
    windows = sliding_window_view(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), _STRIDE
    )
    lengths = np.array([(len(first), len(second)) for first, second in pairs])
    remaining, ends = lengths.T, lengths.cumsum().reshape(-1, 2).T
    pair_ids, budget, passed = (
        np.arange(len(pairs)),
        max_edits.copy(),
        np.zeros(len(pairs), bool),
    )
    while len(pair_ids) > _LAST_PAIRS:
        mismatches = np.not_equal(*windows[ends - remaining])
        has_mismatch = mismatches.any(axis=1)
        remaining = remaining - np.minimum(
            np.where(has_mismatch, mismatches.argmax(axis=1), _STRIDE), remaining.min(0)
        )
        passed[pair_ids] = remaining.max(axis=0) <= budget
        active = ~passed[pair_ids] & (abs(remaining[0] - remaining[1]) <= budget)
        pair_ids, budget, has_mismatch, remaining, ends = (
            arr.compress(active, -1)
            for arr in (pair_ids, budget, has_mismatch, remaining, ends)
        )
        skipped = _find_resync_offsets(
            windows[(ends - remaining)[:, has_mismatch], : _REACH + _AGREEING]
        )
        skipped = np.minimum(skipped, remaining[:, has_mismatch])
        remaining[:, has_mismatch] -= skipped
        budget[has_mismatch] -= skipped.max(axis=0)
    return passed


def _find_resync_offsets(windows: np.ndarray) -> np.ndarray:
    """Return the offsets into both lines of each pair at which their n-gram hashes next match."""
    gram_hashes = sum(
        windows[..., i : i + _REACH] * np.uint32(257**i) for i in range(_AGREEING)
    )
    matches = gram_hashes[0][:, :, None] == gram_hashes[1][:, None, :]
    matches[:, 0, 0], matches[:, -1, -1] = False, True
    proximity = _REACH - np.indices((_REACH, _REACH), np.uint8).max(axis=0)
    return np.array(
        np.divmod((matches * proximity).reshape(-1, _REACH**2).argmax(axis=1), _REACH)
    )


def _exact_within_limits(
    pairs: Sequence[tuple[str, str]], max_edits: Sequence[int]
) -> np.ndarray:
    """Return whether each pair is within its edit limit, checking most in vectorised batches."""
    stripped = [_strip_common_affixes(*pair) for pair in pairs]
    length_buckets, results = defaultdict(list), {}
    for length, i in sorted((len(long), i) for i, (_, long) in enumerate(stripped)):
        if length <= max_edits[i] or length - len(stripped[i][0]) > max_edits[i]:
            results[i] = length <= max_edits[i]
        elif length <= _MAX_CHARACTERS:
            length_buckets[(length**2).bit_length()].append(i)
    for bucket in (
        bucket for bucket in length_buckets.values() if len(bucket) >= _MIN_PAIRS
    ):
        for batch in np.array_split(bucket, len(bucket) // _MAX_PAIRS + 1):
            limits = np.array([max_edits[i] for i in batch])
            for resolved, within_limit in _side_by_side(
                *zip(*(stripped[i] for i in batch)), limits
            ):
                results.update(dict.fromkeys(batch[resolved].tolist(), within_limit))
    passed = (
        results[i] if i in results else _is_within_distance(*pair, max_edits[i])
        for i, pair in enumerate(stripped)
    )
    return np.fromiter(passed, bool, len(pairs))


def max_allowed_edits(length: int, min_similarity: float) -> int:
    """Return the maximum edit distance between similar lines, given the longer one's ``length``."""
    return int(round((1 - min_similarity) * length, 6))


def at_most(first: str, second: str, limit: int) -> int:
    """Return a fast upper bound on the edit distance by splitting at shared substrings.

    The bound is not refined once it exceeds ``limit``.
    """
    short, long = _strip_common_affixes(first, second)
    split = len(short) // 2
    length_diff = len(long) - len(short)
    if len(short) <= 2 * _ANCHOR_LENGTH or length_diff > limit:
        return len(long)
    anchor = short[split : split + _ANCHOR_LENGTH]
    anchor_pos = long.find(
        anchor, split - _ANCHOR_LENGTH, split + length_diff + 2 * _ANCHOR_LENGTH
    )
    long_split = anchor_pos if anchor_pos >= 0 else split + length_diff // 2
    prefix_bound = at_most(short[:split], long[:long_split], limit)
    return prefix_bound + at_most(
        short[split:], long[long_split:], limit - prefix_bound
    )


def bounded_edit_distance(first: str, second: str, limit: int) -> int:
    """Return the edit distance if it is within ``limit``, otherwise a lower bound above ``limit``.

    Uses Myers' bit-parallel algorithm (1999), which stores a column of the DP table as two bit
    vectors of positive and negative vertical deltas (``vp``, ``vn``). The diagonal ending in the
    final distance is non-decreasing, so each of its cells is a lower bound.
    """
    short, long = _strip_common_affixes(first, second)
    char_masks: dict[str, int] = defaultdict(int)
    for position, character in enumerate(long):
        char_masks[character] |= 1 << position
    column_mask = (1 << len(long)) - 1
    vp = column_mask
    vn = 0
    processed = 0
    bound = len(long) - len(short)
    while processed < len(short) and bound <= limit:
        for character in short[processed : processed + _WINDOW_LENGTH]:
            matches = char_masks[character] | vn
            d0 = (((matches & vp) + vp) ^ vp) | matches
            hp = (vn | ((d0 | vp) ^ column_mask)) << 1 | 1
            hn = (vp & d0) << 1
            vp = (hn | ((d0 | hp) ^ column_mask)) & column_mask
            vn = hp & d0 & column_mask
        processed = min(processed + _WINDOW_LENGTH, len(short))
        prefix_mask = column_mask >> (len(short) - processed)
        bound = (
            processed + (vp & prefix_mask).bit_count() - (vn & prefix_mask).bit_count()
        )
    return bound


def _is_within_distance(first: str, second: str, max_edits: int) -> bool:
    if abs(len(first) - len(second)) > max_edits:
        return False
    return (
        at_most(first, second, max_edits) <= max_edits
        or bounded_edit_distance(first, second, max_edits) <= max_edits
    )


def _side_by_side(
    short_lines: Sequence[str], long_lines: Sequence[str], max_edits: np.ndarray
) -> Iterator[tuple[np.ndarray, bool]]:
    """Run Myers' algorithm on a batch, yielding pair indices and whether they are within limits.

    Each column is split into 64-row blocks, each one step behind the block above it. Outside the
    diagonal band reachable within ``max_edits`` (Ukkonen, 1985) every step counts as an edit,
    which only inflates distances that already exceed the limit. Both lines of a pair get the same
    padding, which does not affect the distance.
    """
    width = max(map(len, short_lines))
    length_diff = np.array(
        [len(long) - len(short) for short, long in zip(short_lines, long_lines)]
    )
    upper_band = int((max_edits - length_diff).max()) // 2
    lower_band = int((max_edits + length_diff).max()) // 2
    num_blocks = (width + int(length_diff.max())) // 64 + 1
    mask_indices, char_masks = _places(short_lines, long_lines, width, num_blocks)
    block_ids = np.arange(num_blocks)[:, None]
    shape = (num_blocks, len(long_lines))
    vp, vn = ~np.zeros(shape, np.uint64), np.zeros(shape, np.uint64)
    hp_carry = np.ones((num_blocks + 1, len(long_lines)), np.uint64)
    hn_carry = np.zeros_like(hp_carry)
    pair_ids = np.arange(len(long_lines))

    def sum_vertical_deltas(num_rows: np.ndarray) -> np.ndarray:
        unused_bits = np.clip(64 * (block_ids + 1) - num_rows, 0, 64).astype(np.uint64)
        positive, negative = (
            np.bitwise_count(bits << unused_bits).sum(0, np.int64) for bits in (vp, vn)
        )
        return positive - negative

    for step in range(1, width + num_blocks):
        start = max(0, step - width, (step - upper_band) // 65)
        end = min(num_blocks, step, (step + lower_band) // 65 + 1)
        band = slice(start, end)
        next_blocks = slice(start + 1, end + 1)
        band_vp = vp[band]
        band_vn = vn[band]
        hp_in = hp_carry[band]
        hn_in = hn_carry[band]
        matches = char_masks.take(
            block_ids[band] + mask_indices[step - end : step - start][::-1]
        )
        matches |= band_vn | hn_in
        d0 = (((matches & band_vp) + band_vp) ^ band_vp) | matches
        hp, hn = band_vn | ~(d0 | band_vp), band_vp & d0
        hp_shifted = (hp + hp) | hp_in
        np.bitwise_or((hn + hn) | hn_in, ~(d0 | hp_shifted), out=band_vp)
        np.bitwise_and(hp_shifted, d0, out=band_vn)
        np.right_shift(hp, _LAST_ROW, out=hp_carry[next_blocks])
        np.right_shift(hn, _LAST_ROW, out=hn_carry[next_blocks])
        hp_in[:1], hn_in[:1] = 1, 0
        if step % _STEPS or step >= width:
            continue
        # Lower bound from ``bounded_edit_distance``, minus two per step the diagonal's block lags.
        active = (
            step
            + sum_vertical_deltas(step + length_diff)
            - 2 * ((step + length_diff) // 64)
            <= max_edits
        )
        if active.mean() < 0.85:
            yield pair_ids[~active], False
            if active.sum() <= _LAST_PAIRS:
                return
            pair_ids = pair_ids[active]
            length_diff = length_diff[active]
            max_edits = max_edits[active]
            mask_indices, vp, vn, hp_carry, hn_carry = (
                arr.compress(active, 1)
                for arr in (mask_indices, vp, vn, hp_carry, hn_carry)
            )
    within_limit = width + sum_vertical_deltas(width + length_diff) <= max_edits
    yield pair_ids[within_limit], True
    yield pair_ids[~within_limit], False


def _places(
    short_lines: Sequence[str], long_lines: Sequence[str], width: int, num_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return mask indices (one column per short line) and the match bitmasks they point to.

    A character's index is the start of consecutive masks, one per block, that mark where it
    occurs in the long line.
    """
    padded = (
        a.ljust(width, "\0") + b.ljust(64 * num_blocks, "\0")
        for a, b in zip(short_lines, long_lines)
    )
    codes = np.frombuffer(
        b"".join(pair.encode("utf-32-le") for pair in padded), np.int32
    )
    mask_indices = _compact_char_codes(codes.reshape(len(long_lines), -1)).T.astype(
        np.intp, order="C"
    )
    mask_indices *= num_blocks
    char_masks = np.zeros(mask_indices.max() + num_blocks, np.uint64)
    long_indices = mask_indices[width:].reshape(num_blocks, 64, -1)
    long_indices += np.arange(num_blocks)[:, None, None]
    for row in range(64):
        np.add.at(char_masks, long_indices[:, row].ravel(), np.uint64(1 << row))
    return mask_indices[:width], char_masks


def _compact_char_codes(codes: np.ndarray) -> np.ndarray:
    """Map character codes to small integer ids that are unique per (row, character)."""
    char_ids = codes + _ASCII_SIZE * np.arange(len(codes), dtype=np.int32)[:, None]
    non_ascii = np.flatnonzero(codes >= _ASCII_SIZE)
    encoded = pa.array(
        (non_ascii // codes.shape[1] << 32) + codes.take(non_ascii)
    ).dictionary_encode()
    char_ids.put(non_ascii, _ASCII_SIZE * len(codes) + encoded.indices.to_numpy())
    return char_ids


def _strip_common_affixes(first: str, second: str) -> list[str]:
    """Return both strings without their common prefix and suffix, shorter first."""
    for _ in ("start", "end"):
        prefix_length = (
            _common_prefix_length(first, second) if first[:1] == second[:1] else 0
        )
        first = first[prefix_length:][::-1]
        second = second[prefix_length:][::-1]
    return sorted((first, second), key=len)


def _common_prefix_length(first: str, second: str) -> int:
    sizes = range(1, min(len(first), len(second)) + 1)
    return bisect_left(sizes, True, key=lambda size: first[:size] != second[:size])
