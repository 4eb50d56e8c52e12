"""Convert Arrow strings to flat UTF-8 buffers, and tokenize and normalize them."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.kernels.arrays import lengths_to_offsets

# Character classes. Words consist of NUMBER and LETTER; NUMBER includes combining marks.
SPACE, SYMBOL, NUMBER, LETTER = range(4)
_CLASS_OF_CATEGORY = {"L": LETTER, "N": NUMBER, "M": NUMBER, "P": SYMBOL, "S": SYMBOL}

# Sentinel for a character whose UTF-8 length changes when lowercased.
_RESIZED = 0xFF


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with a total size up to ``limit``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and per-text offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``to_utf8_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character each byte belongs to. The input must be valid UTF-8."""
    ascii_table = bytes(_classify_char(codepoint) for codepoint in range(128)).ljust(
        256, b"\0"
    )
    classes = np.frombuffer(bytearray(data).translate(ascii_table), np.uint8)
    non_ascii = np.flatnonzero(data > 127)
    codepoints = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    encoded = pa.array(codepoints).dictionary_encode()
    class_lookup = np.array(
        [_classify_char(codepoint) for codepoint in encoded.dictionary.to_pylist()],
        np.uint8,
    )
    byte_widths = 2 + (codepoints > 0x7FF) + (codepoints > 0xFFFF)
    classes[non_ascii] = np.repeat(
        class_lookup[encoded.indices.to_numpy()], byte_widths
    )
    return classes


def words(texts: pa.Array, symbols: bool = False) -> tuple[pa.Array, np.ndarray]:
    """Split texts into lowercase words, returning the words as bytes and the per-text offsets.

    A word is a run of letters and numbers. With ``symbols``, runs of punctuation also count.
    """
    data, offsets = to_utf8_buffers(pc.utf8_lower(texts))
    classes = np.minimum(classify_bytes(data), NUMBER)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = classes[boundaries[:-1]] >= (SYMBOL if symbols else NUMBER)
    tokens = binary_array(data, boundaries).filter(is_token)
    return tokens, np.searchsorted(boundaries[:-1][is_token], offsets)


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lines as bytes, including trailing newlines, and the per-text offsets."""
    data, offsets = to_utf8_buffers(texts)
    newlines = np.flatnonzero(data == ord("\n"))
    lines = binary_array(data, np.sort(np.append(offsets, newlines + 1)))
    return lines, np.searchsorted(newlines, offsets) + np.arange(len(offsets))


def normalize_words(texts: pa.Array) -> pa.Array:
    """Return each text's ``words`` joined by single spaces, without materializing the tokens."""
    data, offsets = _fold_texts(texts)
    is_space = np.append(data == ord(" "), False)
    is_redundant = is_space.copy()
    is_redundant[1:] &= is_space[:-1]
    is_redundant[offsets] = is_space[offsets]
    offsets = offsets - np.searchsorted(np.flatnonzero(is_redundant), offsets)
    collapsed = binary_array(data[~is_redundant[:-1]], offsets).view(pa.string())
    return pc.ascii_rtrim(collapsed, " ").view(pa.binary())


def _fold_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``to_utf8_buffers``, but lowercase the text and replace non-word bytes with spaces."""
    data, offsets = to_utf8_buffers(texts)
    fold_cache = _get_fold_cache()
    non_ascii = np.flatnonzero(data > 127)
    codepoints = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    if len(misses := np.unique(codepoints[fold_cache.take(codepoints) == 0])):
        fold_cache[misses] = _lookup_folds(misses)
    replacements = fold_cache.take(codepoints).view(np.uint8)
    if _RESIZED in replacements:
        return _fold_texts(pc.utf8_lower(texts.cast(pa.string())))
    ascii_table = fold_cache[:256].astype(np.uint8).tobytes()
    folded = np.frombuffer(bytearray(data).translate(ascii_table), np.uint8)
    folded[non_ascii] = replacements[replacements > 0]
    return folded, offsets


@cache
def _get_fold_cache() -> np.ndarray:
    """Return the ``_lookup_folds`` cache by code point. Non-ASCII entries are zero until used."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    table[:128] = _lookup_folds(np.arange(128))
    return table


def _lookup_folds(codepoints: np.ndarray) -> np.ndarray:
    """Return each code point's replacement bytes (up to four), packed into a uint32."""
    characters = list(map(chr, codepoints.tolist()))
    replacements = []
    for character, lower in zip(characters, pc.utf8_lower(characters).to_pylist()):
        byte_width = len(character.encode())
        replacement = (
            lower.encode()
            if _classify_char(ord(lower)) >= NUMBER
            else b" " * byte_width
        )
        replacements.append(
            replacement if len(replacement) == byte_width else bytes([_RESIZED])
        )
    return np.array(replacements, "S4").view(np.uint32)


def _classify_char(codepoint: int) -> int:
    return _CLASS_OF_CATEGORY.get(unicodedata.category(chr(codepoint))[0], SPACE)
