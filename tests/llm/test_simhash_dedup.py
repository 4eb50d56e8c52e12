from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.buckets import compare_in_tiles
from tallyhouse.llm.kernels.simhash import find_near_pairs, compute_shingle_fingerprints
from tallyhouse.llm.simhash_dedup import replicate_to_anchors, simhash_groups
from tests.llm.corpus import DOCS_SCHEMA, random_text, reference_connected_components
from tests.results import rows


def reference_simhash(text: str | None, width: int = 4) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    starts = range(max(len(words) - width + 1, 1)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + width]).encode(), 42)
        for n in starts
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aAÉé \t\n\x0b\x1f\xa0\0😀", max_size=30)),
    st.integers(1, 5),
)
def test_fingerprints_match_reference_implementation(texts, width):
    actual = compute_shingle_fingerprints(pa.array(texts, pa.string()), width)
    assert actual.tolist() == [reference_simhash(text, width) for text in texts]


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4, 5])
def test_near_fingerprints_share_an_anchor_where_one_is_resident(
    frame, chance, max_distance
):
    def random_near_pair() -> tuple[int, int]:
        bits = chance.getrandbits(64)
        flips = chance.sample(range(64), max_distance)
        return to_signed_int64(bits), to_signed_int64(
            bits ^ sum(1 << flip for flip in flips)
        )

    pairs = [random_near_pair() for _ in range(300)]
    fingerprints_df = frame(
        "fingerprint long", [(fp,) for pair in pairs for fp in pair]
    )
    resident_anchors, anchors = (
        {fp: set() for pair in pairs for fp in pair} for _ in range(2)
    )
    for anchor, is_resident, fingerprint in rows(
        replicate_to_anchors(fingerprints_df, max_distance)
    ):
        anchors[fingerprint].add(anchor)
        resident_anchors[fingerprint] |= {anchor} if is_resident else set()
    assert all(
        resident_anchors[a] & anchors[b] or resident_anchors[b] & anchors[a]
        for a, b in pairs
    )


def test_skewed_bucket_is_split_into_bounded_tiles_without_losing_pairs(
    frame, as_if_large
):
    def emit_compared_pairs(batch: pa.RecordBatch) -> pa.RecordBatch:
        fingerprints = batch["fingerprint"].to_pylist()
        tile_ids = batch["tile"].to_pylist()
        pairs = [pair for chunk in find_near_pairs(batch, 64) for pair in zip(*chunk)]
        pair_rows = [
            {
                "a": fingerprints[a],
                "b": fingerprints[b],
                "size": tile_ids.count(tile_ids[a]),
            }
            for a, b in pairs
        ]
        return pa.RecordBatch.from_pylist(
            pair_rows, pa.schema(dict.fromkeys(["a", "b", "size"], "i8"))
        )

    records = [(7, n < 40, n) for n in range(120)] + [(8, True, 200), (8, False, 201)]
    entries_df = frame("bucket long, resident boolean, fingerprint long", records)
    compared_pairs = rows(
        compare_in_tiles(
            entries_df, emit_compared_pairs, "a long, b long, size long", tile_rows=10
        )
    )
    expected_pairs = {(a, b) for a, b in combinations(range(120), 2) if a < 40} | {
        (200, 201)
    }
    assert {
        (min(a, b), max(a, b)) for a, b, _ in compared_pairs if a != b
    } == expected_pairs
    assert max(size for *_, size in compared_pairs) <= 40


def test_groups_match_brute_force(frame, chance, either_size):
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE",
        "é",
        "É",
        "same " * 3_000,
        random_text(chance, 20_000),
    ]
    for num_variants in (3, 5, 80):
        words = random_text(chance, 300).split()
        for _ in range(num_variants):
            words[chance.randrange(300)] = random_text(chance, 1)
            texts += [" ".join(words)] * chance.choice([1, 1, 2])
    chance.shuffle(texts)

    fingerprints = [reference_simhash(text) for text in texts]
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    roots = reference_connected_components(ids, edges)
    assert {hamming_distance(fingerprints[a], fingerprints[b]) for a, b in edges} == {
        0,
        1,
        2,
        3,
        4,
    }
    assert max(Counter(roots.values()).values()) > 5

    groups_df = simhash_groups(frame(DOCS_SCHEMA, list(enumerate(texts))), tile_rows=2)
    assert rows(groups_df) == [
        (n, fingerprints[n], roots[n], roots[n] == n) for n in ids
    ]


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(frame):
    records = [(None, "a", 1), (3, "A", 1), (3, "A", 1), (None, "b", 1)]
    groups_df = simhash_groups(frame(f"{DOCS_SCHEMA}, fingerprint int", records)).drop(
        "fingerprint"
    )
    assert rows(groups_df) == [
        (None, None, True),
        (None, 3, False),
        (3, 3, True),
        (3, 3, True),
    ]


def test_empty_input_returns_no_rows(frame):
    assert rows(simhash_groups(frame(DOCS_SCHEMA, []))) == []
