from __future__ import annotations

import re
import sys
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import line_buckets, line_dedup
from tallyhouse.llm.kernels.arrays import list_array
from tallyhouse.llm.kernels.edits import (
    bounded_edit_distance,
    at_most,
    is_similar,
    are_similar,
)
from tallyhouse.llm.kernels.line_keys import compute_band_keys, compute_subsequence_keys
from tallyhouse.llm.kernels.simhash import compute_gram_fingerprints, hash_grams
from tallyhouse.llm.kernels.text import split_lines
from tallyhouse.llm.kernels.text import words as words_of
from tallyhouse.llm.line_buckets import (
    PACKED_SCHEMA,
    find_shared_buckets,
    connect_buckets,
    pack_entries,
    shared_buckets,
)
from tallyhouse.llm.line_dedup import (
    GRAM_BYTES,
    block_masks,
    dedup_lines,
    normalize_lines,
)
from tests.disk import (
    measure_peak_shuffle_bytes,
    shuffle_files,
    stored_tables,
    wait_for,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    edit_distance,
    random_text,
    reference_connected_components,
)
from tests.results import rows


@settings(deadline=None, database=None, max_examples=400)
@given(st.text("abж", max_size=80), st.text("abж", max_size=80), st.integers(0, 10))
def test_similarity_matches_reference_edit_distance(first, second, tenths):
    expected = 10 * edit_distance(first, second) <= (10 - tenths) * max(
        len(first), len(second)
    )
    assert is_similar(first, second, tenths / 10) == expected


@settings(deadline=None, database=None, max_examples=400)
@given(st.text("abж", max_size=80), st.text("abж", max_size=80), st.integers(0, 40))
def test_edit_distance_bounds_hold_for_any_limit(first, second, limit):
    distance = edit_distance(first, second)
    assert (
        min(distance, limit + 1)
        <= bounded_edit_distance(first, second, limit)
        <= distance
    )
    assert distance <= at_most(first, second, limit)


@pytest.mark.parametrize("min_similarity", [0.5, 0.8, 1])
def test_vectorized_similarity_matches_scalar(chance, min_similarity):
    def apply_random_edits(line: str) -> str:
        rate = chance.random()
        return "".join(
            chance.choice(["", "a", "жb"]) if chance.random() < rate else char
            for char in line
        )

    lines = [
        "".join(chance.choices("abàж\0", k=chance.randrange(300))) for _ in range(2_000)
    ]
    pairs = [(line, apply_random_edits(line)) for line in lines] + [
        ("a", "a"),
        ("", "ab"),
    ] * 50
    expected = [is_similar(*pair, min_similarity) for pair in pairs]
    assert are_similar(pairs, min_similarity).tolist() == expected


@pytest.mark.parametrize("letters", ["ab c", "a\0\x7f"])
def test_vectorized_similarity_matches_reference_on_ascii(chance, letters):
    lines = [
        "".join(chance.choices(letters, k=chance.randrange(50, 80))) for _ in range(600)
    ]
    pairs = list(zip(lines[::2], lines[1::2]))
    expected = [20 * edit_distance(*pair) <= 11 * max(map(len, pair)) for pair in pairs]
    assert are_similar(pairs, 0.45).tolist() == expected and len(set(expected)) == 2


def test_non_ascii_pairs_avoid_scalar_fallback(chance):
    lines = ["".join(chance.choices("жирафслон語😀", k=200)) for _ in range(100)]
    pairs = [(line, f"я{line[1:-1]}я") for line in lines]
    with patch("tallyhouse.llm.kernels.edits.at_most", wraps=at_most) as scalar_spy:
        assert are_similar(pairs, 0.8).all()
    assert not scalar_spy.called


@pytest.mark.parametrize("length", [60, 130, 330, 700, 1500])
def test_similarity_at_band_and_edit_limit_boundaries(chance, length):
    def make_random_line(size: int) -> str:
        return "".join(chance.choices("abcdefghijklmnopqrstuvwxyzжя語", k=size))

    pairs = []
    for _ in range(40):
        line = make_random_line(length)
        edits = length // 5 + chance.randint(-2, 3)
        shift = edits // 2
        pairs += [
            (line, "#" * shift + line[:-shift]),
            (line, line[shift:] + "#" * shift),
            (line, line[edits - 1 : -1] + "#"),
            (line, "#" + line[1 : 1 - edits]),
            (line, "#" * (edits - 1) + line[edits - 1 : -1] + "#"),
            (line, make_random_line(length)),
        ]
    expected = [is_similar(*pair, 0.8) for pair in pairs]
    assert are_similar(pairs, 0.8).tolist() == expected and 50 < sum(expected) < 190


def test_near_duplicates_skip_edit_distance_computation(chance):
    def make_near_duplicate_pair(line: str) -> tuple[str, str]:
        words = line.split()
        for index in (0, *chance.sample(range(len(words)), 3), -1):
            words[index] = chance.choice(["", "ж語", f"{words[index]} and"])
        return line, " ".join(words)

    pairs = [make_near_duplicate_pair(random_text(chance, 80)) for _ in range(500)]
    with patch(
        "tallyhouse.llm.kernels.edits._side_by_side", return_value=[]
    ) as edit_distance_mock:
        assert are_similar(pairs, 0.8).all()
    assert not edit_distance_mock.called


@pytest.mark.parametrize("letters", ["a\0", "ab ж😀"])
def test_similarity_is_unaffected_by_adjacent_lines_in_batch(
    chance, monkeypatch, letters
):
    monkeypatch.setattr("tallyhouse.llm.kernels.edits._WALKED_CHARACTERS", 5_000)
    text = "".join(chance.choices(letters, k=7)) * 9
    lines = [text[chance.randrange(3) : chance.randrange(40)] for _ in range(2_000)]
    pairs = list(zip(lines[::2], lines[1::2]))
    expected = [5 * edit_distance(*pair) <= max(map(len, pair)) for pair in pairs]
    assert are_similar(pairs, 0.8).tolist() == expected and len(set(expected)) == 2


def test_very_long_lines_with_scattered_edits_are_similar(chance):
    words = random_text(chance, 100_000).split()
    edited = [word if chance.random() < 0.99 else "other" for word in words]
    assert is_similar(" ".join(words), " ".join(edited), 0.8)


def test_normalizes_lines_to_lowercase_words():
    lines = pa.array(["  «Élan»,\tVITAL—42!\r", "***", ""])
    assert normalize_lines(lines).cast(pa.string()).to_pylist() == [
        "élan vital 42",
        "",
        "",
    ]


def test_normalization_matches_word_tokenizer_for_all_code_points():
    code_points = [
        code for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    ]
    for chunk in np.split(code_points, [0x100, 0x400, 0x500, 0x3000, 0x10000]):
        lines = pa.array(
            [None, *(f"{char}A {char} {char}" for char in map(chr, chunk)), ""]
        )
        assert normalize_lines(lines) == pc.binary_join(
            list_array(*words_of(lines)), pa.scalar(b" ")
        )


def test_texts_split_at_every_line_feed():
    lines, offsets = split_lines(pa.array(["x\ny", "ж\n\nb\n", "", "\n", "c"])[1:])
    lines_by_text = list_array(lines.cast(pa.string()), offsets).to_pylist()
    assert lines_by_text == [["ж\n", "\n", "b\n", ""], [""], ["\n", ""], ["c"]]


def test_band_keys_match_when_minhashes_match(chance):
    lines = pa.array(["".join(chance.choices("ab", k=300)) for _ in range(1_000)])
    hashes, offsets = hash_grams(lines, GRAM_BYTES)
    multipliers = np.array(
        [xxhash.xxh32_intdigest(b"", seed) | 1 for seed in range(12)], np.uint32
    )
    minhashes = np.minimum.reduceat(
        hashes.astype(np.uint32)[:, None] * multipliers, offsets[:-1]
    )
    for band, keys in enumerate(compute_band_keys(lines, GRAM_BYTES, 4, 3)):
        signatures = list(map(tuple, minhashes[:, band::4]))
        assert (
            1
            < len(set(keys))
            == len(set(signatures))
            == len(set(zip(keys, signatures)))
            < len(lines)
        )


@pytest.mark.parametrize("key_blocks", [1, 2, 3])
def test_block_masks_tolerate_any_three_bit_flips(key_blocks):
    masks = block_masks(3, key_blocks).tolist()
    for bits in combinations([1 << bit for bit in range(64)], 3):
        assert any(not mask & sum(bits) for mask in masks)


@pytest.mark.parametrize(
    "layout", [{}, {"key_blocks": 2, "tile_rows": 3}], ids=["plain", "tiled"]
)
def test_matches_brute_force(frame, chance, request, layout):
    if layout:
        request.getfixturevalue("as_if_large")

    def add_typos(line: str) -> str:
        for index in chance.sample(range(len(line)), chance.randrange(3)):
            line = line[:index] + chance.choice("xyz") + line[index + 1 :]
        return line

    base_lines = [random_text(chance, 50, language) for language in ("aa", "bb", "cc")]
    lines = [add_typos(chance.choice(base_lines)) for _ in range(60)]
    lines += ["Read more!", "READ  MORE"] * 30
    lines += [random_text(chance, 10) for _ in range(40)] + ["", "---"] * 5
    # Lines with swapped halves have nearly the same n-grams but a large edit distance.
    halves = [
        (random_text(chance, 150), random_text(chance, 150, "bb")) for _ in range(5)
    ]
    lines += [f"{a} {b}" for a, b in halves] + [f"{b} {a}" for a, b in halves]
    chance.shuffle(lines)

    normalized = {
        n: " ".join(re.findall(r"\w+", line.lower())) for n, line in enumerate(lines)
    }
    fingerprints = [
        int(compute_gram_fingerprints(pa.array([line]), GRAM_BYTES)[0])
        for line in normalized.values()
    ]
    pairs = list(combinations([n for n in normalized if normalized[n]], 2))
    candidates = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= 3
    ]
    verified = [
        (a, b) for a, b in candidates if is_similar(normalized[a], normalized[b], 0.8)
    ]
    assert (
        len(verified) < len(candidates)
        and sum(normalized[a] != normalized[b] for a, b in verified) > 50
    )
    similar_pairs = [
        (a, b) for a, b in pairs if is_similar(normalized[a], normalized[b], 0.8)
    ]
    roots = reference_connected_components(normalized, similar_pairs)

    def build_expected_row(doc_id: int) -> tuple:
        line_ids = range(6 * doc_id, 6 * doc_id + 6)
        text = "\n".join(lines[n] for n in line_ids if roots[n] == n)
        return doc_id, text, 6, tuple(n % 6 for n in line_ids if roots[n] != n)

    docs = frame(
        DOCS_SCHEMA, [(n, "\n".join(lines[6 * n : 6 * n + 6])) for n in range(30)]
    )
    assert rows(dedup_lines(docs, **layout)) == [
        build_expected_row(n) for n in range(30)
    ]


def test_removes_similar_lines_regardless_of_fingerprint_distance(frame, chance):
    def make_near_duplicate_pair(length: int) -> tuple[str, str]:
        words = random_text(chance, length, "bb").split()
        edit_indices = chance.sample(range(length), 1 + length // 25)
        edited = [
            random_text(chance, 1) if n in edit_indices else word
            for n, word in enumerate(words)
        ]
        return " ".join(words), " ".join(edited)

    pairs = [
        pair
        for pair in map(make_near_duplicate_pair, range(10, 130))
        if is_similar(*pair, 0.8)
    ]
    pairs += [("thing", "think"), ("жираф и слон", "жирак и стон")]
    docs = frame(DOCS_SCHEMA, list(enumerate(map("\n".join, pairs))))
    removed = [lines for _, lines in rows(dedup_lines(docs), "doc_id", "removed_lines")]
    assert set(removed) <= {(), (1,)} and removed[-2:] == [(1,), (1,)]
    assert removed.count((1,)) >= 0.95 * len(pairs) > 100


def test_all_similar_short_lines_share_a_key(chance):
    lines = ["".join(chance.choices("aж", k=chance.randint(1, 14))) for _ in range(400)]
    line_ids, keys = compute_subsequence_keys(pa.array(lines), 0.8)
    keys_by_line = {
        line: set(keys[line_ids == line_id]) for line_id, line in enumerate(lines)
    }
    similar_pairs = [
        pair for pair in combinations(keys_by_line, 2) if is_similar(*pair, 0.8)
    ]
    assert len(similar_pairs) > 500 and all(
        keys_by_line[a] & keys_by_line[b] for a, b in similar_pairs
    )


def test_short_anagrams_share_no_key():
    lines = ["abcde", "edcba", "badce", "abc", "bac", "ab", "ba", "a"]
    line_ids, keys = compute_subsequence_keys(pa.array(lines), 0.8)
    assert len(set(keys)) == len(set(zip(line_ids, keys))) and len(
        set(line_ids)
    ) == len(lines)


def test_deduplicates_buckets_with_identical_members(frame):
    members = [(1, 2)] * 30 + [(1, 2, 2, 3), (3, 4), (5, 5), (6,)]
    entries = np.array(
        [(tag, n << 32) for n, tags in enumerate(members) for tag in tags]
    )
    packed_df = frame(
        PACKED_SCHEMA,
        [tuple(row.values()) for row in pack_entries(*entries.T, 4).to_pylist()],
    )
    buckets_df = shared_buckets(find_shared_buckets(packed_df, 4))
    assert rows(buckets_df, "leader", "tag") == [(1, 2), (1, 2), (1, 3), (3, 4)]
    assert buckets_df.select("bucket").distinct().count() == 3


def test_keeps_only_first_occurrence_of_frequent_line(frame):
    records = [(n, "Read more\nREAD MORE!") for n in (*range(1_500, 0, -1), 1)]
    removed = rows(dedup_lines(frame(DOCS_SCHEMA, records)), "doc_id", "removed_lines")
    assert sorted(removed) == [(1, (1,))] * 2 + [(n, (0, 1)) for n in range(2, 1_501)]


def test_compares_bucket_members_even_if_dissimilar_to_leader(frame):
    texts = ["unlike", "abcde", "abcdx", "abcyx", "zbcyx", "unlike!"]
    lines = frame(
        "tag long, place long, line string",
        [(n, n, text) for n, text in enumerate(texts)],
    )
    buckets_df = shared_buckets(
        frame("tag long, bucket long", [(n, 0) for n in (0, 1, 2, 3, 5)])
    )
    roots = connect_buckets(
        buckets_df, lines, frame("node long, other long", [(4, 3)]), 0.8
    )
    assert rows(roots) == [(0, 0), (1, 1), (2, 1), (3, 1), (4, 1), (5, 0)]


def test_dissimilar_candidate_pairs_are_not_materialized(spark, frame, chance):
    texts = ["".join(chance.choices("abcdefgh", k=30)) for _ in range(200)]
    texts.append(texts[-1] + "x")
    lines = frame(
        "tag long, place long, line string",
        [(n, n, text) for n, text in enumerate(texts)],
    )
    buckets_df = shared_buckets(
        frame("tag long, bucket long", [(n, 0) for n in range(len(texts))])
    )
    tables_before = stored_tables(spark)
    roots = connect_buckets(buckets_df, lines, frame("node long, other long", []), 0.8)
    assert rows(roots) == [(199, 199), (200, 199)]
    row_counts = [
        spark.read.parquet(str(table)).count()
        for table in stored_tables(spark) - tables_before
    ]
    assert max(row_counts) <= len(texts)


@pytest.mark.parametrize("tile_rows", [512, 4], ids=["plain", "tiled"])
def test_batching_overlapping_buckets_preserves_components(
    frame, chance, monkeypatch, tile_rows
):
    monkeypatch.setattr(line_buckets, "WAVE_ROWS", 1)
    texts = ["".join(chance.choices("abcdefgh", k=60)) for _ in range(60)]
    texts += [text[:55] for text in texts] + [texts[0] + str(n) for n in range(20)]
    chance.shuffle(texts)
    bucket_sets = [set(chance.sample(range(16), 4)) for _ in texts]
    candidates = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if bucket_sets[a] & bucket_sets[b]
    ]
    similar_pairs = [
        (a, b) for a, b in candidates if is_similar(texts[a], texts[b], 0.8)
    ]

    lines = frame(
        "tag long, place long, line string",
        [(n, n, text) for n, text in enumerate(texts)],
    )
    entries = [
        (n, bucket) for n, buckets in enumerate(bucket_sets) for bucket in buckets
    ]
    buckets_df = shared_buckets(frame("tag long, bucket long", entries))
    roots = connect_buckets(
        buckets_df, lines, frame("node long, other long", []), 0.8, tile_rows
    )
    assert dict(rows(roots)) == reference_connected_components(
        {n for pair in similar_pairs for n in pair}, similar_pairs
    )


def test_batching_bands_reduces_peak_shuffle_with_same_result(
    spark, frame, chance, monkeypatch
):
    lines = [chance.randbytes(70).hex() for _ in range(5_000)] + ["thing"]
    lines += [f"{line[:60]} and {line[60:]}" for line in lines[:50]] + ["think"]
    docs = frame(DOCS_SCHEMA, list(enumerate(lines)))
    unbatched_df, unbatched_peak = measure_peak_shuffle_bytes(
        spark, lambda: dedup_lines(docs)
    )
    monkeypatch.setattr(line_dedup, "WAVE_BYTES", 1)
    batched_df, batched_peak = measure_peak_shuffle_bytes(
        spark, lambda: dedup_lines(docs)
    )
    assert batched_peak < unbatched_peak / 2
    assert (
        rows(batched_df) == rows(unbatched_df)
        and batched_df.filter("text = ''").count() == 51
    )


def test_only_duplicate_line_numbers_remain_on_disk(spark, frame):
    tables_before = stored_tables(spark)
    shuffles_before = shuffle_files(spark)
    result = dedup_lines(
        frame(DOCS_SCHEMA, [(1, "one thing\nmore"), (2, "one think\nless")])
    )
    assert len(stored_tables(spark) - tables_before) == 1
    assert wait_for(lambda: shuffle_files(spark) <= shuffles_before)
    assert rows(result, "text") == [("less",), ("one thing\nmore",)]


def test_edge_case_rows(frame, chance):
    long_line = random_text(chance, 50_000)
    many_lines = "\n".join(["again"] * 20_000)
    records = [
        (None, "a\nb"),
        (1, "b\nc\nc\n"),
        (1, "b\nc\nc\n"),
        (2, None),
        (3, ""),
        (4, "A!"),
    ]
    records += [(5, long_line), (6, long_line + " x"), (7, many_lines)]
    docs = frame(
        f"{DOCS_SCHEMA}, lines int, doc int", [(*record, 0, 0) for record in records]
    )
    assert rows(dedup_lines(docs)) == [
        (None, "a\nb", 2, ()),
        (1, "c\n", 4, (0, 2)),
        (1, "c\n", 4, (0, 2)),
        (2, None, 0, ()),
        (3, "", 1, ()),
        (4, "", 1, (0,)),
        (5, long_line, 1, ()),
        (6, "", 1, (0,)),
        (7, "again", 20_000, tuple(range(1, 20_000))),
    ]


def test_supports_string_ids_and_counts_lines_of_unchanged_documents(frame):
    docs = frame(
        "doc_id string, text string", [("b", "one\ntwo"), ("a", "\nжираф\n\nTwo\n")]
    )
    assert rows(dedup_lines(docs)) == [
        ("a", "\nжираф\n\nTwo\n", 5, ()),
        ("b", "one", 2, (1,)),
    ]


def test_empty_input(frame):
    assert rows(dedup_lines(frame(DOCS_SCHEMA, []))) == []
