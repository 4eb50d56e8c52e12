from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    md5_bytes,
)
from tests.llm.corpus import DOCS_SCHEMA
from tests.results import rows

LONG_TEXT = "word " * 200_000
TEXTS = [
    "ab",
    "ab",
    "ba",
    "ba",
    "ba",
    "AB",
    "ab ",
    "é",
    "é",
    None,
    "",
    LONG_TEXT,
    LONG_TEXT,
    LONG_TEXT + "!",
]


@pytest.mark.parametrize(
    "content_hash", [md5_bytes, F.length], ids=["md5", "colliding"]
)
def test_groups_only_byte_identical_texts(frame, either_size, content_hash):
    def build_expected_row(doc_id: int) -> tuple:
        group = [
            n for n, text in enumerate(TEXTS) if (text or "") == (TEXTS[doc_id] or "")
        ]
        return doc_id, group[0], len(group), doc_id == group[0]

    result = find_exact_duplicates(
        frame(DOCS_SCHEMA, list(enumerate(TEXTS))), content_hash=content_hash
    )
    assert rows(result) == [build_expected_row(doc_id) for doc_id in range(len(TEXTS))]


def test_null_ids_duplicate_rows_and_column_name_collisions(frame):
    records = [
        (None, "a", 0, 0),
        (1, "a", 0, 0),
        (2, "a", 0, 0),
        (2, "a", 0, 0),
        (None, "b", 7, 0),
    ]
    docs = frame(f"{DOCS_SCHEMA}, hash int, kept int", records)
    assert rows(find_exact_duplicates(docs, keep="largest", carry=["hash"])) == [
        (None, None, 1, True, 7),
        (None, 2, 4, False, 0),
        (1, 2, 4, False, 0),
        (2, 2, 4, True, 0),
        (2, 2, 4, True, 0),
    ]


def test_dedup_keeps_one_full_row_per_text(frame, either_size):
    records = [
        (1, "a", "x"),
        (1, "a", "x"),
        (2, "a", "y"),
        (2, "b", "z"),
        (None, "c", None),
    ]
    deduped_df = drop_exact_duplicates(
        frame(f"{DOCS_SCHEMA}, doc_id_text string", records)
    )
    assert rows(deduped_df) == [(None, "c", None), (1, "a", "x"), (2, "b", "z")]


def test_empty_input(frame):
    assert rows(find_exact_duplicates(frame(DOCS_SCHEMA, []))) == []


@pytest.mark.parametrize("keep, best", [("smallest", min), ("largest", max)])
def test_dedup_keeps_distinct_texts_on_hash_collision(
    frame, chance, either_size, keep, best
):
    records = [
        (n, chance.choice(["ab", "ba", "Ab", "é", "abc", "x" * n]))
        for n in range(4, 60)
    ]
    deduped_df = drop_exact_duplicates(
        frame(DOCS_SCHEMA, records), keep=keep, content_hash=F.length
    )
    expected = {
        best(record for record in records if record[1] == text) for _, text in records
    }
    assert rows(deduped_df) == sorted(expected)


def test_retained_row_is_unchanged_and_independent_of_input_order(frame, either_size):
    records = [
        (1, None, "b"),
        (1, None, "a"),
        (2, "", "c"),
        (3, "x", "e"),
        (3, "x", "d"),
    ]
    for input_records in (records, records[::-1]):
        deduped_df = drop_exact_duplicates(
            frame(f"{DOCS_SCHEMA}, row string", input_records)
        )
        assert rows(deduped_df) == [(1, None, "a"), (3, "x", "d")]


def test_dedup_shuffles_large_table_once(frame, as_if_large, capsys):
    drop_exact_duplicates(
        frame(DOCS_SCHEMA, [(n, str(n % 3)) for n in range(9)])
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Partial" in plan.partition("Exchange")[2]
