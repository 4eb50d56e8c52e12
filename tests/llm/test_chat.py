"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.chat import audit_chats, format_chats, decode_chats
from tallyhouse.llm.chat_template import Turn, parse
from tests.llm.corpus import random_text
from tests.results import rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ("user", "assistant")

ADVERSARIAL_FRAGMENTS = st.lists(
    st.sampled_from(["\\", "#", "###", "</turn>", "</tu", ":", " ", "\n", "h", "é"])
)


def make_conversation(conv_id: int | None, *texts: str) -> list[tuple]:
    return [(conv_id, n, ROLES[n % 2], text) for n, text in enumerate(texts)]


def expected_digests(conv_id: int | None, turns: list[tuple[str, str]]) -> tuple:
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    formatted_len = sum(
        len(segment) for turn in turns for segment in Turn(*turn).segments()
    )
    return (
        conv_id,
        len(turns),
        sha256(transcript),
        len(loss_text),
        sha256(loss_text),
        formatted_len,
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.builds(
            Turn, ADVERSARIAL_FRAGMENTS.map("".join), ADVERSARIAL_FRAGMENTS.map("".join)
        )
    )
)
def test_content_cannot_inject_turn_delimiters(turns):
    formatted = "".join(segment for turn in turns for segment in turn.segments())
    assert parse(formatted) == turns
    assert formatted.count("###") == formatted.count("</turn>") == len(turns)


def test_tree_deduplicates_shared_turns_and_preserves_token_context(frame, codec):
    chats = {
        1: ("Q", "A", "R", "X"),
        2: ("Q", "A", "R", "Y"),
        3: ("Q", "B"),
        4: ("Q", "A"),
    }
    records = [
        row
        for conv_id, texts in chats.items()
        for row in make_conversation(conv_id, *texts)
    ]
    trees = format_chats(
        frame(TURNS_SCHEMA, records[::-1] + make_conversation(5, "other", "A")), codec
    ).collect()
    assert sorted(len(tree.nodes) for tree in trees) == [2, 6]
    tree = max(trees, key=lambda row: len(row.nodes))

    def decode_tokens(indices: list[int]) -> str:
        ids = pa.array([[tree.token_ids[i] for i in indices]], pa.list_(pa.int32()))
        return codec.decode(ids, whole=False)[0].as_py().decode()

    for key, leaf in tree.conversations:
        node = tree.nodes[leaf]
        path_indices = [
            i for span in [*node.ancestors, node] for i in range(span.start, span.end)
        ]
        turns = (
            f"### {role}: {text}</turn>\n"
            for *_, role, text in make_conversation(0, *chats[key.conv_id])
        )
        assert decode_tokens(path_indices) == "".join(turns)
        assert [tree.position_ids[i] for i in path_indices] == list(
            range(len(path_indices))
        )
    weights = {
        decode_tokens([i]): weight
        for i, weight in enumerate(tree.loss_weights)
        if weight
    }
    assert weights == {"A": 3, "B": 1, "X": 1, "Y": 1}
    assert [node.start for node in tree.nodes] == [0] + [
        node.end for node in tree.nodes[:-1]
    ]

    branch = []
    for index, node in enumerate(tree.nodes):
        branch = [*branch[: branch.index(node.parent) + 1], index] if index else [0]


def test_common_prefix_is_distributed_across_bounded_sequences(
    frame, codec, chance, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    chats = [
        make_conversation(n, "Hello", random_text(chance, 5) if n % 2 else "Hi")
        for n in range(600)
    ]
    trees_df = format_chats(frame(TURNS_SCHEMA, sum(chats, [])), codec, max_tokens=100)
    sizes_df = trees_df.selectExpr(
        "size(token_ids)", "size(conversations)", "spark_partition_id()"
    )
    token_counts, chat_counts, partition_ids = zip(*rows(sizes_df))
    assert (
        max(token_counts) <= 100 and max(chat_counts) <= 100 and len(token_counts) < 150
    )
    assert len(set(partition_ids)) > 4
    expected = [
        expected_digests(n, [row[2:] for row in turns]) for n, turns in enumerate(chats)
    ]
    assert rows(audit_chats(trees_df, codec)) == expected


def test_few_long_conversations_with_common_prefix_span_partitions(
    frame, codec, chance, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    records = [
        row
        for n in range(40)
        for row in make_conversation(n, "Hello", random_text(chance, 60))
    ]
    trees_df = format_chats(frame(TURNS_SCHEMA, records), codec, max_tokens=500)
    assert len(set(rows(trees_df.selectExpr("spark_partition_id()")))) > 4


def test_first_turn_is_shared_when_turn_numbers_tie(frame, codec):
    records = (
        [(1, 0, "user", text) for text in "dcab"]
        + make_conversation(2, "a", "x")
        + make_conversation(3, "b", "y")
    )
    records += [(None, None, "user", "a"), (4, 70, "user", "a"), (4, None, "user", "A")]
    trees_df = format_chats(frame(TURNS_SCHEMA, records), codec).select(
        "conversations.key.conv_id"
    )
    assert sorted((set(ids) for (ids,) in trees_df.collect()), key=len) == [
        {3},
        {None, 1, 2, 4},
    ]


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_groups_turns_in_one_shuffle(
    spark, frame, codec, configure, tmp_path, broadcast_rows
):
    configure(
        {
            "llm.broadcastRows": broadcast_rows,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    records = [
        row
        for n in range(20)
        for row in make_conversation(n, f"question {max(n, 4)}", f"answer {n}")
    ]
    frame(TURNS_SCHEMA, records).write.parquet(str(tmp_path / "turns"))
    trees_df = format_chats(spark.read.parquet(str(tmp_path / "turns")), codec)
    assert sorted(len(tree.conversations) for tree in trees_df.collect()) == [
        1
    ] * 15 + [5]

    plan = (
        trees_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert len(re.findall(r"FileScan parquet \[[^]]*text#", plan)) == 1
    # Unless it is broadcast, the shared-prefix lookup is shuffled for each side of the union.
    assert plan.count("- Exchange hashpartitioning") == (1 if broadcast_rows else 3)


def test_conversation_over_max_turns_is_split_into_parts(frame, codec, as_if_large):
    records = (
        make_conversation(None, *map(str, range(25)))
        + [(None, None, "user", "again")] * 9
    )
    trees_df = format_chats(frame(TURNS_SCHEMA, records), codec, max_turns=4)
    assert (
        max(len(turns) for (turns,) in rows(decode_chats(trees_df, codec), "turns"))
        == 4
    )
    assert rows(audit_chats(trees_df, codec)) == [
        expected_digests(None, [row[2:] for row in records])
    ]


def test_later_parts_continue_position_ids_and_link_to_previous_part(
    frame, codec, as_if_large
):
    turns = make_conversation(None, *"QA" * 5)
    sparse_turns = [
        (1, 100 * n if n < 9 else None, *message) for _, n, *message in turns
    ]
    (unsplit_tree,) = format_chats(frame(TURNS_SCHEMA, turns), codec).collect()
    trees_df = format_chats(
        frame(TURNS_SCHEMA, turns + sparse_turns + make_conversation(2, "Q", "B")),
        codec,
        max_turns=4,
    )
    parts = {
        key: (tree, leaf)
        for tree in trees_df.collect()
        for key, leaf in tree.conversations
    }

    def rebuild_context(key: tuple | None) -> list[tuple[int, int]]:
        if key is None:
            return []
        tree, leaf = parts[key]
        node = tree.nodes[leaf]
        path_indices = [
            i for span in [*node.ancestors, node] for i in range(span.start, span.end)
        ]
        return rebuild_context(tree.previous) + [
            (tree.position_ids[i], tree.token_ids[i]) for i in path_indices
        ]

    for last_key in ((None, 2, 0, False), (1, None, 0, False)):
        assert rebuild_context(last_key) == list(enumerate(unsplit_tree.token_ids))


def test_handles_edge_case_rows(frame, codec, chance):
    long_text = random_text(chance, 30_000, "cc")
    records = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        (1, 5, "assistant", "▁ </turn>\\"),
    ]
    records += [
        (1, 5, "user", "b"),
        (1, -1, None, None),
        (2, 0, "assistant", long_text),
    ]
    turns_df = frame(
        f"{TURNS_SCHEMA}, section int, count int",
        [(*record, 0, 0) for record in records],
    )
    ordered_turns = [
        ("", ""),
        ("assistant", "▁ </turn>\\"),
        *[("user", "b")] * 2,
        ("user", "last"),
    ]
    expected = [
        expected_digests(1, ordered_turns),
        expected_digests(2, [("assistant", long_text)]),
    ]
    assert rows(audit_chats(format_chats(turns_df, codec), codec)) == expected


def test_handles_empty_input(frame, codec):
    assert rows(audit_chats(format_chats(frame(TURNS_SCHEMA, []), codec), codec)) == []
