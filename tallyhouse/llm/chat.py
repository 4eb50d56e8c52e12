"""Format conversations as prefix trees, so that shared leading turns are trained on only once.

Sorting conversations by their turn hashes puts them in depth-first tree order, so a task can pack
them in a single pass with a stack. Range partitioning spreads conversations with a hot prefix
across many tasks while keeping the most similar ones together.

Shared prefixes are identified up front from hashes. A conversation with no shared prefix forms its
own tree and is packed in the partition that aggregated it, so its text is shuffled only once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.chat_template import Turn, parse, unescape
from tallyhouse.llm.columns import sanitize_text
from tallyhouse.llm.joins import with_join_hint, join_lookup
from tallyhouse.llm.kernels.pieces import PieceCodec
from tallyhouse.llm.kernels.text import chunk_by_size
from tallyhouse.operators.skew import CountedFrame
from tallyhouse.storage.scratch import materialize

_CHUNK_BYTES = 1 << 21
_BYTES_PER_TOKEN = 4

Record = dict[str, Any]


def format_chats(
    turns_df: DataFrame,
    codec: PieceCodec,
    *,
    loss_role: str = "assistant",
    max_tokens: int = 8192,
    max_turns: int = 1024,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Build one training sequence per prefix tree of conversations with the same first turn.

    - ``token_ids``: the tokens of the tree's turns, each turn once, in depth-first order.
    - ``position_ids``: each token's position within the conversations that contain it.
    - ``loss_weights``: the number of those conversations for ``loss_role`` text, otherwise zero.
    - ``nodes``: each turn's token range (``start`` to ``end``), ``parent`` node, and the ranges of
      its ``ancestors``. A token attends to those ranges and causally within its own turn.
    - ``conversations``: each conversation's ``key`` and last node (``leaf``).
    - ``previous``: the key of the part that the sequence continues, if any. Its tokens also attend
      to that part's path and to everything before it.

    A tree that would exceed ``max_tokens`` continues in another sequence; a single conversation is
    never truncated. A conversation with more than ``max_turns`` turns has ``whole`` set to false
    and is split into parts, ordered by the key's ``section`` and ``part``. Each part after the
    first is its own sequence, with positions continuing from the end of the ``previous`` part.

    Turns are ordered by turn number, nulls last, with ties broken by role and text. Duplicate rows
    become repeated turns. A null role or text is treated as empty, and rows with a null id form one
    conversation. Other columns are ignored, and empty input returns an empty result.
    """
    sanitized_df = turns_df.select(
        F.col(id_col).alias("conv_id"),
        F.col(turn_col).alias("turn"),
        sanitize_text(role_col).alias("role"),
        sanitize_text(text_col).alias("text"),
    )
    turn_counts_df = sanitized_df.groupBy(_conversation_key()).count()
    long_conversations = CountedFrame.of(
        turn_counts_df.where(F.col("count") > max_turns), "long"
    )
    sectioned_df = _with_sections(sanitized_df, long_conversations, max_turns)
    shared_prefix_df = with_join_hint(
        _find_shared_prefix_sections(sectioned_df, _BYTES_PER_TOKEN * max_tokens)
    )
    paths_df = _build_paths(
        (
            sectioned_df.where("section.whole")
            if long_conversations.count
            else sectioned_df
        ),
        max_turns,
    )
    key_type = _get_column_type(paths_df, "key")
    paths_df = paths_df.withColumns(
        {"previous": F.lit(None).cast(key_type), "position": F.lit(0)}
    )
    if long_conversations.count:
        parts_df = _build_paths(sectioned_df.where("NOT section.whole"), max_turns)
        paths_df = paths_df.unionByName(_link_parts(parts_df, codec))
    paths_df = paths_df.join(shared_prefix_df, "section", "left")
    # Equal sort keys land in one partition, so only trees with a hot prefix can span partitions.
    first_turn_hash = F.col("path")[0]
    split_key = F.when(F.col("common"), F.struct("path", "key"))
    sorted_df = (
        paths_df.where("common IS NOT NULL")
        .repartitionByRange(first_turn_hash, split_key)
        .sortWithinPartitions(first_turn_hash, "path", "key")
        .unionByName(paths_df.where("common IS NULL"))
    )
    output_schema = StructType.fromDDL(
        "token_ids array<int>, position_ids array<int>, loss_weights array<int>, "
        "nodes array<struct<start: int, end: int, parent: int, "
        "ancestors: array<struct<start: int, end: int>>>>, "
        f"conversations array<struct<key: {key_type}, leaf: int>>, previous {key_type}"
    )
    arrow_schema = to_arrow_schema(output_schema)

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = _build_trees(_tokenize_turns(batches, codec, loss_role), max_tokens)
        return _batch_records(
            ((tree.record(), tree.bytes) for tree in trees), arrow_schema
        )

    return sorted_df.select("key", "previous", "position", "turns", "bytes").mapInArrow(
        pack_batches, output_schema
    )


def decode_chats(trees_df: DataFrame, codec: PieceCodec) -> DataFrame:
    """Decode each conversation from the sequences alone, using its last token's attention context.

    Returns its ``key``, the ``formatted`` text, the ``turns`` parsed from that text, and the
    unescaped ``loss_text`` of the tokens with a nonzero loss weight.
    """
    key_type = _get_column_type(trees_df.select(F.inline("conversations")), "key")
    output_schema = StructType.fromDDL(
        f"key {key_type}, formatted string, turns array<struct<role: string, text: string>>, "
        "loss_text string"
    )
    arrow_schema = to_arrow_schema(output_schema)

    def decode_tree(tree: pa.StructScalar) -> Iterator[tuple[Record, int]]:
        token_ids, weights = (
            tree[name].values.to_numpy() for name in ("token_ids", "loss_weights")
        )
        for leaf, conversations in groupby(
            tree["conversations"].as_py(), itemgetter("leaf")
        ):
            node = tree["nodes"][leaf].as_py()
            attended = np.concatenate(
                [
                    np.arange(span["start"], span["end"])
                    for span in [*node["ancestors"], node]
                ]
            )
            token_lists = pa.array(
                [token_ids[attended], token_ids[attended[weights[attended] > 0]]],
                pa.list_(pa.int32()),
            )
            formatted, loss_text = (
                codec.decode(token_lists, whole=False).cast(pa.string()).to_pylist()
            )
            decoded = {
                "formatted": formatted,
                "turns": parse(formatted),
                "loss_text": unescape(loss_text),
            }
            for conversation in conversations:
                yield {"key": conversation["key"], **decoded}, 3 * len(formatted)

    def unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = (tree for batch in batches for tree in batch.to_struct_array())
        return _batch_records(
            (sized_record for tree in trees for sized_record in decode_tree(tree)),
            arrow_schema,
        )

    projected_df = trees_df.select(
        "token_ids", "loss_weights", "nodes", "conversations"
    )
    return projected_df.mapInArrow(unpack_batches, output_schema)


def audit_chats(trees_df: DataFrame, codec: PieceCodec) -> DataFrame:
    """Compute sizes and digests of each decoded conversation, to reconcile against the source.

    ``turns_sha256`` covers each turn's role, newline, text and newline, and ``loss_sha256`` covers
    the text under the loss mask. Sizes are in code points. Text is shuffled only for multi-part
    conversations, and is streamed through the digests in order.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    transcript = F.array_join(lines, "")
    is_whole = F.col("key.whole")
    parts_df = decode_chats(trees_df, codec).select(
        "key.*",
        F.size("turns").alias("n_turns"),
        F.length("loss_text").alias("loss_chars"),
        F.length("formatted").alias("formatted_chars"),
        F.when(is_whole, F.sha2(transcript, 256)).alias("turns_sha256"),
        F.when(is_whole, F.sha2("loss_text", 256)).alias("loss_sha256"),
        F.when(~is_whole, transcript).alias("transcript"),
        F.when(~is_whole, F.col("loss_text")).alias("loss_text"),
    )
    output_schema = StructType.fromDDL(
        f"conv_id {_get_column_type(parts_df, 'conv_id')}, n_turns long, turns_sha256 string, "
        "loss_chars long, loss_sha256 string, formatted_chars long"
    )
    arrow_schema = to_arrow_schema(output_schema)

    def digest_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        digests = (
            _compute_digests(*group) for group in groupby(rows, itemgetter("conv_id"))
        )
        return _batch_records(((record, 200) for record in digests), arrow_schema)

    return (
        parts_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_last("section"), "part")
        .mapInArrow(digest_batches, output_schema)
    )


@dataclass
class _Node:
    turn: Turn
    ids: np.ndarray
    loss: slice
    index: int = 0
    parent: int | None = None
    start: int = 0
    position: int = 0
    ancestors: tuple[tuple[int, int], ...] = ()
    conversations: int = 0

    @property
    def end(self) -> int:
        return self.start + len(self.ids)

    def hang_under(self, parent: _Node) -> None:
        self.parent, self.position = parent.index, parent.position + len(parent.ids)
        spans, start = parent.ancestors, parent.start
        if spans and spans[-1][1] == start:
            spans, start = spans[:-1], spans[-1][0]
        self.ancestors = (*spans, (start, parent.end))


@dataclass
class _Tree:
    """A prefix tree being built. ``branch`` is the path of the most recently added conversation."""

    nodes: list[_Node] = field(default_factory=list)
    branch: list[_Node] = field(default_factory=list)
    conversations: list[Record] = field(default_factory=list)
    previous: Record | None = None

    @property
    def tokens(self) -> int:
        return self.nodes[-1].end if self.nodes else 0

    @property
    def bytes(self) -> int:
        return 12 * self.tokens + 32 * len(self.conversations)

    def shared_turns(self, path: list[_Node]) -> int:
        pairs = list(zip(self.branch, path))
        return next(
            (i for i, (old, new) in enumerate(pairs) if old.turn != new.turn),
            len(pairs),
        )

    def has_room(self, path: list[_Node], max_tokens: int) -> bool:
        prefix_length = self.shared_turns(path)
        added_tokens = sum(len(node.ids) for node in path[prefix_length:])
        within_limit = not added_tokens or self.tokens + added_tokens <= max_tokens
        return (
            prefix_length > 0 and within_limit and len(self.conversations) < max_tokens
        )

    def add(self, key: Record, path: list[_Node]) -> None:
        del self.branch[self.shared_turns(path) :]
        for node in path[len(self.branch) :]:
            node.index, node.start = len(self.nodes), self.tokens
            if self.branch:
                node.hang_under(self.branch[-1])
            self.nodes.append(node)
            self.branch.append(node)
        for node in self.branch:
            node.conversations += 1
        self.conversations.append({"key": key, "leaf": self.branch[-1].index})

    def record(self) -> Record:
        positions, weights = np.zeros((2, self.tokens), np.int32)
        for node in self.nodes:
            positions[node.start : node.end] = node.position + np.arange(len(node.ids))
            weights[node.start : node.end][node.loss] = node.conversations
        return {
            "token_ids": np.concatenate([node.ids for node in self.nodes]),
            "position_ids": positions,
            "loss_weights": weights,
            "nodes": [
                (node.start, node.end, node.parent, node.ancestors)
                for node in self.nodes
            ],
            "conversations": self.conversations,
            "previous": self.previous,
        }


def _conversation_key() -> Column:
    return F.struct("conv_id").alias("conversation")


def _with_sections(
    df: DataFrame, long_conversations: CountedFrame, max_turns: int
) -> DataFrame:
    """Add each turn's ``section``: its conversation, or a turn range within a long conversation."""
    section_number = F.nvl2("count", F.floor(F.col("turn") / max_turns), F.lit(0))
    # Match the type read back from storage, since a cast in a later join would force a reshuffle.
    section_type = f"struct<conv_id: {_get_column_type(df, 'conv_id')}, section: long, whole: boolean>"
    section = F.struct("conv_id", section_number, F.isnull("count")).cast(section_type)
    return (
        df.select("*", _conversation_key())
        .join(with_join_hint(long_conversations), "conversation", "left")
        .select(section.alias("section"), "turn", "role", "text")
    )


def _find_shared_prefix_sections(
    df: DataFrame, max_sequence_bytes: int
) -> CountedFrame:
    """Find sections that share a first turn, flagged ``common`` if together they exceed a sequence.

    All turns tied for the first rank count as first turns, so no text is needed to break ties.
    """
    section_window = Window.partitionBy("section")
    hashed_df = df.select(
        "section",
        "turn",
        F.xxhash64("role", "text").alias("opening"),
        _turn_size_bytes(),
    )
    turn_rank = F.rank().over(section_window.orderBy(F.asc_nulls_last("turn")))
    ranked_df = hashed_df.withColumns(
        {"place": turn_rank, "bytes": F.sum("bytes").over(section_window)}
    )
    first_turns = CountedFrame.of(
        ranked_df.where("place = 1").drop("turn", "place").distinct(), "openings"
    )
    agg_exprs = F.count("*").alias("count"), (
        F.sum("bytes") > max_sequence_bytes
    ).alias("common")
    shared_prefixes = CountedFrame.of(
        first_turns.rows.groupBy("opening").agg(*agg_exprs).where("count > 1"), "shared"
    )
    by_section = join_lookup(first_turns, shared_prefixes, "opening").groupBy("section")
    return CountedFrame.of(by_section.agg(F.max("common").alias("common")), "sharing")


def _turn_size_bytes() -> Column:
    return (F.octet_length("role") + F.octet_length("text") + 1).alias("bytes")


def _build_paths(df: DataFrame, max_turns: int) -> DataFrame:
    """Return one row per conversation or part, with its ``turns`` and their hashes (``path``)."""
    turn_struct = F.struct(F.isnull("turn").alias("last"), "turn", "role", "text")
    turn_window = Window.partitionBy("section").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    # Sections spread a long conversation over tasks; parts cap row size even if turn numbers repeat.
    return (
        df.withColumn(
            "part", F.floor((F.row_number().over(turn_window) - 1) / max_turns)
        )
        .groupBy("section", "part")
        .agg(
            F.sort_array(F.collect_list(turn_struct)).alias("turns"),
            F.sum(_turn_size_bytes()).alias("bytes"),
        )
        .select(
            "section",
            F.struct(
                "section.conv_id", "section.section", "part", "section.whole"
            ).alias("key"),
            F.transform("turns", lambda turn: turn.dropFields("last", "turn")).alias(
                "turns"
            ),
            F.transform("turns", lambda turn: F.xxhash64(turn.role, turn.text)).alias(
                "path"
            ),
            "bytes",
        )
    )


def _link_parts(parts_df: DataFrame, codec: PieceCodec) -> DataFrame:
    """Add the ``previous`` part's key and the first token's ``position`` in the conversation."""

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = (path for _, path in _tokenize_turns([batch], codec, None))
            token_counts = pa.array(
                [sum(len(node.ids) for node in path) for path in paths], pa.int64()
            )
            yield pa.record_batch({"key": batch["key"], "tokens": token_counts})

    parts_df = materialize(parts_df, "parts")
    output_schema = f"key {_get_column_type(parts_df, 'key')}, tokens long"
    token_counts_df = parts_df.select("key", "turns", "bytes").mapInArrow(
        count_tokens, output_schema
    )
    part_window = Window.partitionBy("key.conv_id").orderBy(
        F.asc_nulls_last("key.section"), "key.part"
    )
    position = F.sum("tokens").over(part_window).cast("int") - F.col("tokens").cast(
        "int"
    )
    links_df = token_counts_df.select("key", F.lag("key").over(part_window), position)
    return parts_df.join(
        with_join_hint(
            CountedFrame.of(links_df.toDF("key", "previous", "position"), "chain")
        ),
        "key",
    )


def _tokenize_turns(
    batches: Iterable[pa.RecordBatch], codec: PieceCodec, loss_role: str | None
) -> Iterator[tuple[Record, list[_Node]]]:
    """Yield each row's remaining columns along with its tokenized turns.

    Segments are encoded separately, so the loss mask never splits a token.
    """
    for batch in batches:
        for chunk in chunk_by_size(batch["bytes"].to_numpy(), _CHUNK_BYTES):
            paths = [
                [Turn(**turn) for turn in path]
                for path in batch["turns"][chunk].to_pylist()
            ]
            distinct_turns = list({turn for path in paths for turn in path})
            segments = pa.array(
                [segment for turn in distinct_turns for segment in turn.segments()]
            )
            encoded = codec.encode(segments, whole=False)
            token_ids = encoded.values.to_numpy()
            offsets = encoded.offsets.to_numpy().tolist()
            tokens_by_turn = {}
            for index, turn in enumerate(distinct_turns):
                start, text_start, text_end, end = offsets[3 * index : 3 * index + 4]
                loss_slice = (
                    slice(text_start - start, text_end - start)
                    if turn.role == loss_role
                    else slice(0)
                )
                tokens_by_turn[turn] = token_ids[start:end], loss_slice
            for row, path in zip(batch[chunk].drop_columns("turns").to_pylist(), paths):
                yield row, [_Node(turn, *tokens_by_turn[turn]) for turn in path]


def _build_trees(
    paths: Iterable[tuple[Record, list[_Node]]], max_tokens: int
) -> Iterator[_Tree]:
    tree = _Tree()
    for row, path in paths:
        # Identical turns cannot be shared when their preceding context differs.
        has_continuation = row["previous"] or tree.previous
        if tree.nodes and (has_continuation or not tree.has_room(path, max_tokens)):
            yield tree
            tree = _Tree()
        tree.previous, path[0].position = row["previous"], row["position"]
        tree.add(row["key"], path)
    if tree.nodes:
        yield tree


def _compute_digests(conv_id: Any, parts: Iterable[Record]) -> Record:
    sizes = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for part in parts:
        if part["whole"]:
            return part
        turns_hash.update(part["transcript"].encode())
        loss_hash.update(part["loss_text"].encode())
        sizes = {name: size + part[name] for name, size in sizes.items()}
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **sizes, **digests}


def _batch_records(
    sized_records: Iterable[tuple[Record, int]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group (record, estimated bytes) pairs into record batches of bounded size."""
    records, total_bytes = [], 0
    for record, size in sized_records:
        records.append(record)
        if (total_bytes := total_bytes + size) >= _CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(records, schema)
            records, total_bytes = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records, schema)


def _get_column_type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()
