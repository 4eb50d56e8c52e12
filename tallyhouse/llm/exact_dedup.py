"""Exact deduplication: group by a 128-bit hash, then compare the bytes within each group.

Results are joined back on the hash. Text is shuffled only for comparison, and then only once per
task, regardless of how many copies the task holds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.joins import with_join_hint, is_broadcastable, join_lookup
from tallyhouse.operators.dedup import first_per_key
from tallyhouse.operators.skew import CountedFrame
from tallyhouse.storage.scratch import materialize_with_metrics

KeepStrategy = Literal["smallest", "largest"]
_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}
_KEEP_SORT_ORDERS = {"smallest": F.asc, "largest": F.desc}

# The hash comes first, so bytes are compared only between rows with the same hash.
_DEDUP_KEY = ["hash", "content"]


def md5_bytes(content: Column) -> Column:
    return F.unhex(F.md5(content))


def find_exact_duplicates(
    docs_df: DataFrame,
    *,
    keep: KeepStrategy = "smallest",
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: Sequence[str] = (),
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Return each row's id, ``keep_id``, ``group_size``, ``kept`` and the columns in ``carry``.

    Rows with byte-identical text form a group, and the group's smallest or largest id is kept.
    Different texts are never grouped, even if their ``content_hash`` values collide.

    Null text is treated as empty, and texts of any length are compared in full. A null id is kept
    only if its group has no other id. Duplicate rows are each counted and get the same result.
    Other columns are ignored, and empty input returns an empty result.
    """
    content = _content_bytes(text_col)
    texts_df = docs_df.select(
        F.col(id_col).alias("id"),
        F.struct(id_col, *carry).alias("carried"),
        content_hash(content).alias("hash"),
        content.alias("content"),
    )
    hashes = CountedFrame.of(texts_df.drop("content"), "hashes")
    duplicate_hashes = _find_duplicate_hashes(hashes.rows)

    # Prefilter only with a broadcast join; a shuffle join would shuffle every text anyway.
    candidates_df = (
        texts_df.join(with_join_hint(duplicate_hashes), "hash", "left_semi")
        if is_broadcastable(duplicate_hashes)
        else texts_df
    )
    content_groups_df = candidates_df.groupBy(_DEDUP_KEY).agg(
        _KEEP_AGGREGATES[keep]("id").alias("keep_id"), F.count("*").alias("group_size")
    )
    content_groups_df = content_groups_df.filter("group_size > 1")
    groups_df, metrics = materialize_with_metrics(
        content_groups_df.drop("content")
        .join(with_join_hint(duplicate_hashes), "hash")
        .withColumn("collides", F.col("group_size") < F.col("count")),
        "groups",
        clean=F.count_if(~F.col("collides")),
        colliding=F.count_if("collides"),
    )
    result_cols = ["id", "carried", "hash", "keep_id", "group_size"]
    collision_free_groups = CountedFrame(
        groups_df.filter("NOT collides"), metrics["clean"]
    )
    result_df = join_lookup(hashes, collision_free_groups, "hash", "left").select(
        result_cols
    )

    if metrics["colliding"]:
        collisions_df = with_join_hint(
            CountedFrame(
                groups_df.filter("collides").select("hash"), metrics["colliding"]
            )
        )
        resolved_df = texts_df.join(collisions_df, "hash", "left_semi").join(
            content_groups_df.join(collisions_df, "hash", "left_semi"),
            _DEDUP_KEY,
            "left",
        )
        result_df = result_df.join(collisions_df, "hash", "left_anti")
        result_df = result_df.unionByName(resolved_df.select(result_cols))

    keep_id = F.coalesce("keep_id", "id")
    return result_df.select(
        F.col("id").alias(id_col),
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("id")).alias("kept"),
        *(F.col("carried")[name].alias(name) for name in carry),
    )


def drop_exact_duplicates(
    docs_df: DataFrame,
    *,
    keep: KeepStrategy = "smallest",
    id_col: str = "doc_id",
    text_col: str = "text",
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Return exactly one row per ``find_exact_duplicates`` group, with all its columns.

    The full row is shuffled with its text, avoiding a second shuffle to fetch the retained rows. A
    null id sorts lowest, and ties on id are broken by the other columns, compared as strings.
    """
    content = _content_bytes(text_col)
    row = F.col("row")
    texts_df = docs_df.select(
        F.struct("*").withField(text_col, F.isnotnull(text_col)).alias("row"),
        content_hash(content).alias("hash"),
        content.alias("content"),
    )
    sort_order = _KEEP_SORT_ORDERS[keep](row[id_col]), row.cast("string")
    if is_broadcastable(duplicate_hashes := _find_duplicate_hashes(texts_df)):
        candidates_df, unique_df = (
            texts_df.join(with_join_hint(duplicate_hashes), "hash", how)
            for how in ("semi", "anti")
        )
        deduplicated_df = unique_df.unionByName(
            first_per_key(candidates_df, _DEDUP_KEY, *sort_order)
        )
    else:
        deduplicated_df = first_per_key(texts_df, _DEDUP_KEY, *sort_order)
    text = F.when(
        row[text_col], F.col("content").cast(docs_df.schema[text_col].dataType)
    )
    return deduplicated_df.select(row.withField(text_col, text).alias("row")).select(
        "row.*"
    )


def _content_bytes(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))


def _find_duplicate_hashes(hashed_df: DataFrame) -> CountedFrame:
    """Return each ``hash`` that occurs more than once, with its row ``count``."""
    return CountedFrame.of(
        hashed_df.groupBy("hash").count().filter("count > 1"), "shared-hashes"
    )
