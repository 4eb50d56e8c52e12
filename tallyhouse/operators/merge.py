"""Upserts and diffs between stored and incoming rows. Both sides must be unique by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
KEEP = "keep"

# Broadcasting this many 64-bit hashes takes about 70 MB, regardless of key length.
FEW_ROWS = 1_000_000


def full_outer_join_by_key(
    old: DataFrame, new: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Full outer join on ``key``, packing the non-key columns into structs ``old`` and ``new``.

    A struct is null if the key is missing from that side. If ``new`` has just been deduplicated or
    grouped by the same key, the join reuses its partitioning and only ``old`` is shuffled.
    """
    value_cols = [name for name in old.columns if name not in key]
    return old.select(*key, F.struct(*value_cols).alias("old")).join(
        new.select(*key, F.struct(*value_cols).alias("new")), list(key), "full"
    )


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    replace_if: Column | None = None,
) -> DataFrame:
    """Return all rows after an upsert, each with its ``old`` values and the ``action`` taken.

    The action is insert, update or keep; nothing is deleted. ``replace_if`` is a condition on
    ``old`` and ``new`` that an update must meet.
    """
    should_update = F.col("new").isNotNull()
    if replace_if is not None:
        should_update &= replace_if
    action = (
        F.when(F.col("old").isNull(), INSERT)
        .when(should_update, UPDATE)
        .otherwise(KEEP)
    )
    row = F.when(action == KEEP, F.col("old")).otherwise(F.col("new"))
    merged = full_outer_join_by_key(stored, incoming, key).withColumns(
        {"row": row, "action": action}
    )
    return merged.select(*key, "row.*", "old", "action")


def get_upsert_changes(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str], replace_if: Column
) -> DataFrame:
    """Return only the rows that ``upsert`` would insert or update, with their ``action``.

    ``stored`` needs only the key and the columns that ``replace_if`` references.
    """
    values = F.struct(*(name for name in stored.columns if name not in key))
    old = stored.select(*key, values.alias("old"))
    is_new = F.isnull("old")
    return (
        incoming.withColumn("new", values)
        .join(old, list(key), "left")
        .filter(is_new | replace_if)
        .select(
            *incoming.columns, F.when(is_new, INSERT).otherwise(UPDATE).alias("action")
        )
    )


def split_by_keys(
    df: DataFrame, small_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may share a key with ``small_df`` and rows that cannot.

    Key hashes are broadcast to avoid a shuffle, so the caller must have checked that ``small_df``
    has at most ``FEW_ROWS`` rows.
    """
    hashes = F.broadcast(small_df.select(F.xxhash64(*key).alias("_hash")))
    same_hash = F.xxhash64(*key) == F.col("_hash")
    return df.join(hashes, same_hash, "left_semi"), df.join(
        hashes, same_hash, "left_anti"
    )


def upsert_few(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    replace_if: Column | None = None,
) -> DataFrame:
    """Run ``upsert`` for a small batch that is known to have at most ``FEW_ROWS`` rows.

    Only stored rows that may match an incoming key are shuffled.
    """
    candidates, unmatched = split_by_keys(stored, incoming, key)
    merged = upsert(candidates, incoming, key, replace_if)
    old = F.struct(*(name for name in stored.columns if name not in key))
    return merged.unionByName(
        unmatched.withColumns({"old": old, "action": F.lit(KEEP)})
    )


def diff_by_key(
    old: DataFrame, new: DataFrame, key: Sequence[str], is_expired: Column | None = None
) -> DataFrame:
    """Return the keys whose rows differ, with the ``change`` and new values (null for a delete).

    Old rows matching ``is_expired`` are treated as absent and flagged in the ``lapsed`` column.
    """
    joined = full_outer_join_by_key(old, new, key)
    joined = joined.withColumn(
        "lapsed", F.lit(False) if is_expired is None else is_expired
    )
    before = F.when(~F.col("lapsed"), F.col("old"))
    change_type = (
        F.when(before.isNull(), INSERT).when(F.isnull("new"), DELETE).otherwise(UPDATE)
    )
    changed = joined.filter(~before.eqNullSafe(F.col("new")))
    return changed.select(*key, change_type.alias("change"), "new.*", "lapsed")
