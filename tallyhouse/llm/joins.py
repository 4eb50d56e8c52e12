"""Join helpers that decide whether to broadcast based on actual row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import CountedFrame, salted_join
from tallyhouse.settings import CONFIG_PREFIX

# Config key for the broadcast row limit. The default is tens of megabytes of ids and hashes.
BROADCAST_ROWS_KEY = CONFIG_PREFIX + "llm.broadcastRows"


def is_broadcastable(table: CountedFrame) -> bool:
    return table.count <= int(
        table.rows.sparkSession.conf.get(BROADCAST_ROWS_KEY, "300000")
    )


def with_join_hint(table: CountedFrame) -> DataFrame:
    """Return the DataFrame, with a broadcast hint if it is small. Assumes unskewed join keys."""
    return F.broadcast(table.rows) if is_broadcastable(table) else table.rows


def join_lookup(
    left: CountedFrame, lookup: CountedFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with unique keys. Broadcast it if small, otherwise salt hot keys."""
    if is_broadcastable(lookup):
        return left.rows.join(F.broadcast(lookup.rows), join_key, how)
    return salted_join(left, lookup.rows, join_key, how)
