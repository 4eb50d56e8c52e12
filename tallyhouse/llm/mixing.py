"""Mix sources to target weights using proportionate-fair scheduling (Baruah et al., 1996).

Each source is a shuffled queue of document blocks. Block k of a source with share w is released at
slot floor(k / w) and is due before slot ceil((k + 1) / w). Earliest-deadline-first scheduling meets
every deadline, so after any t slots each source's slot count differs from w * t by less than one.

With integer shares the schedule is periodic. A short period is broadcast as a lookup table, and
each document's slot is computed from its rank within its source. For a long period, a single task
generates the full schedule instead, keeping only the next block of each source in memory.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from enum import Enum
from fractions import Fraction
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.frames import create_summary_df
from tallyhouse.llm.joins import with_join_hint
from tallyhouse.operators.skew import CountedFrame
from tallyhouse.storage.scratch import materialize_with_metrics


class SpecialSource(Enum):
    """Sentinel keys for the weights mapping. ``NULL`` gives the null source its own queue."""

    NULL = "null"


# The None key is a catch-all for sources without their own weight, including the null source.
Weights = Mapping[str | SpecialSource | None, float]

# Sources that are not downsampled share a queue if they hold less than 1/N of all rows.
_POOLING_THRESHOLD = 100_000

# Longest period to broadcast. Affects performance only, never the result.
MAX_PERIOD = 100_000

_SCHEDULE_COLUMNS = ("release", "deadline", "slot")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    block_size: int = 4,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Assign each row of ``docs`` a position in the weighted mixture.

    Adds the source's ``target_share`` of blocks, the row's ``block`` within its source, the block's
    ``release``, ``deadline`` and ``slot``, the sort key ``position``, and a ``selected`` flag. The
    mixture ends when the first source is exhausted, because the target shares cannot be maintained
    after that; later rows are not selected. A source's last block may be partial.

    Weights are relative and never rounded, and weights of empty sources are ignored. Rows from a
    source with no weight get null scheduling columns and are not selected. Null sources use the
    weight for ``SpecialSource.NULL``, falling back to the weight for None.

    Rows with the same id, including exact duplicates, get distinct adjacent positions. A full-row
    hash orders them and substitutes for a null id; the text has no other effect. Deadline ties are
    broken by source sort order. Existing columns with the same names as the output columns are
    overwritten. Empty input returns an empty result.
    """
    if block_size < 1 or not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError(
            "need block_size >= 1 and finite weights that are not negative"
        )
    spark = docs.sparkSession
    source_names = sorted(
        name for name in weights if name not in (SpecialSource.NULL, None)
    )
    queue_keys = (
        [*source_names, SpecialSource.NULL, None]
        if SpecialSource.NULL in weights
        else [*source_names, None]
    )
    queues_df = create_summary_df(
        spark,
        ({"source": name, "queue": queue} for queue, name in enumerate(source_names)),
        StructType.fromDDL("source string, queue long"),
    )
    row_count, null_id_count = docs.agg(
        F.count("*"), F.count_if(F.isnull(id_col))
    ).first()
    id_hash = F.xxhash64(F.lit(seed), id_col)
    row_hash = F.xxhash64(F.lit(seed), F.struct("*").cast("string"))
    queued_df = (
        docs.select(
            F.struct("*").alias("row"),
            F.col(source_col).cast("string").alias("source"),
            # With no null ids, Spark can prune the other columns when counting rows per bucket.
            (F.nvl2(id_col, id_hash, row_hash) if null_id_count else id_hash).alias(
                "draw"
            ),
            row_hash.alias("content"),
        )
        .join(
            with_join_hint(CountedFrame(queues_df, len(queue_keys))), "source", "left"
        )
        .withColumn("queue", F.nvl2("source", "queue", F.lit(len(source_names))))
        .fillna({"queue": len(queue_keys) - 1})
    )
    ranked_df, buckets_df = _rank_in_queues(queued_df, row_count)
    queue_sizes = dict(buckets_df.groupBy("queue").sum("count").collect())
    shares = to_integer_shares(
        [
            weights.get(key, 0) if queue in queue_sizes else 0
            for queue, key in enumerate(queue_keys)
        ]
    )
    block_counts = [
        -(-queue_sizes.get(queue, 0) // block_size) for queue in range(len(queue_keys))
    ]
    period = sum(shares)
    shares_df = create_summary_df(
        spark,
        (
            {"queue": queue, "target_share": share / period}
            for queue, share in enumerate(shares)
            if share
        ),
        StructType.fromDDL("queue long, target_share double"),
    )
    block = F.when(
        F.isnotnull("target_share"), _integer_divide(F.col("rank"), F.lit(block_size))
    )
    ranked_df = ranked_df.join(F.broadcast(shares_df), "queue", "left").withColumn(
        "block", block
    )
    if period <= MAX_PERIOD:
        scheduled_df, end_slot = _place_by_period(ranked_df, shares, block_counts)
    else:
        scheduled_df, end_slot = _place_by_block(
            ranked_df, buckets_df, shares, block_counts, block_size
        )
    new_columns = {
        "target_share": F.coalesce("target_share", F.lit(0.0)),
        **{name: F.col(name) for name in ("block", *_SCHEDULE_COLUMNS)},
        "position": F.col("slot") * block_size + F.col("rank") % block_size,
        "selected": F.coalesce(F.col("slot") < end_slot, F.lit(False)),
    }
    return scheduled_df.select(
        *(
            F.col("row")[name].alias(name)
            for name in docs.columns
            if name.lower() not in new_columns
        ),
        *(value.alias(name) for name, value in new_columns.items()),
    )


def compute_tempered_weights(
    docs: DataFrame,
    *,
    exponent: float = 0.5,
    block_size: int = 4,
    source_col: str = "source",
) -> dict[str | SpecialSource | None, int]:
    """Compute source weights, in blocks, that downsample large sources so none dominates.

    Sources up to the mean size are kept in full. A source r times the mean size is downsampled to
    r**exponent times the mean. Very small sources that are kept in full are pooled under the None
    key with their weights summed. Downsampled sources are never pooled, so downsampling one cannot
    affect another; each gets its own entry, with no limit on the number of entries.
    """
    source, size = F.col("source"), F.col("count")
    counts_df = docs.groupBy(F.col(source_col).cast("string").alias("source")).count()
    counts_df, totals = materialize_with_metrics(
        counts_df, "sources", rows=F.sum(size), sources=F.count("*")
    )
    if not totals["sources"]:
        return {}
    mean_size = totals["rows"] / totals["sources"]
    target_size = F.ceil(F.least(size, mean_size * F.pow(size / mean_size, exponent)))
    should_pool = (target_size == size) & (
        source.isNull() | (size * _POOLING_THRESHOLD < totals["rows"])
    )
    queues = counts_df.select(should_pool, F.when(~should_pool, source), target_size)
    queues = (
        queues.toDF("pooled", "source", "taken")
        .groupBy("pooled", "source")
        .sum()
        .collect()
    )
    null_key = SpecialSource.NULL if any(queue.pooled for queue in queues) else None
    return {
        null_key if name is None and not is_pooled else name: -(
            -row_count // block_size
        )
        for is_pooled, name, row_count in queues
    }


def to_integer_shares(weights: Sequence[float]) -> list[int]:
    """Convert weights to slot counts in the shortest period that preserves their exact ratios."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights) or 1
    fractions = [weight / total for weight in exact_weights]
    period = math.lcm(*(share.denominator for share in fractions))
    return [int(share * period) for share in fractions]


def earliest_deadline_first(shares: Sequence[int]) -> list[list[int]]:
    """Return the slots assigned to each queue in one period."""
    slots: list[list[int]] = [[] for _ in shares]
    for queue, *_, slot in _schedule(shares, shares):
        slots[queue].append(slot)
    return slots


def _schedule(
    shares: Sequence[int], block_counts: Sequence[int]
) -> Iterator[tuple[int, ...]]:
    """Yield (queue, block, release, deadline, slot) for each queue's blocks, in slot order."""
    period, slot = sum(shares), 0
    pending = [
        (0, queue, 0)
        for queue, share in enumerate(shares)
        if share and block_counts[queue]
    ]
    ready: list[tuple[int, int, int, int]] = []
    while pending or ready:
        if not ready:
            slot = max(slot, pending[0][0])
        while pending and pending[0][0] <= slot:
            release, queue, block = heapq.heappop(pending)
            deadline = -(-(block + 1) * period // shares[queue])
            heapq.heappush(ready, (deadline, queue, block, release))
        deadline, queue, block, release = heapq.heappop(ready)
        yield queue, block, release, deadline, slot
        slot += 1
        if block + 1 < block_counts[queue]:
            heapq.heappush(
                pending, ((block + 1) * period // shares[queue], queue, block + 1)
            )


def _place_by_period(
    ranked_df: DataFrame, shares: list[int], block_counts: list[int]
) -> tuple[DataFrame, int]:
    """Add schedule columns derived from a single period, and return the mixture's end slot."""
    period = sum(shares)
    slots = earliest_deadline_first(shares)

    def get_first_missing_slot(queue: int) -> int:
        cycle, offset = divmod(block_counts[queue], shares[queue])
        return cycle * period + slots[queue][offset]

    end_slot = min(
        (get_first_missing_slot(queue) for queue, share in enumerate(shares) if share),
        default=0,
    )
    schedule_df = ranked_df.sparkSession.createDataFrame(
        pa.table(
            {
                "queue": range(len(shares)),
                "slots": pa.array(slots, pa.list_(pa.int64())),
            }
        )
    )
    slots_df = schedule_df.select(
        "queue", F.posexplode("slots").alias("turn", "first_slot")
    )
    shares_df = schedule_df.select("queue", F.size("slots").alias("share")).filter(
        "share > 0"
    )
    block, share = F.col("block"), F.col("share")
    schedule_columns = {
        "release": _integer_divide(block * period, share),
        "deadline": _integer_divide((block + 1) * period + share - 1, share),
        "slot": _integer_divide(block, share) * period + F.col("first_slot"),
    }
    scheduled_df = (
        ranked_df.join(F.broadcast(shares_df), "queue", "left")
        .withColumn("turn", block % share)
        .join(F.broadcast(slots_df), ["queue", "turn"], "left")
    )
    return scheduled_df.withColumns(schedule_columns), end_slot


def _place_by_block(
    ranked_df: DataFrame,
    buckets_df: DataFrame,
    shares: list[int],
    block_counts: list[int],
    block_size: int,
) -> tuple[DataFrame, int]:
    """Like ``_place_by_period``, but materialize the full schedule to support any period length."""
    period = sum(shares)
    column_names = ["queue", "block", *_SCHEDULE_COLUMNS]
    if any(
        0 < share << 63 <= (n + 2) * period * block_size
        for share, n in zip(shares, block_counts)
    ):
        raise ValueError("a weight is so small that its positions don't fit 64 bits")

    def generate_schedule(_: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Append a sentinel block to each queue. The earliest sentinel marks the end of the mixture.
        entries = _schedule(shares, [count + 1 for count in block_counts])
        while batch := list(islice(entries, 10_000)):
            is_missing = pa.array(
                [entry[1] == block_counts[entry[0]] for entry in batch]
            )
            yield pa.record_batch(
                [*map(pa.array, zip(*batch)), is_missing], [*column_names, "missing"]
            )

    schema = ", ".join(f"{name} long" for name in column_names) + ", missing boolean"
    schedule_df, metrics = materialize_with_metrics(
        ranked_df.sparkSession.range(1, numPartitions=1).mapInArrow(
            generate_schedule, schema
        ),
        "schedule",
        end=F.min(F.when(F.col("missing"), F.col("slot"))),
    )
    # The rows are already partitioned by bucket, so join on that key to avoid reshuffling them.
    first_block = _integer_divide(F.col("before"), F.lit(block_size))
    last_block = _integer_divide(
        F.col("before") + F.col("count") - 1, F.lit(block_size)
    )
    bucket_schedule_df = (
        buckets_df.select(
            "queue",
            "cell",
            F.explode(F.sequence(first_block, last_block)).alias("block"),
        )
        .join(schedule_df.hint("merge"), ["queue", "block"])
        .groupBy("queue", "cell")
        .agg(
            F.sort_array(F.collect_list(F.struct("block", *_SCHEDULE_COLUMNS))).alias(
                "times"
            )
        )
    )
    block_times = F.get("times", (F.col("block") - first_block).cast("int"))
    scheduled_df = ranked_df.join(
        bucket_schedule_df.hint("merge"), ["queue", "cell"], "left"
    )
    return (
        scheduled_df.withColumns(
            {name: block_times[name] for name in _SCHEDULE_COLUMNS}
        ),
        metrics["end"],
    )


def _rank_in_queues(
    queued_df: DataFrame, row_count: int
) -> tuple[DataFrame, DataFrame]:
    """Add each row's ``rank`` in its queue, and return bucket counts and offsets (``before``).

    Each queue is hashed into about sqrt(row_count) buckets (``cell``). Rows are numbered within
    their bucket and buckets within their queue, so no window partition holds much more than
    sqrt(row_count) rows, even for a very large source. Distinct rows never tie in the ordering, so
    ranks are deterministic across task retries.
    """
    bucketed_df = queued_df.withColumn(
        "cell", F.pmod("draw", F.lit(math.isqrt(row_count) + 1))
    )
    running_count = F.sum("count").over(Window.partitionBy("queue").orderBy("cell"))
    buckets = CountedFrame.of(
        bucketed_df.groupBy("queue", "cell")
        .count()
        .withColumn("before", running_count - F.col("count")),
        "cells",
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("queue", "cell").orderBy("draw", "content")
    )
    ranked_df = bucketed_df.join(with_join_hint(buckets), ["queue", "cell"])
    ranked_df = ranked_df.withColumn("rank", F.col("before") + rank_in_bucket - 1)
    return ranked_df, buckets.rows


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
