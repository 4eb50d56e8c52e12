"""Helpers for processing a stream as idempotent micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame

from tallyhouse.model import Grain, TableSpec
from tallyhouse.operators.dedup import first_per_key
from tallyhouse.operators.merge import FEW_ROWS, split_by_keys
from tallyhouse.settings import Settings
from tallyhouse.storage.scratch import materialize, passing_results
from tallyhouse.storage.table import Version
from tallyhouse.storage.warehouse import Warehouse


def run_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job: str,
    handler: Callable[[DataFrame, str], None],
) -> None:
    """Call ``handler`` with each micro-batch and a batch name that is stable across retries.

    The stream stops once all available files are processed. If the ``trigger`` setting is given,
    e.g. ``10 minutes``, it runs until stopped. The checkpoint is stored in the warehouse, so a
    restart resumes after the last completed batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint, so qualify them with the checkpointed query ID.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with passing_results():
            handler(batch_df, f"{query_id}-{batch_id}")

    interval = Settings(warehouse.spark).trigger
    (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{warehouse.path}/checkpoints/{job}")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .start()
        .awaitTermination()
    )


class SeenKeys:
    """Deduplication state: the keys a stream has processed, in a table partitioned by day.

    A batch reads only the partitions for its own days, resolved from the manifest, and appends its
    new keys as deltas. Deltas are compacted as they grow, so each day has only a few.
    """

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self.table = warehouse.table(spec, Grain.DAY)

    @contextmanager
    def first_sightings(self, batch_df: DataFrame) -> Iterator[DataFrame]:
        """Yield a DataFrame with one row per unseen key, and commit those keys on exit.

        If the stream fails before the commit, the block is retried with the same rows.
        """
        table = self.table
        key = self.table.spec.sort_key
        version = self.table.version()
        counts = self._by_day(batch_df)
        seen_df = table.read_folders(
            folder for day in counts for folder in version.folders(day)
        )
        if sum(counts.values()) <= FEW_ROWS:
            seen_df, _ = split_by_keys(seen_df, batch_df, key)
        new_df = materialize(
            first_per_key(batch_df, key, "ingest_seq").join(seen_df, key, "anti"), "new"
        )
        yield new_df

        def add_keys(base: Version) -> Version:
            new_counts = self._by_day(new_df)
            staged, _ = table.amended(base, new_df.select(*key), new_counts)
            return replace(staged, rows=base.rows + sum(new_counts.values()))

        table.update(add_keys)

    def _by_day(self, df: DataFrame) -> dict[str, int]:
        return dict(df.groupBy(self.table.spec.day().cast("string")).count().collect())
