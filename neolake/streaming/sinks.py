"""Streaming sinks that write to lake tables, and helpers for running them."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from neolake.operators import first_per_key
from neolake.storage.lake import Lake
from neolake.storage.store import Transform
from neolake.storage.table import Table
from neolake.storage.upkeep import compact_if_needed

log = logging.getLogger(__name__)

_REPORT_SECONDS = 10


def catch_up(writer: DataStreamWriter) -> int:
    """Process all data available since the last checkpoint, then stop. Return the number of late rows dropped."""
    return _monitor_query(writer.trigger(availableNow=True).start())


def run_continuously(writer: DataStreamWriter, interval_seconds: int) -> int:
    """Trigger micro-batches at a fixed interval until stopped. Return the number of late rows dropped."""
    return _monitor_query(
        writer.trigger(processingTime=f"{interval_seconds} seconds").start()
    )


def _monitor_query(query: StreamingQuery) -> int:
    """Wait for a query to terminate, logging the number of rows dropped by the watermark. Return the total."""
    total_dropped = 0
    last_batch_id = -1
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(_REPORT_SECONDS)
        for progress in query.recentProgress:
            n_dropped = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            if n_dropped and progress.batchId > last_batch_id:
                log.warning(
                    "Batch %d has dropped %d rows that came after the horizon",
                    progress.batchId,
                    n_dropped,
                )
                total_dropped = total_dropped + n_dropped
                last_batch_id = progress.batchId
    return total_dropped


def upsert(table: Table, df: DataFrame, deduplicate: Transform) -> DataFrame:
    """Append ``df`` to a merge-on-read table and return the written rows.

    Readers must apply ``deduplicate`` to select the current row per key. Write cost scales with the batch size rather
    than the table size. Superseded rows are removed during compaction.
    """
    written = table.append(df)
    compact_if_needed(table, deduplicate)
    return written


def checkpointed_writer(stream: DataFrame, lake: Lake, name: str) -> DataStreamWriter:
    """Return a stream writer that resumes from the checkpoint for the table ``name``."""
    return stream.writeStream.option(
        "checkpointLocation", f"{lake.root}/_checkpoints/{name}"
    )


def for_each_batch(
    stream: DataFrame, lake: Lake, name: str, func: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Call ``func`` on each micro-batch. It must be idempotent, because a batch may be replayed."""
    return checkpointed_writer(stream, lake, name).foreachBatch(
        lambda batch_df, _: func(batch_df)
    )


@dataclass(frozen=True)
class AggregateTable:
    """A table that materializes a streaming aggregation, with one row per ``key``.

    Rows are versioned by batch ID and reads return the latest version, so replaying a batch is idempotent.
    """

    name: str
    key: Sequence[str]

    def follow(self, aggregation: DataFrame, lake: Lake) -> DataStreamWriter:
        """Return a stream writer that upserts the groups updated by each micro-batch."""
        self.create(lake, aggregation)
        return (
            checkpointed_writer(aggregation, lake, self.name)
            .outputMode("update")
            .foreachBatch(partial(self.update, lake))
        )

    def create(self, lake: Lake, aggregation: DataFrame) -> None:
        """Create the table if it does not exist, so that it can be read before the first batch."""
        lake.table(self.name).create({**dict(aggregation.dtypes), "batch_id": "bigint"})

    def update(self, lake: Lake, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert the groups updated by a micro-batch and return the written rows."""
        return upsert(
            lake.table(self.name),
            batch_df.withColumn("batch_id", F.lit(batch_id)),
            self._current,
        )

    def read(self, lake: Lake) -> DataFrame:
        """Return the current row for each key."""
        return self._current(lake.table(self.name).read()).drop("batch_id")

    def _current(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self.key, [F.desc("batch_id")])
