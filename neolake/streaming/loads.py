"""Streaming loads that ingest documents as they land, as an alternative to scheduled batch runs."""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from neolake.conventions import DAILY_LOAD, DAILY_MESSAGE, STREAM
from neolake.ledger.runs import logged_run
from neolake.loads.ingest import FEED_INGEST, ingest
from neolake.schemas import CATALOG_SOURCE, DAILY, DAILY_SOURCE, to_ddl
from neolake.sources.catalog import PAGE_ORDER, flatten_catalog, latest_per_object
from neolake.sources.feed import flatten_feed
from neolake.storage.lake import Lake
from neolake.streaming.sinks import checkpointed_writer, for_each_batch, upsert

LIVE_CATALOG = "stg.live_catalog"
DISTINCT_ENTRIES = "stg.distinct_entries"
DISTINCT_COLUMNS = {"fetched_ts": "timestamp_ntz", "fetch_id": "bigint", **DAILY_SOURCE}


def load_as_landed(documents: DataFrame, lake: Lake) -> DataStreamWriter:
    """Run the daily load on each micro-batch as a separate logged run. Late documents need no special handling.

    A micro-batch may contain partial days, so it does not advance the high-water mark.
    """

    def ingest_batch(batch_df: DataFrame) -> None:
        with logged_run(lake, DAILY_LOAD, DAILY_MESSAGE, STREAM) as run:
            ingest(lake, run, FEED_INGEST, batch_df)

    return for_each_batch(documents, lake, DAILY.name, ingest_batch)


def follow_catalog(pages: DataFrame, lake: Lake) -> DataStreamWriter:
    """Upsert entries into :func:`live_catalog` by fetch time, so a late page never overwrites a newer one."""
    entries = flatten_catalog(pages).select(*CATALOG_SOURCE, *PAGE_ORDER, "entry_no")
    table = lake.table(LIVE_CATALOG)
    table.create(dict(entries.dtypes))

    def upsert_batch(batch_df: DataFrame) -> None:
        upsert(table, latest_per_object(batch_df), latest_per_object)

    return for_each_batch(entries, lake, LIVE_CATALOG, upsert_batch)


def live_catalog(lake: Lake) -> DataFrame:
    """Return the latest catalog entry for each object, with its source page."""
    return latest_per_object(lake.table(LIVE_CATALOG).read())


def pass_keys_once(
    documents: DataFrame, lake: Lake, horizon: timedelta
) -> DataStreamWriter:
    """Deduplicate feed entries on (id, date) and append them to :func:`distinct_entries`.

    ``horizon`` is the watermark delay on fetch time and bounds the state: keys expire after it, and older documents
    are dropped. The job logs the number of dropped entries, counting duplicates that arrive together once.
    """
    entries = flatten_feed(documents).select(*DISTINCT_COLUMNS)
    deduplicated = (
        _deduplicate_arrow_batches(entries, DAILY.key, "fetched_ts")
        .withColumn("event_time", F.col("fetched_ts").cast("timestamp"))
        .withWatermark(
            "event_time", f"{horizon // timedelta(milliseconds=1)} milliseconds"
        )
        .dropDuplicatesWithinWatermark(list(DAILY.key))
        .drop("event_time")
    )
    writer = checkpointed_writer(deduplicated, lake, DISTINCT_ENTRIES)
    return writer.format("parquet").option("path", lake.path(DISTINCT_ENTRIES))


def distinct_entries(lake: Lake) -> DataFrame:
    """Read the deduplicated entries written by :func:`pass_keys_once`."""
    return lake.spark.read.schema(to_ddl(DISTINCT_COLUMNS)).parquet(
        lake.path(DISTINCT_ENTRIES)
    )


def _deduplicate_arrow_batches(
    df: DataFrame, key: Sequence[str], time_column: str
) -> DataFrame:
    """Keep the latest row per key within each Arrow batch.

    Streaming deduplication has no map-side combine, so without this every duplicate of a hot key would go to one task.
    """

    def keep_latest_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ordered = pa.table(batch).sort_by(time_column)
            indexed = ordered.select(key).append_column(
                "row", pa.array(np.arange(len(ordered)))
            )
            yield from ordered.take(
                indexed.group_by(key).aggregate([("row", "max")])["row_max"]
            ).to_batches()

    return df.mapInArrow(keep_latest_per_key, df.schema)
