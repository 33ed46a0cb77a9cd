"""Queries that run the loads on a snapshot. Every result is read back from the tables the load wrote."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from neolake.conventions import DAILY_LOAD, DELTA, FULL, Days
from neolake.errors import (
    NonRetryableLoadError,
    MalformedInputError,
    MissingHighWaterMarkError,
)
from neolake.frames import empty_df
from neolake.functions import valid_day
from neolake.ledger.runs import Run, get_run_name, open_run
from neolake.loads.ingest import CATALOG_INGEST, FEED_INGEST, IngestSpec, quarantine
from neolake.schemas import CATALOG, CATALOG_PAGE, DAILY, DAILY_SOURCE, LEDGER, PARAMS
from neolake.scratch import materialize
from neolake.session import run_concurrently
from neolake.snapshot import AS_OF, Sandbox, Snapshot
from neolake.storage.store import Store


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed quarantine table: every rejected document and entry, with its rejection reason.

    A bad response should neither fail the load nor be lost, so each row references its raw document.
    """
    return _read_quarantine(FEED_INGEST, Snapshot(spark, data_dir).feed_documents)


def catalog_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog quarantine table: every rejected page and entry, with its rejection reason.

    A truncated page is rejected entirely, so that no part of it counts as loaded.
    """
    return _read_quarantine(CATALOG_INGEST, Snapshot(spark, data_dir).catalog_pages)


def _ledger_with_staging_counts(store: Store, runs: Sequence[Run]) -> DataFrame:
    """Return each run's ledger row with its daily staging row count and the number of keys shared with other runs."""
    run_no = _run_position(runs)
    counts_by_run = F.array(
        *[F.count_if(run_no == position) for position in range(len(runs) + 1)]
    )
    staging_counts = (
        store.read(DAILY)
        .groupBy(*DAILY.key)
        .agg(F.count("*").alias("all_rows"), counts_by_run.alias("rows"))
        .select("all_rows", F.posexplode("rows").alias("run_no", "own_rows"))
        .groupBy("run_no")
        .agg(
            F.sum("own_rows").alias("stored_rows"),
            F.expr("count_if(own_rows > 0 AND own_rows < all_rows) AS keys_shared"),
        )
    )
    ledger = store.runs().withColumn("run_no", run_no).filter("run_no > 0")
    report = ledger.join(staging_counts, "run_no", "left").fillna(0)
    return report.select(
        "run_no",
        "run_name",
        "run_status",
        "records_inserted",
        "stored_rows",
        "keys_shared",
    )


def _read_quarantine(spec: IngestSpec, documents: DataFrame) -> DataFrame:
    sandbox = Sandbox(documents.sparkSession)
    quarantine(sandbox, spec.quarantine, spec.entries(documents))
    return sandbox.read(spec.quarantine)


def _row_count(df: DataFrame) -> Column:
    return df.agg(F.count("*")).scalar()


def _run_position(runs: Sequence[Run]) -> Column:
    """Return the 1-based position of a row's ``run_id`` in ``runs``, or 0 if it belongs to another run."""
    return F.array_position(F.lit([run.run_id for run in runs]), F.col("run_id")).cast(
        "int"
    )
