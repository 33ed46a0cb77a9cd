"""Staging maintenance queries that run on a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from neolake.schemas import CATALOG, DAILY, LEDGER, LINEAGE
from neolake.snapshot import Snapshot
from neolake.staging.cleanup import compact_by_month, deduplicate, roll_back_failed_runs
from neolake.staging.corrections import correct_daily, sync_catalog


def staging_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate daily staging, and return one row per key with the key's original row count.

    The loads keep duplicates within a document; this is for consumers that need a unique key.
    """
    return deduplicate(Snapshot(spark, data_dir).sandbox(DAILY))


def daily_correction_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest feed values into daily staging, and return the inserted and updated rows.

    The loads are insert-only, so source revisions would otherwise never reach staging.
    """
    snapshot = Snapshot(spark, data_dir)
    return correct_daily(snapshot.sandbox(DAILY), snapshot.feed_documents).drop(
        *LINEAGE
    )


def catalog_sync_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync catalogue staging with the latest pages, flagging rows that are new, changed or no longer listed.

    Unlisted objects are kept, since pagination can skip objects when the listing shifts between requests.
    """
    snapshot = Snapshot(spark, data_dir)
    return sync_catalog(snapshot.sandbox(CATALOG), snapshot.catalog_pages).drop(
        *LINEAGE
    )


def failed_run_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back failed runs, and return the number of rows removed and keys lost for each.

    Lineage identifies the rows to delete; the next FULL run reloads the lost keys.
    """
    return roll_back_failed_runs(
        Snapshot(spark, data_dir).sandbox(LEDGER, DAILY, CATALOG)
    )


def staging_file_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact daily staging, and return row, key, run and file counts per month.

    Daily appends leave many small files, which slow every read.
    """
    return compact_by_month(Snapshot(spark, data_dir).sandbox(DAILY))
