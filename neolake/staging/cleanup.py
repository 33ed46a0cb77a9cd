"""Deduplication, rollback and compaction jobs for the staging tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neolake.conventions import FAILED, Days
from neolake.frames import empty_df
from neolake.functions import month_of
from neolake.operators import WHOLE_KEY, lookup, mark_stored, newest_per_key, whole_key
from neolake.schemas import CATALOG, DAILY, LEDGER, TableSpec
from neolake.scratch import materialize
from neolake.session import run_concurrently
from neolake.staging.corrections import archive_table_name
from neolake.storage.lake import Lake


def deduplicate(lake: Lake, spec: TableSpec = DAILY) -> DataFrame:
    """Keep only the latest row per key, and return those rows with ``n_copies``, the key's original row count."""

    def keep_latest_per_key(staged_df: DataFrame) -> DataFrame:
        # Counting over the ranking window would shuffle all duplicates of a hot key into one task.
        keyed_df = staged_df.select("*", *whole_key(spec.key))
        dup_counts_df = (
            keyed_df.groupBy(WHOLE_KEY)
            .agg(F.count("*").alias("n_copies"))
            .filter("n_copies > 1")
        )
        return (
            newest_per_key(keyed_df, WHOLE_KEY)
            .join(dup_counts_df, WHOLE_KEY, "left")
            .fillna({"n_copies": 1})
        )

    return lake.table(spec.name).rewrite(keep_latest_per_key, remarks=["n_copies"])


def roll_back_failed_runs(lake: Lake) -> DataFrame:
    """Delete rows written by FAILED runs from both staging tables, and return counts per table and run.

    Rows replaced by a failed correction are restored. ``keys_lost`` counts the keys with no remaining row; the
    next FULL run reloads them. Only month partitions with deleted rows are rewritten.
    """
    # Materialize for accurate size statistics, so Spark broadcasts a small set of failed runs and avoids a shuffle.
    failed = materialize(
        lake.runs().filter(F.col("run_status") == FAILED).select(*LEDGER.key)
    )
    daily_df, catalog_df = run_concurrently(
        lake.spark,
        *[partial(_roll_back, lake, spec, failed) for spec in (DAILY, CATALOG)]
    )
    return daily_df.unionByName(catalog_df)


def _roll_back(lake: Lake, spec: TableSpec, failed: DataFrame) -> DataFrame:
    table = lake.table(spec.name)
    lineage_df = table.read().select("run_id", *spec.key)
    join_failed = partial(
        lookup,
        table=failed,
        key=LEDGER.key,
        counts=materialize(lineage_df.groupBy("run_id").count()),
    )
    removed_df = materialize(
        join_failed(lineage_df, how="left_semi").groupBy(*lineage_df.columns).count()
    )

    month = month_of(spec.monthly_by) if spec.monthly_by else F.lit("all")
    n_removed, months = removed_df.agg(F.sum("count"), F.collect_set(month)).first()
    days = Days(date.min, date.max, frozenset(months))
    if n_removed:
        restored_df = _find_rows_to_restore(removed_df, lake, spec, failed)
        table.rewrite(
            lambda staged_df: join_failed(staged_df, how="left_anti").unionByName(
                restored_df
            ),
            days=days,
            expected_rows=lambda staged_df: staged_df.count()
            - n_removed
            + restored_df.count(),
        )
    return (
        mark_stored(removed_df, table.read(days), spec.key, "remains")
        .groupBy(F.lit(spec.short_name).alias("table_name"), "run_id")
        .agg(
            F.sum("count").alias("rows_removed"),
            F.count_if(~F.col("remains")).alias("keys_lost"),
        )
    )


def _find_rows_to_restore(
    removed_df: DataFrame, lake: Lake, spec: TableSpec, failed: DataFrame
) -> DataFrame:
    """Return the archived rows that the removed rows replaced, tracing back past any also written by failed runs."""
    archive_table = lake.table(archive_table_name(spec))
    restored_df = empty_df(lake.spark, spec.columns)
    while archive_table.exists() and not removed_df.isEmpty():
        keys_df = removed_df.selectExpr("run_id AS replaced_by", *spec.key).distinct()
        prior_df = materialize(
            lookup(archive_table.read(), keys_df, keys_df.columns, "left_semi").drop(
                "replaced_by"
            )
        )
        restored_df = restored_df.unionByName(
            lookup(prior_df, failed, LEDGER.key, "left_anti")
        )
        removed_df = lookup(prior_df, failed, LEDGER.key, "left_semi")
    return restored_df


def compact_by_month(lake: Lake) -> DataFrame:
    """Compact daily staging into a few size-limited files per month, keeping every row; return monthly statistics.

    The table stays partitioned by month afterwards, so a DELTA load scans only the partitions that it loads.
    """
    table = lake.table(DAILY.name)
    compacted_df = table.rewrite(
        lambda df: df, monthly_by=DAILY.monthly_by, expected_rows=lambda df: df.count()
    )
    layout_df = compacted_df.select(
        *DAILY.key,
        "run_id",
        month_of("date").alias("month"),
        F.input_file_name().alias("file")
    )
    return layout_df.groupBy("month").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(F.struct(*DAILY.key)).alias("n_keys"),
        F.count_distinct("run_id").alias("n_runs"),
        F.count_distinct("file").alias("n_files"),
    )
