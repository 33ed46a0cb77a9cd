"""Jobs that apply source revisions to staging. Each is logged as a run and adds lineage to the rows it writes.

Replaced or deleted rows are archived first, so that rolling back the run can restore them.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neolake.conventions import Days
from neolake.frames import cached
from neolake.functions import finite_numbers
from neolake.ledger.runs import Run, logged_run
from neolake.operators import (
    WHOLE_KEY,
    first_per_key,
    key_bytes,
    lookup,
    merge,
    narrow_to,
    newest_per_key,
    whole_key,
)
from neolake.operators.merging import INSERTED, KEPT, UPDATED
from neolake.schemas import CATALOG, CATALOG_SOURCE, DAILY, DAILY_SOURCE, TableSpec
from neolake.scratch import materialize
from neolake.sources.catalog import flatten_catalog, latest_per_object
from neolake.sources.documents import latest_entry_order
from neolake.sources.feed import flatten_feed
from neolake.storage.lake import Lake

log = logging.getLogger(__name__)

DAILY_CORRECTION = "DAILY_CORRECTION"
CATALOG_SYNC = "CATALOG_SYNC"


def archive_table_name(spec: TableSpec) -> str:
    """Return the name of the table that archives rows removed by corrections, with the run id in ``replaced_by``."""
    return f"{spec.name}_replaced"


def latest_entries(documents_df: DataFrame) -> DataFrame:
    """Return the latest feed entry per key: its first valid entry in the most recent document that has one."""
    return finite_numbers(
        first_per_key(
            flatten_feed(documents_df), DAILY.key, latest_entry_order()
        ).select(*DAILY_SOURCE)
    )


def daily_corrections(latest_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Return the :func:`latest_entries` that are missing from staging or differ from any staged row with their key.

    Staged rows are aggregated to a count and min and max values per key before the join.
    They all match the source row if and only if both the min and the max do.
    """
    key = whole_key(DAILY.key)
    values = F.struct(*[name for name in DAILY_SOURCE if name not in DAILY.key])
    staged_stats_df = (
        finite_numbers(staged_df)
        .groupBy(key)
        .agg(
            F.count("*").alias("n_rows"),
            F.min(values).alias("least"),
            F.max(values).alias("greatest"),
        )
    )
    return (
        latest_df.select("*", *key)
        .join(staged_stats_df, WHOLE_KEY, "left")
        .filter(~(F.equal_null(values, "least") & F.equal_null(values, "greatest")))
        .select(
            *DAILY_SOURCE,
            F.when(F.isnull("n_rows"), INSERTED).otherwise(UPDATED).alias("action"),
            F.zeroifnull("n_rows").alias("rows_replaced"),
        )
    )


def correct_daily(lake: Lake, documents_df: DataFrame) -> DataFrame:
    """Upsert the latest feed values into daily staging; one row replaces all existing rows of a changed key.

    Only month partitions with entries in the documents are rewritten. Returns the rows written, with their
    ``action`` and ``rows_replaced``.
    """
    table = lake.table(DAILY.name)
    with (
        logged_run(lake, DAILY_CORRECTION, "Daily staging corrected") as run,
        cached(latest_entries(documents_df)) as latest_df,
    ):
        n_bytes, dates = latest_df.agg(
            key_bytes(DAILY.key), F.collect_set("date")
        ).first()

        def apply_corrections(staged_df: DataFrame) -> DataFrame:
            changes_df = materialize(
                daily_corrections(
                    latest_df, narrow_to(staged_df, latest_df, DAILY.key, n_bytes)
                )
            )
            updated_df = changes_df.filter(F.col("action") == UPDATED).selectExpr(
                *DAILY.key, "rows_replaced AS count"
            )
            _archive_replaced_rows(
                lake,
                DAILY,
                lookup(
                    staged_df, updated_df, DAILY.key, "left_semi", counts=updated_df
                ),
                run,
            )
            unchanged_df = lookup(staged_df, updated_df, DAILY.key, "left_anti")
            return unchanged_df.unionByName(
                run.stamp(changes_df), allowMissingColumns=True
            )

        written_df = run.own(
            table.rewrite(
                apply_corrections,
                days=Days.covering(dates),
                remarks=["action", "rows_replaced"],
            )
        )
        run.records_inserted = written_df.count()
    return written_df


def sync_catalog(lake: Lake, pages_df: DataFrame) -> DataFrame:
    """Upsert the latest pages into catalogue staging, leaving one row per id and keeping ids no longer listed.

    Returns the table's rows with their ``action`` (inserted, updated, unchanged or unlisted) and, if updated, the
    ``changed_columns``. Only inserted and updated rows get this run's lineage. Rows with a null id are archived.
    """
    compare_cols = [name for name in CATALOG_SOURCE if name not in CATALOG.key]
    changed_cols = F.concat_ws(
        ",",
        *[
            F.expr(f"IF(old.{name} <=> new.{name}, NULL, '{name}')")
            for name in compare_cols
        ],
    )
    action = F.col("action")
    audit_cols = {
        "action": F.when(F.isnull("new"), "unlisted")
        .when(action == KEPT, "unchanged")
        .otherwise(action),
        "changed_columns": F.when(action == UPDATED, changed_cols).otherwise(""),
    }
    with logged_run(lake, CATALOG_SYNC, "Catalogue staging synchronised") as run:
        source_df = run.stamp(
            finite_numbers(
                latest_per_object(flatten_catalog(pages_df)).select(*CATALOG_SOURCE)
            )
        )

        def merge_source(staged_df: DataFrame) -> DataFrame:
            target_df = newest_per_key(staged_df.filter("id IS NOT NULL"), CATALOG.key)
            merged_df = merge(
                target_df, source_df, CATALOG.key, update_if=changed_cols != ""
            ).withColumns(audit_cols)
            merged_df = materialize(merged_df.drop("old", "new"))
            updated_keys_df = merged_df.filter(action == UPDATED).select(*CATALOG.key)
            _archive_replaced_rows(
                lake,
                CATALOG,
                lookup(staged_df, updated_keys_df, CATALOG.key, "left_semi"),
                run,
            )
            if n_null_ids := _archive_replaced_rows(
                lake, CATALOG, staged_df.filter("id IS NULL"), run
            ):
                log.warning(
                    "%d rows without an id have moved to %s",
                    n_null_ids,
                    archive_table_name(CATALOG),
                )
            return merged_df

        synced_df = lake.table(CATALOG.name).rewrite(
            merge_source, remarks=list(audit_cols)
        )
        run.records_inserted = run.own(synced_df).count()
    return synced_df


def _archive_replaced_rows(lake: Lake, spec: TableSpec, df: DataFrame, run: Run) -> int:
    archive_df = df.withColumn("replaced_by", F.lit(run.run_id))
    return lake.add_missing(
        archive_table_name(spec), archive_df, ["replaced_by", *spec.key]
    )
