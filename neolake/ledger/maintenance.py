"""Maintenance jobs for the stored ledger. Each updates it atomically and is safe to rerun."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neolake.conventions import FAILED, IN_PROGRESS
from neolake.functions import short_message, timestamp
from neolake.ledger.reports import count_rows_per_run
from neolake.operators import first_per_key, lookup, merge, table_order
from neolake.schemas import CATALOG, DAILY, LEDGER, RUN_REPORT
from neolake.session import run_concurrently
from neolake.storage.lake import Lake
from neolake.storage.store import current_runs

AMBIGUOUS_REPORTS_TABLE = "tech.ambiguous_reports"
RUN_REPORTS_TABLE = "tech.run_reports"
RUN_STATE_TABLE = "tech.run_state"

# Columns that a closing report may update. A run's name and start time are immutable.
CLOSING_COLUMNS = ("run_status", "run_message", "records_inserted", "run_end_ts")

ABANDONED_MESSAGE = "Run abandoned: it never reported its end"


def merge_reports(lake: Lake, reports: DataFrame) -> DataFrame:
    """Update each ledger run that has exactly one distinct report, and return all runs with an ``outcome`` column.

    The report takes precedence even if it is older or contains nulls. Conflicting reports are quarantined in
    ``tech.ambiguous_reports`` and not applied. Reports for unknown runs are ignored.
    """
    report = F.struct(*RUN_REPORT)
    updates = (
        reports.groupBy("run_id")
        .agg(
            F.min(report).alias("report"),
            (F.min(report) != F.max(report)).alias("ambiguous"),
        )
        .select("run_id", *[f"report.{name}" for name in CLOSING_COLUMNS], "ambiguous")
        .withColumn("run_message", short_message("run_message"))
    )
    outcome = F.expr(
        "CASE new.ambiguous WHEN true THEN 'ambiguous' WHEN false THEN 'updated' ELSE 'untouched' END"
    )

    def apply_updates(ledger: DataFrame) -> DataFrame:
        merged = merge(
            current_runs(ledger),
            updates,
            LEDGER.key,
            update_if=~F.col("new.ambiguous"),
            insert=False,
        )
        return merged.withColumn("outcome", outcome)

    def quarantine() -> None:
        ambiguous_keys = (
            updates.filter("ambiguous")
            .join(lake.read(LEDGER), "run_id", "left_semi")
            .select(*LEDGER.key)
        )
        conflicting_reports = lookup(
            reports.select(*RUN_REPORT), ambiguous_keys, LEDGER.key, "left_semi"
        )
        lake.add_missing(
            AMBIGUOUS_REPORTS_TABLE, conflicting_reports.distinct(), list(RUN_REPORT)
        )

    runs, _ = run_concurrently(
        lake.spark,
        lambda: lake.table(LEDGER.name).rewrite(apply_updates, remarks=["outcome"]),
        quarantine,
    )
    return runs


def append_run_reports(lake: Lake, reports: DataFrame) -> None:
    """Append closing reports to ``tech.run_reports`` without deduplicating them."""
    lake.table(RUN_REPORTS_TABLE).append(reports.select(*RUN_REPORT))


def publish_run_state(lake: Lake) -> DataFrame:
    """Publish each run's latest record by end time, across the ledger and reports, to ``tech.run_state``.

    Unlike the ledger, this includes runs whose opening row was lost, flagged as ``inserted``. Reports take precedence
    over the ledger when end times tie. ``n_records`` counts the run's ledger row and every report received for it.
    """
    ledger_records = lake.runs().select(*RUN_REPORT, F.lit(False).alias("reported"))
    records = ledger_records.unionByName(
        lake.table(RUN_REPORTS_TABLE).read().withColumn("reported", F.lit(True))
    )

    sort_order = [
        F.desc_nulls_last("run_end_ts"),
        F.desc("reported"),
        *table_order(RUN_REPORT),
    ]
    latest_records = first_per_key(records, LEDGER.key, sort_order).select(*RUN_REPORT)
    run_stats = records.groupBy("run_id").agg(
        F.count("*").alias("n_records"), F.bool_and("reported").alias("inserted")
    )
    state = latest_records.withColumn("run_message", short_message("run_message")).join(
        run_stats, "run_id"
    )
    return lake.table(RUN_STATE_TABLE).replace(state)


def close_stale_runs(
    lake: Lake, now: datetime, timeout: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Mark crashed runs that have been open longer than ``timeout`` as FAILED and record their stored row counts.

    Returns the ledger with these runs flagged as ``closed``.
    """
    row_counts = count_rows_per_run(lake.read(DAILY), lake.read(CATALOG))
    is_stale = (F.col("run_status") == IN_PROGRESS) & (
        F.col("run_start_ts") < timestamp(now - timeout)
    )
    closing_values = {
        "run_status": F.lit(FAILED),
        "run_message": F.lit(ABANDONED_MESSAGE),
        "records_inserted": F.zeroifnull("stored_rows"),
        "run_end_ts": timestamp(now),
    }
    updates = {
        name: F.when(F.col("closed"), value).otherwise(F.col(name))
        for name, value in closing_values.items()
    }

    def apply_updates(ledger: DataFrame) -> DataFrame:
        return (
            current_runs(ledger)
            .join(row_counts, "run_id", "left")
            .withColumn("closed", is_stale)
            .withColumns(updates)
        )

    return lake.table(LEDGER.name).rewrite(apply_updates, remarks=["closed"])
