"""Ledger maintenance and reporting queries that run against a snapshot."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from neolake.conventions import Days
from neolake.ledger import maintenance, reports
from neolake.ledger.runs import to_report_schema
from neolake.schemas import CATALOG, DAILY, LEDGER
from neolake.snapshot import AS_OF, AS_OF_TIME, Snapshot
from neolake.views import register_table


def ledger_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge closing reports into the ledger and return it with each run's merge outcome.

    Runs that finish externally send their reports later. Conflicting reports are not applied.
    """
    snapshot = Snapshot(spark, data_dir)
    return to_report_schema(
        maintenance.merge_reports(snapshot.sandbox(LEDGER), snapshot.reports), "outcome"
    )


def ledger_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of every run found in the ledger or in a report.

    Unlike the ledger, the result includes runs whose opening row was lost.
    """
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.sandbox(LEDGER)
    maintenance.append_run_reports(lake, snapshot.reports)
    maintenance.publish_run_state(lake)
    return to_report_schema(
        spark.table(register_table(lake, maintenance.RUN_STATE_TABLE)),
        "n_records",
        "inserted",
    )


def stale_run_closure(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF_TIME
) -> DataFrame:
    """Close runs that have been open for more than a day and return the updated ledger.

    Crashed runs never write a closing row, so they are marked FAILED with the number of rows they actually wrote.
    """
    lake = Snapshot(spark, data_dir).sandbox(LEDGER, DAILY, CATALOG)
    return to_report_schema(maintenance.close_stale_runs(lake, now), "closed")


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize run counts, row counts and durations by load and status.

    This is the starting point for monitoring load health.
    """
    return reports.summarize_runs(Snapshot(spark, data_dir).runs)


def ledger_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's reported row count with its stored row count.

    Detects incorrect counts and rows written by runs that never succeeded or were never logged.
    """
    snapshot = Snapshot(spark, data_dir)
    return reports.reconcile_row_counts(snapshot.runs, snapshot.daily, snapshot.catalog)


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that overlapped with other runs of the same load.

    Without concurrency control, these runs may have inserted duplicate keys.
    """
    return reports.count_overlapping_runs(Snapshot(spark, data_dir).runs)


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each streak of consecutive failed runs and when the load recovered.

    A long streak indicates an outage, which a failure count alone would not reveal.
    """
    return reports.find_failure_streaks(Snapshot(spark, data_dir).runs)


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed runs by normalized error message to find recurring causes.

    Numbers are masked and stack traces are removed so that similar errors are counted together.
    """
    snapshot = Snapshot(spark, data_dir)
    return reports.group_failure_causes(snapshot.runs, snapshot.reports)


def midnight_skipped_days(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find days that DELTA runs skipped because the previous run crossed midnight.

    A watermark derived from such a run's end time is later than the last day it requested.
    """
    snapshot = Snapshot(spark, data_dir)
    return reports.find_skipped_days(snapshot.runs, snapshot.daily, Days.through(as_of))


def load_freshness_history(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report whether each load ran on each scheduled day and how far it lagged.

    Dates use the schedule's time zone, so late-evening runs are attributed to the correct day.
    """
    return reports.compute_daily_freshness(
        Snapshot(spark, data_dir).runs, Days.through(as_of)
    )
