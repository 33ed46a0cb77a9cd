"""Data quality audits and profiling queries for a snapshot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from neolake.conventions import Days
from neolake.plans.windows import high_water_mark
from neolake.quality import completeness, drift, profile, rules
from neolake.schemas import CATALOG_SOURCE, DAILY, DAILY_SOURCE, LEDGER
from neolake.snapshot import AS_OF, Snapshot


def late_entry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed entries behind the high-water mark that were never staged.

    DELTA runs will not load these entries, so they indicate that a backfill is needed.
    """
    snapshot = Snapshot(spark, data_dir)
    return completeness.find_late_entries(
        snapshot.feed_documents, snapshot.daily, high_water_mark(snapshot.runs)
    )


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each key with rejected feed entries as already staged, recoverable or lost.

    Only lost keys need to be reported to the API provider.
    """
    snapshot = Snapshot(spark, data_dir)
    return completeness.classify_rejected_keys(snapshot.feed_documents, snapshot.daily)


def coverage_gaps(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Find date ranges with no staged rows and report how much of each can be backfilled from landed documents.

    Landed days only need a reload; the rest must be fetched from the API.
    """
    snapshot = Snapshot(spark, data_dir)
    return completeness.find_staging_gaps(
        snapshot.daily, snapshot.feed_documents, Days.through(as_of)
    )


def null_key_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per day, the entries that a load would reinsert if null ids did not compare equal.

    This measures the impact of the null-safe key comparison used by the loads.
    """
    snapshot = Snapshot(spark, data_dir)
    return completeness.compare_null_key_rules(snapshot.feed_documents, snapshot.daily)


def feed_catalog_reconciliation(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Reconcile each object's staged approach dates with those listed in the catalog.

    The catalog serves as a second source, revealing approaches missing from the feed.
    """
    snapshot = Snapshot(spark, data_dir)
    return completeness.reconcile_approaches(
        snapshot.catalog_pages, snapshot.daily, Days.through(as_of)
    )


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, cardinality, skew and range for every source column in both staging tables.

    A high top count suggests a hot key, and an unexpected range suggests incorrect units.
    """
    snapshot = Snapshot(spark, data_dir)
    daily_df = snapshot.daily.select(*DAILY_SOURCE)
    catalog_df = snapshot.catalog.select(*CATALOG_SOURCE)
    return profile.profile_columns({"neo_daily": daily_df, "neo_catalog": catalog_df})


def staging_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the findings table, with one row per rule violation in daily staging.

    Run this before building the warehouse. Staging is not modified.
    """
    return rules.check_staging(Snapshot(spark, data_dir).sandbox(DAILY, LEDGER))


def repeated_key_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in daily staging and classify their root cause.

    The cause shows whether the fix belongs in the API, the scheduler or the load.
    """
    snapshot = Snapshot(spark, data_dir)
    return rules.classify_duplicates(snapshot.daily, snapshot.runs)


def staging_growth_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-end totals and load lag for daily staging.

    The history is derived from the lineage columns, so no earlier table versions are needed.
    """
    return profile.growth_by_month(Snapshot(spark, data_dir).daily)


def source_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields in API responses to detect added, removed or renamed fields.

    An explicit schema silently reads a renamed field as null; this query exposes the drift.
    """
    snapshot = Snapshot(spark, data_dir)
    return drift.profile_json_fields(snapshot.feed_documents, snapshot.catalog_pages)


def feed_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes to an approach's speed, distance or hazard flag between consecutive API responses.

    The loads keep the first response, so this shows how stale the loaded values can become.
    """
    return drift.approach_revisions(Snapshot(spark, data_dir).feed_documents)


def catalog_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes to an object's magnitude, size or hazard flag between consecutive API responses.

    This shows how often catalog staging needs to be synced.
    """
    return drift.object_revisions(Snapshot(spark, data_dir).catalog_pages)
