"""Queries that build warehouse tables from a snapshot and return their contents."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from neolake.conventions import FULL
from neolake.functions import loaded_since
from neolake.schemas import CATALOG, DAILY
from neolake.snapshot import AS_OF, Sandbox, Snapshot
from neolake.warehouse import dimensions, facts
from neolake.warehouse.arrivals import StagingIncrement
from neolake.warehouse.star import (
    DIM_OBJECT,
    FACT_APPROACH,
    build_star,
    enrich_approaches,
    refresh_star,
)

# Default watermark for incremental refreshes.
LAST_BUILT = datetime(2024, 1, 1)


def warehouse_refresh(
    spark: SparkSession, data_dir: str, last_built: datetime = LAST_BUILT
) -> DataFrame:
    """Upsert rows staged since ``last_built`` into the star schema and return all facts joined to their objects.

    The result matches a full rebuild at the cost of an incremental load.
    """
    lake = Snapshot(spark, data_dir).sandbox(DAILY, CATALOG)
    build_star(lake, before=last_built)
    refresh_star(
        lake,
        _get_increment_since(lake, last_built),
        lake.read(CATALOG).filter(loaded_since(last_built)),
    )
    return enrich_approaches(
        lake.table(FACT_APPROACH).read(), lake.table(DIM_OBJECT).read()
    )


def dim_object_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest staged record for each object.

    All values come from a single row, so a record never mixes two reports.
    """
    latest_df = dimensions.latest_records(Snapshot(spark, data_dir).daily)
    return Sandbox(spark).table(dimensions.DIM_LATEST).replace(latest_df)


def dim_object_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the object dimension from staging, then upsert the landed feed into it.

    This keeps the dimension current between loads. An older day never overwrites a newer one.
    """
    snapshot = Snapshot(spark, data_dir)
    table = Sandbox(spark).table(dimensions.DIM_DESCRIPTION)
    table.replace(dimensions.latest_descriptions(snapshot.daily))
    return dimensions.merge_descriptions(table, snapshot.feed_documents)


def dim_object_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each object's name, size and hazard flag, with validity date ranges.

    This supports point-in-time lookups of an object's attributes.
    """
    history_df = dimensions.description_history(Snapshot(spark, data_dir).daily)
    return Sandbox(spark).table(dimensions.DIM_HISTORY).replace(history_df)


def dim_history_refresh(
    spark: SparkSession, data_dir: str, last_built: datetime = LAST_BUILT
) -> DataFrame:
    """Build the history as of ``last_built``, then recompute it for objects with rows loaded since then.

    A late-arriving row can split a version or merge two, so new versions cannot simply be appended.
    """
    lake = Snapshot(spark, data_dir).sandbox(DAILY)
    daily_df = lake.read(DAILY)
    table = lake.table(dimensions.DIM_HISTORY)
    table.replace(
        dimensions.description_history(daily_df.filter(~loaded_since(last_built)))
    )
    return dimensions.refresh_history(
        table, daily_df, _get_increment_since(lake, last_built)
    )


def object_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one profile per object across both staging tables.

    Profiles show which source is missing an object and where the hazard flags conflict.
    """
    snapshot = Snapshot(spark, data_dir)
    return dimensions.object_profiles(snapshot.daily, snapshot.catalog)


def approach_catalog_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each staged approach to its catalogue record as of the approach's load time.

    The as-of join never leaks later data, so past reports and training data are reproducible.
    """
    snapshot = Snapshot(spark, data_dir)
    return dimensions.join_catalog_as_of_load(snapshot.daily, snapshot.catalog)


def fact_approach_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate object count, hazardous object count, minimum miss distance and maximum velocity by day.

    Dashboards read this small table instead of staging.
    """
    return (
        Sandbox(spark)
        .table(facts.FACT_DAILY)
        .replace(facts.daily_facts(Snapshot(spark, data_dir).daily))
    )


def fact_daily_refresh(
    spark: SparkSession, data_dir: str, last_built: datetime = LAST_BUILT
) -> DataFrame:
    """Build the daily facts as of ``last_built``, then refresh the days with rows loaded since then.

    Only the affected days are recomputed, and the result matches a full rebuild.
    """
    lake = Snapshot(spark, data_dir).sandbox(DAILY)
    table = lake.table(facts.FACT_DAILY)
    facts.build_daily_facts(table, lake.read(DAILY).filter(~loaded_since(last_built)))
    return facts.refresh_daily_facts(table, _get_increment_since(lake, last_built))


def fact_catalog_approaches(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the past and predicted approaches listed in the catalogue, which the catalogue load only counts.

    They extend centuries before and after the feed's date range.
    """
    approaches_df = facts.listed_approaches(
        Snapshot(spark, data_dir).catalog_pages, as_of
    )
    return Sandbox(spark).table(facts.FACT_LISTED).replace(approaches_df)


def _get_increment_since(lake: Sandbox, last_built: datetime) -> StagingIncrement:
    """Select new rows by their lineage columns, since a snapshot does not track what a build has consumed."""
    return StagingIncrement.of(lake.read(DAILY).filter(loaded_since(last_built)), lake)
