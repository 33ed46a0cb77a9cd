"""Object dimensions: current state, SCD Type 2 history, and profiles that combine the feed and the catalog."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from neolake.functions import finite_numbers, positive, valid_day
from neolake.operators import (
    as_of_join,
    first_per_key,
    merge,
    narrow_to,
    newest_per_key,
)
from neolake.schemas import DAILY_SOURCE
from neolake.scratch import materialize
from neolake.sources.documents import latest_entry_order
from neolake.sources.feed import flatten_feed
from neolake.storage.table import Table
from neolake.warehouse.arrivals import StagingIncrement
from neolake.warehouse.cleaning import approaches, catalogued, filter_identified_rows

DIM_LATEST = "dwh.dim_object_latest"
DIM_DESCRIPTION = "dwh.dim_object_description"
DIM_HISTORY = "dwh.dim_object_history"

DESCRIPTION_COLUMNS = (
    "name",
    "est_diameter_min",
    "est_diameter_max",
    "is_potentially_hazardous",
)


def latest_records(daily: DataFrame) -> DataFrame:
    """Return the full staged record for each object's latest day. Nulls are not filled from older rows."""
    return newest_per_key(
        filter_identified_rows(daily), ["id"], prefer=[F.desc("date")]
    ).select(*DAILY_SOURCE, "run_id")


def refresh_latest_records(dimension: Table, arrival: StagingIncrement) -> DataFrame:
    """Merge a staging increment into the :func:`latest_records` table and return the updated table."""
    updates = latest_records(arrival.rows)
    return dimension.rewrite(
        lambda existing: merge(
            existing, updates, ["id"], update_if=F.expr("new.date >= old.date")
        )
    )


def latest_descriptions(daily: DataFrame) -> DataFrame:
    """Return each object's latest day, with its name, size and hazard flag on that day."""
    return latest_records(daily).select(
        "id", F.to_date("date").alias("last_day"), *DESCRIPTION_COLUMNS
    )


def merge_descriptions(dimension: Table, documents: DataFrame) -> DataFrame:
    """Upsert feed entries into the :func:`latest_descriptions` table; an older day never overwrites a newer one.

    Returns the table's rows with their ``action``: inserted, updated or kept.
    """
    entries = flatten_feed(documents).filter("id IS NOT NULL")
    latest = first_per_key(entries, ["id"], [F.desc("day"), *latest_entry_order()])
    updates = finite_numbers(
        latest.select("id", F.col("day").alias("last_day"), *DESCRIPTION_COLUMNS)
    )
    should_update = F.expr("new.last_day >= old.last_day")
    return dimension.rewrite(
        lambda existing: merge(existing, updates, ["id"], update_if=should_update),
        remarks=["action"],
    )


def description_history(daily: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each object's name, size and hazard flag; ``valid_to`` is null for current rows.

    The window input has one row per object and day, which bounds partition size however often an object is reported.
    """
    window = Window.partitionBy("id").orderBy("valid_from")
    description = F.struct(*DESCRIPTION_COLUMNS)
    object_days = approaches(daily).select(
        "id", *DESCRIPTION_COLUMNS, F.col("approach_day").alias("valid_from")
    )
    changes = object_days.withColumns(
        {
            "day_no": F.row_number().over(window),
            "all_days": F.count("*").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
            "changed": ~description.eqNullSafe(F.lag(description).over(window)),
        }
    ).filter("changed")
    return changes.select(
        "id",
        F.row_number().over(window).alias("version_no"),
        *DESCRIPTION_COLUMNS,
        "valid_from",
        F.lead("valid_from").over(window).alias("valid_to"),
        (
            F.coalesce(F.lead("day_no").over(window), F.col("all_days") + 1)
            - F.col("day_no")
        ).alias("n_days"),
    )


def refresh_history(
    history: Table, daily: DataFrame, arrival: StagingIncrement
) -> DataFrame:
    """Recompute the :func:`description_history` table for objects with newly staged rows.

    A late row can split a version or merge two, so each affected object's history is rebuilt from all its rows.
    Returns the table's rows, with the recomputed ones flagged as ``refreshed``.
    """
    affected_ids = materialize(arrival.keys.select("id").dropna().distinct())
    rebuilt = description_history(narrow_to(daily, affected_ids, ["id"])).join(
        affected_ids, "id"
    )

    def replace_versions(existing: DataFrame) -> DataFrame:
        unchanged = existing.join(affected_ids, "id", "left_anti")
        return unchanged.withColumn("refreshed", F.lit(False)).unionByName(
            rebuilt.withColumn("refreshed", F.lit(True))
        )

    return history.rewrite(replace_versions, remarks=["refreshed"])


def object_profiles(daily: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per object in either source, with its presence, attributes and any hazard flag conflict."""
    feed_stats = daily.filter("id IS NOT NULL").groupBy("id")
    feed_stats = feed_stats.agg(
        F.count_distinct(valid_day("date")).alias("n_days"),
        F.min(valid_day("date")).alias("first_day"),
        F.max(valid_day("date")).alias("last_day"),
        F.min(positive("miss_distance_km")).alias("closest_miss_km"),
        F.expr("bool_or(is_potentially_hazardous) AS ever_hazardous"),
        F.expr("bool_or(NOT is_potentially_hazardous) AS ever_harmless"),
    )
    joined = catalogued(catalog).join(feed_stats, "id", "full")
    return joined.selectExpr(
        "id",
        "CASE WHEN run_id IS NULL THEN 'feed_only' WHEN n_days IS NULL THEN 'catalog_only' ELSE 'both' END AS presence",
        "name",
        "absolute_magnitude_h",
        "n_close_approaches",
        "is_potentially_hazardous AS catalog_hazardous",
        "zeroifnull(n_days) AS n_days",
        "first_day",
        "last_day",
        "closest_miss_km",
        """CASE is_potentially_hazardous WHEN true THEN ever_harmless WHEN false THEN ever_hazardous END IS TRUE
           AS flag_conflict""",
    )


def join_catalog_as_of_load(daily: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join each daily staging row to the latest catalog record available at its load time (a point-in-time join)."""
    versions = newest_per_key(catalog.filter("id IS NOT NULL"), ["id", "run_created_d"])
    versions = versions.select(
        "id", "run_created_d", "run_id", "absolute_magnitude_h", "n_close_approaches"
    )
    daily_rows = daily.select("id", "date", "run_created_d")
    return as_of_join(
        daily_rows, versions, ["id"], "run_created_d", "known"
    ).selectExpr(
        *daily_rows.columns,
        "known.run_id AS catalog_run_id",
        "known.run_created_d AS catalog_loaded_ts",
        "known.absolute_magnitude_h",
        "known.n_close_approaches",
    )
