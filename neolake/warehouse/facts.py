"""Fact tables for close approaches."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from neolake.functions import positive
from neolake.operators import mark_stored, merge
from neolake.operators.merging import KEPT
from neolake.schemas import CATALOG
from neolake.sources.catalog import flatten_catalog, latest_per_object
from neolake.storage.table import Table
from neolake.warehouse.arrivals import StagingIncrement
from neolake.warehouse.cleaning import dated

FACT_DAILY = "dwh.fact_approach_daily"
FACT_LOAD = "dwh.fact_daily_load"
FACT_LISTED = "dwh.fact_catalog_approach"


def daily_facts(daily: DataFrame) -> DataFrame:
    """Aggregate by day: row count, distinct objects, distinct hazardous objects, min miss distance and max velocity.

    Pre-aggregating by object and day spreads a skewed day across tasks and turns distinct counts into plain counts.
    """
    object_stats = daily.groupBy("date", "id").agg(
        F.count("*").alias("n_rows"),
        F.bool_or("is_potentially_hazardous").alias("hazardous"),
        F.min(positive("miss_distance_km")).alias("closest_miss_km"),
        F.max(positive("velocity_kph")).alias("max_velocity_kph"),
    )
    daily_stats = object_stats.groupBy("date").agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("count(id) AS n_objects"),
        F.expr("count(id) FILTER (WHERE hazardous) AS n_hazardous"),
        F.expr("min(closest_miss_km) AS closest_miss_km"),
        F.expr("max(max_velocity_kph) AS max_velocity_kph"),
    )
    return dated(daily_stats).select("approach_day", *daily_stats.columns[1:])


def build_daily_facts(facts: Table, daily: DataFrame) -> DataFrame:
    """Write :func:`daily_facts` partitioned by month, so refreshes can skip most partitions; return the stored rows."""
    return facts.replace(daily_facts(daily), monthly_by="approach_day")


def refresh_daily_facts(facts: Table, arrival: StagingIncrement) -> DataFrame:
    """Recompute the days with newly staged rows in a table written by :func:`build_daily_facts`.

    Distinct counts are not additive, so each affected day is recomputed from all its rows. Only the affected monthly
    partitions are read and overwritten. Returns all the table's rows with their ``action``: inserted, updated or kept.
    """
    updates = daily_facts(arrival.rows)
    written = facts.rewrite(
        lambda existing: merge(existing, updates, ["approach_day"]),
        days=arrival.days,
        remarks=["action"],
    )
    return (
        facts.read()
        .join(written.select("approach_day", "action"), "approach_day", "left")
        .fillna({"action": KEPT})
    )


def load_facts(daily: DataFrame, catalog: DataFrame, run_id: str) -> DataFrame:
    """Compute load metrics per day: staging totals, rows added by the given run, and objects found in the catalog."""
    return (
        daily.groupBy("date", "id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("run_id") == run_id).alias("rows_added"),
            F.bool_or("is_potentially_hazardous").alias("hazardous"),
            F.min(positive("miss_distance_km")).alias("closest_miss_km"),
        )
        .transform(dated)
        .transform(mark_stored, catalog, CATALOG.key, "catalogued")
        .groupBy("approach_day")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(rows_added) AS rows_added"),
            F.expr("count(id) AS n_objects"),
            F.expr("count(id) FILTER (WHERE hazardous) AS n_hazardous"),
            F.expr("count(id) FILTER (WHERE catalogued) AS n_catalogued"),
            F.expr("min(closest_miss_km) AS closest_miss_km"),
        )
    )


def listed_approaches(pages: DataFrame, as_of: date) -> DataFrame:
    """Explode each object's latest catalog entry into past and predicted approaches, with days since the previous one.

    All rows for an object come from a single entry, which bounds the window partition size.
    """
    entries = latest_per_object(flatten_catalog(pages, read_approaches=True))
    exploded = entries.select("id", F.inline(F.array_distinct("approaches")))
    valid_approaches = dated(exploded.withColumnRenamed("close_approach_date", "date"))
    previous_day = F.lag("approach_day").over(
        Window.partitionBy("id", "orbiting_body").orderBy("approach_day")
    )
    return valid_approaches.select(
        "id",
        "approach_day",
        "orbiting_body",
        (F.col("approach_day") > as_of).alias("is_future"),
        F.datediff("approach_day", previous_day).alias("days_since_previous"),
    )
