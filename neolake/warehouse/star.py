"""The star: ``dwh.fact_approach``, with one row per object and day, and ``dwh.dim_object``, which describes them."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neolake.frames import cached
from neolake.functions import loaded_since
from neolake.operators import first_per_key, join_on, lookup, merge
from neolake.schemas import CATALOG, DAILY
from neolake.session import run_concurrently
from neolake.storage.lake import Lake
from neolake.warehouse.arrivals import StagingIncrement
from neolake.warehouse.cleaning import approaches, catalogued

DIM_OBJECT = "dwh.dim_object"
FACT_APPROACH = "dwh.fact_approach"

_FACT_KEY = ["id", "approach_day"]
_FACT_COLUMNS = [*_FACT_KEY, "velocity_kph", "miss_distance_km", "orbiting_body"]
_DESCRIPTION_COLUMNS = ["name", "is_potentially_hazardous"]


def build_star(lake: Lake, before: datetime | None = None) -> None:
    """Rebuild both tables from staging, optionally using only rows loaded earlier than ``before``.

    Both read the same staging version, so every fact has exactly one dimension row. Neither is published until
    both are written. The dimension is published first, so readers never see orphaned facts.
    """
    load_filter = ~loaded_since(before) if before else F.lit(True)
    daily_df = lake.read(DAILY).filter(load_filter)
    catalog_df = lake.read(CATALOG).filter(load_filter)
    dim_table = lake.table(DIM_OBJECT)
    fact_table = lake.table(FACT_APPROACH)
    with cached(_deduplicate_approaches(daily_df)) as approaches_df:
        prepared_dim, prepared_fact = run_concurrently(
            lake.spark,
            lambda: dim_table.prepare(
                _build_object_dimension(approaches_df, catalog_df)
            ),
            lambda: fact_table.prepare(
                approaches_df.select(*_FACT_COLUMNS), monthly_by="approach_day"
            ),
        )
    dim_table.publish(prepared_dim)
    fact_table.publish(prepared_fact)


def refresh_star(
    lake: Lake, arrival: StagingIncrement, new_in_catalog: DataFrame
) -> None:
    """Upsert the days and catalogue objects that have new rows into both tables, matching a full rebuild.

    Only the affected monthly partitions of daily staging and the fact table are read.
    """
    catalog_df = lookup(
        lake.read(CATALOG), new_in_catalog.select("id").distinct(), ["id"], "left_semi"
    )
    should_update = F.expr(
        "new.in_catalog OR NOT old.in_catalog AND new.described_on >= old.described_on"
    )
    with cached(_deduplicate_approaches(arrival.rows)) as approaches_df:
        dim_df = _build_object_dimension(approaches_df, catalog_df)
        fact_df = approaches_df.select(*_FACT_COLUMNS)
        lake.table(DIM_OBJECT).rewrite(
            lambda target_df: merge(target_df, dim_df, ["id"], update_if=should_update)
        )
        lake.table(FACT_APPROACH).rewrite(
            lambda target_df: merge(target_df, fact_df, _FACT_KEY), days=arrival.days
        )


def enrich_approaches(fact_df: DataFrame, dim_df: DataFrame) -> DataFrame:
    """Join each fact to its object's name, hazard flag, magnitude and ``in_catalog`` flag."""
    return join_on(
        fact_df.select(*_FACT_COLUMNS), dim_df.drop("described_on"), ["id"], "inner"
    )


def _build_object_dimension(
    approaches_df: DataFrame, catalog_df: DataFrame
) -> DataFrame:
    """Build one row per object from the catalogue, falling back to its latest approach (dated ``described_on``)."""
    catalog_dim_df = catalogued(catalog_df).selectExpr(
        "id", *_DESCRIPTION_COLUMNS, "absolute_magnitude_h", "true AS in_catalog"
    )
    latest_df = first_per_key(approaches_df, ["id"], [F.desc("approach_day")])
    feed_dim_df = latest_df.selectExpr(
        "id",
        *_DESCRIPTION_COLUMNS,
        "false AS in_catalog",
        "approach_day AS described_on"
    )
    return catalog_dim_df.unionByName(
        feed_dim_df.join(catalog_df.select("id").distinct(), "id", "left_anti"),
        allowMissingColumns=True,
    )


def _deduplicate_approaches(daily_df: DataFrame) -> DataFrame:
    """Deduplicate staging to one row per object and day, and select the columns needed to build both tables."""
    return approaches(daily_df).select(*_FACT_COLUMNS, *_DESCRIPTION_COLUMNS)
