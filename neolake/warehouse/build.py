"""Build and incrementally refresh the warehouse from the staging tables."""

from datetime import date
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame

from neolake.conventions import DELTA, FULL
from neolake.ledger.runs import Run, logged_run
from neolake.schemas import CATALOG, DAILY
from neolake.session import run_concurrently
from neolake.storage.lake import Lake
from neolake.warehouse import dimensions, facts, star
from neolake.warehouse.arrivals import StagingIncrement

# Manifest of the staging files consumed as of the last successful update.
CONSUMED_FILES = "tech.warehouse_inputs"

WAREHOUSE_BUILD = "WAREHOUSE_BUILD"

TABLES = (
    star.DIM_OBJECT,
    star.FACT_APPROACH,
    dimensions.DIM_LATEST,
    dimensions.DIM_HISTORY,
    facts.FACT_DAILY,
    facts.FACT_LISTED,
)


def update_warehouse(
    lake: Lake, pages: DataFrame, as_of: date, rebuild: bool = False
) -> Run:
    """Update ``TABLES`` in a logged run: a full build the first time (FULL), then incremental merges (DELTA).

    Rows count as new if their staging file has not been consumed, regardless of which run wrote them or when it began.
    Rows deleted from staging, e.g. by a rollback, are removed from the warehouse only by a ``rebuild``.
    """
    manifest = lake.table(CONSUMED_FILES)
    mode = FULL if rebuild or not manifest.exists() else DELTA
    with logged_run(lake, WAREHOUSE_BUILD, "Warehouse up to date", mode) as run:
        # List files first: a file that arrives mid-update is merged again by the next update, which is idempotent.
        daily = lake.read(DAILY)
        catalog = lake.read(CATALOG)
        if mode == FULL:
            _rebuild(lake)
        else:
            consumed = set(manifest.read().toArrow()["path"].to_pylist())
            _refresh(
                lake,
                StagingIncrement.of(_read_excluding_files(consumed, daily), lake),
                _read_excluding_files(consumed, catalog),
            )
        lake.table(facts.FACT_LISTED).replace(facts.listed_approaches(pages, as_of))
        paths = pa.array(daily.inputFiles() + catalog.inputFiles(), pa.string())
        manifest.replace(lake.spark.createDataFrame(pa.table({"path": paths})))
    return run


def _read_excluding_files(excluded_paths: set[str], df: DataFrame) -> DataFrame:
    new_paths = [path for path in df.inputFiles() if path not in excluded_paths]
    return (
        df.sparkSession.read.schema(df.schema).parquet(*map(unquote, new_paths))
        if new_paths
        else df.limit(0)
    )


def _rebuild(lake: Lake) -> None:
    daily = lake.read(DAILY)
    run_concurrently(
        lake.spark,
        partial(star.build_star, lake),
        partial(
            lake.table(dimensions.DIM_LATEST).replace, dimensions.latest_records(daily)
        ),
        partial(
            lake.table(dimensions.DIM_HISTORY).replace,
            dimensions.description_history(daily),
        ),
        partial(facts.build_daily_facts, lake.table(facts.FACT_DAILY), daily),
    )


def _refresh(
    lake: Lake, increment: StagingIncrement, new_catalog_rows: DataFrame
) -> None:
    run_concurrently(
        lake.spark,
        partial(star.refresh_star, lake, increment, new_catalog_rows),
        partial(
            dimensions.refresh_latest_records,
            lake.table(dimensions.DIM_LATEST),
            increment,
        ),
        partial(
            dimensions.refresh_history,
            lake.table(dimensions.DIM_HISTORY),
            lake.read(DAILY),
            increment,
        ),
        partial(facts.refresh_daily_facts, lake.table(facts.FACT_DAILY), increment),
    )
