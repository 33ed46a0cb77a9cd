"""SQL access to a lake or an export."""

from pyspark.sql import DataFrame, SparkSession

from neolake.ledger.runs import utc_now
from neolake.snapshot import Snapshot
from neolake.storage.lake import Lake
from neolake.streaming import loads, monitors, runs

# Streaming jobs leave superseded rows in their tables; these readers filter them out.
_READERS = {
    loads.LIVE_CATALOG: loads.live_catalog,
    monitors.DAILY_FACTS: monitors.live_daily_facts,
    monitors.OBJECTS.name: monitors.OBJECTS.read,
    monitors.FETCH_HEALTH.name: monitors.FETCH_HEALTH.read,
    runs.RUN_OUTCOMES: lambda lake: runs.run_outcomes(lake, utc_now()),
}


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register each table's current snapshot as a temporary view without the schema prefix; return the view names."""
    snapshot = Snapshot(spark, data_dir)
    lake_view_names = [
        register_table(snapshot.lake, name) for name in snapshot.lake.table_names()
    ]
    views = dict(
        feed_documents=snapshot.feed_documents,
        catalog_pages=snapshot.catalog_pages,
        neo_daily=snapshot.daily,
        neo_catalog=snapshot.catalog,
        run_ledger=snapshot.runs,
        run_updates=snapshot.reports,
        load_params=snapshot.params,
    )
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted({*lake_view_names, *views})


def register_table(lake: Lake, table_name: str) -> str:
    """Register a table's current snapshot as a temporary view without the schema prefix; return the view name."""
    view_name = table_name.partition(".")[2]
    _read(lake, table_name).createOrReplaceTempView(view_name)
    return view_name


def _read(lake: Lake, table_name: str) -> DataFrame:
    return (
        _READERS[table_name](lake)
        if table_name in _READERS
        else lake.table(table_name).read()
    )
