"""Run the streaming jobs by replaying a snapshot, with a stop and a restart halfway through.

Jobs that support out-of-order input receive the newer half first, so half of all records arrive late.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neolake.ledger.runs import to_report_schema
from neolake.schemas import CATALOG, CATALOG_SOURCE, DAILY, DAILY_SOURCE, LEDGER
from neolake.snapshot import Sandbox, Snapshot
from neolake.streaming import loads, monitors, runs
from neolake.streaming.replay import replay


def stream_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into daily staging and return the inserted rows.

    Latency is one trigger interval instead of a day, and late documents need no backfill.
    """
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.sandbox(DAILY)
    replay(
        partial(loads.load_as_landed, lake=lake),
        [(snapshot.feed_documents, "fetched_ts")],
    )
    return lake.own(lake.read(DAILY)).select(*DAILY_SOURCE, "run_name")


def stream_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed catalog pages and return the latest entry for each object.

    The latest fetch time takes precedence, so pages may arrive out of order.
    """
    lake = Sandbox(spark)
    pages = Snapshot(spark, data_dir).catalog_pages
    replay(
        partial(loads.follow_catalog, lake=lake),
        [(pages, "fetched_ts")],
        in_order=False,
    )
    return loads.live_catalog(lake).select(*CATALOG_SOURCE, "fetch_id", "page_no")


def stream_key_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed stream on (id, date), with a watermark delay that spans the whole snapshot.

    Consumers receive no duplicates, and the watermark bounds the state size.
    """
    lake = Sandbox(spark)
    documents = Snapshot(spark, data_dir).feed_documents
    time_span = (
        documents.agg(F.max("fetched_ts") - F.min("fetched_ts")).first()[0]
        or timedelta()
    )
    job = partial(
        loads.pass_keys_once, lake=lake, horizon=time_span + timedelta(days=1)
    )
    replay(job, [(documents, "fetched_ts")], in_order=False)
    return loads.distinct_entries(lake).select(
        *DAILY.key, "fetch_id", "velocity_kph", "miss_distance_km"
    )


def stream_fact_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily approach facts directly from the feed stream.

    Late documents update their day, and an object that appears in several batches is counted once.
    """
    lake = Sandbox(spark)
    documents = Snapshot(spark, data_dir).feed_documents
    replay(
        partial(monitors.follow_daily_facts, lake=lake),
        [(documents, "fetched_ts")],
        in_order=False,
    )
    return monitors.live_daily_facts(lake)


def stream_object_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each object's latest description and closest approach so far.

    Each batch writes only the objects that changed.
    """
    lake = Sandbox(spark)
    documents = Snapshot(spark, data_dir).feed_documents
    replay(
        partial(monitors.track_objects, lake=lake),
        [(documents, "fetched_ts")],
        in_order=False,
    )
    return monitors.OBJECTS.read(lake)


def stream_hazard_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per close Earth approach of a hazardous object.

    The hazard flag may come from the feed or the catalog, and restarts do not create duplicate alerts.
    """
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.sandbox(CATALOG)
    replay(
        partial(monitors.raise_alerts, lake=lake),
        [(snapshot.feed_documents, "fetched_ts")],
        in_order=False,
    )
    return lake.table(monitors.ALERTS).read()


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily request outcome counts for both endpoints.

    Distinguishes throttling, timeouts and malformed response bodies in near real time.
    """
    lake = Sandbox(spark)
    snapshot = Snapshot(spark, data_dir)
    archives = [
        (snapshot.feed_documents, "fetched_ts"),
        (snapshot.catalog_pages, "fetched_ts"),
    ]
    replay(partial(monitors.watch_fetches, lake=lake), archives, in_order=False)
    return monitors.FETCH_HEALTH.read(lake)


def stream_ledger_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge streamed completion reports into the run ledger and return the result.

    A late or duplicate report never overwrites a newer state.
    """
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.sandbox(LEDGER)
    replay(
        partial(runs.apply_reports, lake=lake),
        [(snapshot.reports, "run_end_ts")],
        in_order=False,
    )
    return to_report_schema(lake.runs())


def stream_run_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each run to its first report within six hours, or flag it as timed out.

    A hung run emits no events, so it can only be detected by its missing report.
    """
    lake = Sandbox(spark)
    snapshot = Snapshot(spark, data_dir)
    archives = [(snapshot.runs, "run_start_ts"), (snapshot.reports, "run_end_ts")]
    replay(partial(runs.watch_timeouts, lake=lake), archives, in_order=False)
    return runs.run_outcomes(lake)
