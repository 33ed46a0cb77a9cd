"""Planning and dry-run queries over a snapshot."""

from contextlib import suppress
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neolake.conventions import DELTA, FULL, Days
from neolake.errors import MissingHighWaterMarkError
from neolake.plans.dry_run import outcomes_by_page, outcomes_by_window
from neolake.plans.landing import quota_use_by_day, retention_by_document
from neolake.plans.windows import (
    days_to_load,
    build_request_windows,
    find_requests_to_retry,
)
from neolake.snapshot import AS_OF, Snapshot


def load_window_plan(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the windows that FULL and DELTA runs would request. DELTA has none without a high-water mark.

    This shows how many requests a run will make before it starts.
    """
    runs = Snapshot(spark, data_dir).runs
    plans = []
    for mode in (FULL, DELTA):
        with suppress(MissingHighWaterMarkError):
            windows = build_request_windows(
                spark, days_to_load(runs, mode, as_of), mode
            )
            plans.append(windows.select(F.lit(mode).alias("run_mode"), "*"))
    return reduce(DataFrame.unionByName, plans)


def feed_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed requests to retry because their latest response is unusable.

    An HTTP 200 with a malformed body needs a retry, just like an error status.
    """
    return find_requests_to_retry(Snapshot(spark, data_dir).feed_documents)


def window_load_metrics(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count the records a FULL daily load would read, reject, skip and insert per window.

    This is a dry run, so it shows in advance whether a FULL run is worth its cost.
    """
    snapshot = Snapshot(spark, data_dir)
    return outcomes_by_window(
        snapshot.feed_documents, snapshot.daily, Days.through(as_of)
    )


def page_load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records a FULL catalog load would read, reject, skip and insert per page.

    This is a dry run. Many duplicate entries suggest that the pagination shifted between requests.
    """
    snapshot = Snapshot(spark, data_dir)
    return outcomes_by_page(snapshot.catalog_pages, snapshot.catalog)


def request_quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak API request count over a rolling hour, and the number of throttled requests.

    Comparing the two reveals the API's effective rate limit.
    """
    snapshot = Snapshot(spark, data_dir)
    return quota_use_by_day(snapshot.feed_documents, snapshot.catalog_pages)


def landing_retention_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which feed documents a reload or correction still needs, and the size in bytes of the rest.

    The same date ranges are fetched many times, so much of the landing zone can move to cold storage.
    """
    return retention_by_document(Snapshot(spark, data_dir).feed_documents)
