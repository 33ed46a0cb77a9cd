"""Extraction, flattening and validation queries that run on a snapshot directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from neolake.conventions import FULL, Days
from neolake.plans.windows import build_request_windows
from neolake.schemas import CATALOG_SOURCE, DAILY_SOURCE
from neolake.scratch import create_scratch_dir
from neolake.snapshot import AS_OF, Snapshot
from neolake.sources.catalog import flatten_catalog
from neolake.sources.clients import RecordedClient
from neolake.sources.extract import (
    extract_catalog,
    extract_feed,
    landed_by_page,
    landed_by_window,
    pages_to_request,
)
from neolake.sources.feed import flatten_feed
from neolake.sources.landing import LandingZone


def feed_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid feed entry as a typed row, with the id of its source document.

    These rows are the input to every feed load, audit and stream. Duplicates are kept.
    """
    return flatten_feed(Snapshot(spark, data_dir).feed_documents).select(
        "fetch_id", *DAILY_SOURCE
    )


def catalog_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid catalogue entry as a typed row, with its page number and position on the page.

    Downstream steps use the page and position to order duplicates of an object.
    """
    entries_df = flatten_catalog(Snapshot(spark, data_dir).catalog_pages)
    return entries_df.select(
        "fetch_id", "entry_no", "page_no", "total_pages", *CATALOG_SOURCE
    )


def feed_window_extract(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Extract every window of a FULL run from recorded API responses, and report what landed for each.

    Landing raw responses allows a load to be rerun without calling the API again.
    """
    client = RecordedClient(documents=Snapshot(spark, data_dir).feed_documents)
    landing = LandingZone(spark, create_scratch_dir(spark)).feed
    windows_df = build_request_windows(spark, Days.through(as_of), FULL)
    extract_feed(client, windows_df, landing)
    return landed_by_window(windows_df, landing.read())


def catalog_page_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every catalogue page from recorded API responses, and report which pages landed.

    A failed page is recorded and does not block the others.
    """
    client = RecordedClient(pages=Snapshot(spark, data_dir).catalog_pages)
    landing = LandingZone(spark, create_scratch_dir(spark)).catalog
    requested_pages_df = pages_to_request(spark, client)
    extract_catalog(client, requested_pages_df, landing)
    return landed_by_page(requested_pages_df, landing.read())
