"""Extract jobs: fetch date windows and pages in parallel and land the raw responses.

Failed requests are stored alongside successful ones as rows with their status. The loads quarantine these rows, and
the refetch plans and health stream are derived from them. Refetching lands only responses that have changed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neolake.sources.catalog import parse_catalog_metadata
from neolake.sources.clients import Client
from neolake.sources.documents import FETCH_ORDER, OK, filter_valid
from neolake.sources.landing import Landing


def extract_feed(client: Client, windows: DataFrame, landing: Landing) -> DataFrame:
    """Fetch the feed once per (``window_start``, ``window_end``) row, then land and return the responses."""
    return _land_new_responses(
        client.feed(windows), landing, ["start_date", "end_date"]
    )


def extract_catalog(client: Client, pages: DataFrame, landing: Landing) -> DataFrame:
    """Fetch each ``page_no`` once, then land and return the responses. A failed page does not stop the others."""
    return _land_new_responses(client.catalog(pages), landing, ["page_no"])


def pages_to_request(
    spark: SparkSession, client: Client, first_page: int = 0
) -> DataFrame:
    """Return the page numbers from ``first_page`` through the last page reported by the API."""
    return spark.range(first_page, max(client.page_count(), first_page)).toDF("page_no")


def landed_by_window(windows: DataFrame, documents: DataFrame) -> DataFrame:
    """Count the landed response bodies, bytes and failures for the requests starting in each window."""
    is_success = F.expr(f"http_status <=> {OK} AND body IS NOT NULL")
    daily_stats = documents.groupBy("start_date").agg(
        F.count_if(is_success).alias("n_landed"),
        F.sum(F.when(is_success, F.octet_length("body"))).alias("landed_bytes"),
        F.count_if(~is_success).alias("n_failed"),
    )
    dates_df = windows.withColumn(
        "start_date", F.explode(F.sequence("window_start", "window_end"))
    )
    totals = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("n_landed", "landed_bytes", "n_failed")
    ]
    return (
        dates_df.join(daily_stats, "start_date", "left")
        .groupBy("window_start", "window_end")
        .agg(*totals)
    )


def landed_by_page(requested_pages: DataFrame, pages: DataFrame) -> DataFrame:
    """Report whether a valid response landed for each requested page, with the latest one's id and entry count."""
    n_entries = (
        F.array_size("document.near_earth_objects").cast("bigint").alias("n_entries")
    )
    latest_df = (
        filter_valid(parse_catalog_metadata(pages))
        .groupBy("page_no")
        .agg(F.max(F.struct(*FETCH_ORDER, n_entries)).alias("page"))
    )
    return requested_pages.join(latest_df, "page_no", "left").selectExpr(
        "page_no", "page IS NOT NULL AS landed", "page.fetch_id", "page.n_entries"
    )


def _land_new_responses(
    responses: DataFrame, landing: Landing, request_keys: list[str]
) -> DataFrame:
    """Land new responses. A same-day duplicate of a request's latest response reuses its fetch id and is skipped."""
    landed_df = landing.read()
    min_fetch_date = responses.agg(
        F.min(F.to_date("fetched_ts")).cast("timestamp_ntz")
    ).scalar()
    content_hash = F.xxhash64(F.to_date("fetched_ts"), "http_status", "body")
    latest_response = F.max(
        F.struct(*FETCH_ORDER, content_hash.alias("content"))
    ).alias("last")
    latest_df = (
        landed_df.filter(F.col("fetched_ts") >= min_fetch_date)
        .groupBy(*request_keys)
        .agg(latest_response)
    )
    is_duplicate = (content_hash == F.col("last.content")) & (
        F.col("fetched_ts") > F.col("last.fetched_ts")
    )
    fetch_id = F.when(is_duplicate, F.col("last.fetch_id")).otherwise(F.col("fetch_id"))
    responses = (
        responses.join(latest_df, request_keys, "left")
        .withColumn("fetch_id", fetch_id)
        .select(*responses.columns)
    )
    landing.deliver(responses.join(landed_df, ["fetch_id", *request_keys], "left_anti"))
    return responses
