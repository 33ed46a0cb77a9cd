"""Date ranges and request windows for the daily load."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from neolake.conventions import DAILY_LOAD, DELTA, FULL, WINDOW_DAYS, Days
from neolake.errors import MissingHighWaterMarkError
from neolake.functions import calendar
from neolake.ledger.runs import get_successful_runs
from neolake.operators import lookup
from neolake.scratch import materialize
from neolake.sources.documents import FETCH_ORDER
from neolake.sources.feed import skim_feed


def high_water_mark(runs: DataFrame) -> date | None:
    """Return the last day covered by a successful daily run, or None if there is none.

    A run logged without a mode, as in a legacy ledger, is assumed to have covered its end date.
    """
    last_day = F.expr("string(max(IF(run_mode IS NULL, date(run_end_ts), covered_to)))")
    watermark = get_successful_runs(runs, DAILY_LOAD).agg(last_day).first()[0]
    return date.fromisoformat(watermark) if watermark else None


def days_to_load(runs: DataFrame, mode: str, as_of: date) -> Days:
    """Return the date range through ``as_of``: all days for FULL, or those after the high-water mark for DELTA."""
    if mode == FULL:
        return Days.through(as_of)
    watermark = high_water_mark(runs)
    if watermark is None:
        raise MissingHighWaterMarkError(
            "A DELTA run needs an earlier daily run that succeeded"
        )
    return Days(watermark + timedelta(days=1), as_of)


def build_request_windows(spark: SparkSession, days: Days, mode: str) -> DataFrame:
    """Split the date range into numbered windows: daily for DELTA, otherwise weekly with the last one clipped."""
    window_size = 1 if mode == DELTA else WINDOW_DAYS
    return calendar(spark, days, "window_start", step=window_size).select(
        (F.datediff("window_start", F.lit(days.first)) / window_size + 1)
        .cast("int")
        .alias("window_no"),
        "window_start",
        F.least(F.date_add("window_start", window_size - 1), F.lit(days.last)).alias(
            "window_end"
        ),
    )


def full_window_start(day_col: str, days: Days) -> Column:
    """Return the start date of the FULL window containing ``day_col``, a day within the range."""
    return F.date_sub(day_col, F.datediff(day_col, F.lit(days.first)) % WINDOW_DAYS)


def find_requests_to_retry(documents: DataFrame) -> DataFrame:
    """Return the feed requests whose latest response is unreadable, with their consecutive failure counts."""
    request_key = ["start_date", "end_date"]
    fetch = F.struct(*FETCH_ORDER, "http_status").alias("fetch")
    responses = materialize(
        skim_feed(documents).select(
            *request_key, fetch, F.isnull("reason").alias("readable")
        )
    )
    failing_requests = (
        responses.groupBy(*request_key)
        .agg(
            F.count("*").alias("n_attempts"),
            F.max("fetch").alias("last"),
            F.max(F.when(F.col("readable"), F.col("fetch"))).alias("last_good"),
        )
        .filter("last IS DISTINCT FROM last_good")
    )
    failed_attempts = lookup(
        responses.filter("NOT readable"), failing_requests, request_key, "inner"
    )
    return (
        failed_attempts.filter("last_good IS NULL OR `fetch` > last_good")
        .groupBy(*request_key)
        .agg(
            F.first("n_attempts").alias("n_attempts"),
            F.count("*").alias("failed_since"),
            F.first("last.http_status").alias("last_status"),
            F.first("last.fetched_ts").alias("last_fetched_ts"),
            F.first("last_good.fetch_id").alias("last_good_fetch_id"),
        )
    )
