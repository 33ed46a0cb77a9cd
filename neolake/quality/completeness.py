"""Completeness checks that reconcile staging with the data received from the API."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neolake.conventions import Days
from neolake.functions import (
    calendar,
    date_text_within,
    is_true,
    over_calendar,
    valid_day,
)
from neolake.operators import summarize_keys, unseen_groups, whole_key
from neolake.schemas import CATALOG, DAILY
from neolake.sources.catalog import flatten_catalog, latest_per_object
from neolake.sources.documents import FETCH_ORDER, filter_valid
from neolake.sources.feed import (
    filter_overlapping_requests,
    feed_entries,
    flatten_feed,
    skim_feed,
)


def find_late_entries(
    documents: DataFrame, staged: DataFrame, watermark: date | None
) -> DataFrame:
    """Find late-arriving keys: landed but unstaged, and dated on or before ``watermark``, so DELTA runs skip them.

    Each row has the key's first document, its delay in days after the approach, and whether any entry is hazardous.
    """
    up_to_watermark = F.col("date") <= F.lit(watermark and watermark.isoformat())
    entries = flatten_feed(
        documents.filter(F.col("start_date") <= F.lit(watermark))
    ).filter(up_to_watermark)
    first_fetch = F.min(F.struct(*FETCH_ORDER))
    key_summary = entries.groupBy(whole_key(DAILY.key)).agg(
        first_fetch["fetch_id"].alias("fetch_id"),
        F.datediff(first_fetch["fetched_ts"], F.min("day")).alias("days_late"),
        F.count_distinct("fetch_id").alias("n_documents"),
        F.bool_or(is_true("is_potentially_hazardous")).alias("any_hazardous"),
    )
    return unseen_groups(key_summary, staged.filter(up_to_watermark), DAILY.key)


def find_skipped_objects(
    pages: DataFrame, staged: DataFrame, resume_page: int
) -> DataFrame:
    """Find catalog objects that are not staged and appear only on pages before ``resume_page``.

    DELTA runs resume from the staged row count rather than the staged keys, so they will never load these objects.
    """
    objects = (
        flatten_catalog(pages)
        .groupBy(whole_key(CATALOG.key))
        .agg(
            F.min("page_no").alias("first_page"),
            F.max("page_no").alias("last_page"),
            F.count("*").alias("n_entries"),
            F.bool_or(is_true("is_potentially_hazardous")).alias("any_hazardous"),
        )
        .filter(F.col("last_page") < resume_page)
    )
    return unseen_groups(objects, staged, CATALOG.key)


def classify_rejected_keys(documents: DataFrame, staged: DataFrame) -> DataFrame:
    """Return each key that has rejected feed entries, with its latest rejection reason and recovery status.

    ``fate`` is ``staged`` if the key is already in staging, ``loadable`` if a valid entry for it has landed, and
    otherwise ``lost``, meaning it can only be recovered from the API.
    """
    is_rejected = F.isnotnull("reason")
    latest_reject = F.max(
        F.when(is_rejected, F.struct(*FETCH_ORDER, "entry_no", "reason"))
    )
    key_summary = summarize_keys(
        feed_entries(documents)
        .filter("entry_no IS NOT NULL")
        .select(*DAILY.key, *FETCH_ORDER, "entry_no", "reason"),
        staged,
        DAILY.key,
        F.count_if(is_rejected).alias("n_rejected"),
        F.count_if(~is_rejected).alias("n_sound"),
        latest_reject["fetch_id"].alias("last_fetch_id"),
        latest_reject["reason"].alias("last_reason"),
    )
    status = (
        F.when(F.col("stored"), "staged")
        .when(F.col("n_sound") > 0, "loadable")
        .otherwise("lost")
    )
    return (
        key_summary.filter("n_rejected > 0").withColumn("fate", status).drop("stored")
    )


def find_staging_gaps(staged: DataFrame, documents: DataFrame, days: Days) -> DataFrame:
    """Find gaps of consecutive days with no staged rows, counting the days covered by a readable landed document."""
    staged_days = (
        staged.filter(date_text_within("date", days)).select("date").distinct()
    )
    staged_days = staged_days.select(valid_day("date").alias("day")).dropna()
    first_day = F.greatest("start_date", F.lit(days.first))
    last_day = F.least("end_date", F.lit(days.last))
    landed_days = (
        filter_valid(
            skim_feed(
                filter_overlapping_requests(documents, days).filter(
                    "start_date <= end_date"
                )
            )
        )
        .select(
            F.explode(F.sequence(first_day, last_day)).alias("day"),
            F.lit(True).alias("landed"),
        )
        .distinct()
    )
    # Both broadcasts have one row per day. Gaps and islands: day minus row number is constant for consecutive days.
    return (
        calendar(staged.sparkSession, days)
        .join(F.broadcast(staged_days), "day", "left_anti")
        .join(F.broadcast(landed_days), "day", "left")
        .withColumn(
            "stretch", F.date_sub("day", F.row_number().over(over_calendar("day")))
        )
        .groupBy("stretch")
        .agg(
            F.min("day").alias("gap_start"),
            F.max("day").alias("gap_end"),
            F.count("*").cast("int").alias("n_days"),
            F.count("landed").cast("int").alias("n_days_landed"),
        )
        .drop("stretch")
    )


def compare_null_key_rules(documents: DataFrame, staged: DataFrame) -> DataFrame:
    """Count each day's new entries under null-safe equality and under plain equality, where null ids never match.

    The difference, ``reloaded``, is the number of rows a plain anti-join would reinsert on every run.
    """
    return (
        summarize_keys(
            flatten_feed(documents).select(*DAILY.key),
            staged,
            DAILY.key,
            F.count("*").alias("n"),
        )
        .groupBy("date")
        .agg(
            F.expr("sum(n) AS n_entries"),
            F.expr("sum(IF(id IS NULL, n, 0)) AS n_null_ids"),
            F.expr("sum(IF(NOT stored, n, 0)) AS new_null_safe"),
            F.expr("sum(IF(NOT stored OR id IS NULL, n, 0)) AS new_plain"),
        )
        .withColumn("reloaded", F.expr("new_plain - new_null_safe"))
    )


def reconcile_approaches(pages: DataFrame, staged: DataFrame, days: Days) -> DataFrame:
    """Count each catalog object's approach days in the date range that appear in the catalog, staging, or both.

    The two sources are unioned and grouped rather than joined, so they are partially aggregated before the shuffle.
    """
    day = F.when(date_text_within("date", days), valid_day("date")).alias("day")
    dates = F.filter(
        "approaches.close_approach_date",
        lambda date_str: date_text_within(date_str, days),
    )
    entries = flatten_catalog(pages, read_approaches=True).withColumn("dates", dates)
    catalog = latest_per_object(entries).select(
        "id", F.explode_outer("dates").alias("date")
    )
    staged = staged.filter(F.isnotnull("id") & date_text_within("date", days))
    approaches = catalog.select("id", day, F.lit(True).alias("in_list")).union(
        staged.select("id", day, F.lit(False))
    )
    return (
        approaches.groupBy("id", "day")
        .agg(
            F.expr("bool_or(in_list) AS listed"),
            F.expr("bool_or(NOT in_list) AS staged"),
        )
        .groupBy("id")
        .agg(
            F.expr("bool_or(listed) AS catalogued"),
            F.expr("count(day) FILTER (WHERE listed AND staged) AS n_both"),
            F.expr("count(day) FILTER (WHERE NOT staged) AS n_only_listed"),
            F.expr("count(day) FILTER (WHERE NOT listed) AS n_only_staged"),
            F.expr("min(day) FILTER (WHERE NOT staged) AS first_missing_day"),
        )
        .filter("catalogued")
        .drop("catalogued")
    )
