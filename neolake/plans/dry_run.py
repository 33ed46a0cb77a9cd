"""Dry run of a FULL load: count the landed entries by outcome without loading them.

Each entry is rejected (invalid), stored (its key is already staged), inserted (it is in the first document for a new
key) or repeated (it is a duplicate in a later document).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neolake.conventions import FULL, Days
from neolake.functions import date_text_within, is_true, over_calendar, within
from neolake.operators import leading_rows, lookup, summarize_keys, with_preceding
from neolake.plans.windows import build_request_windows, full_window_start
from neolake.schemas import CATALOG, DAILY
from neolake.scratch import materialize
from neolake.sources.catalog import PAGE_ORDER, catalog_entries
from neolake.sources.documents import FETCH_ORDER
from neolake.sources.feed import feed_entries

_OUTCOMES = (
    "records_read",
    "records_rejected",
    "records_stored",
    "records_inserted",
    "records_read - records_rejected - records_stored - records_inserted AS records_repeated",
)


def outcomes_by_window(
    documents: DataFrame, staged: DataFrame, days: Days
) -> DataFrame:
    """Count daily load outcomes for each weekly window in the date range, with a running total of inserted rows."""
    entry_counts = (
        feed_entries(documents)
        .filter(within("day", days))
        .groupBy(*DAILY.key, "day", *FETCH_ORDER)
        .agg(
            F.count("*").alias("n_read"),
            F.count_if(F.isnull("reason")).alias("n_sound"),
        )
    )
    key_summary = summarize_keys(
        entry_counts,
        staged.filter(date_text_within("date", days)),
        DAILY.key,
        F.min("day").alias("day"),
        F.sum("n_read").alias("n_read"),
        F.sum("n_sound").alias("n_sound"),
        F.expr(
            "min_by(n_sound, (fetched_ts, fetch_id)) FILTER (WHERE n_sound > 0) AS n_first"
        ),
    )
    weekly_counts = key_summary.groupBy(
        full_window_start("day", days).alias("window_start")
    ).agg(
        F.expr("sum(n_read) AS records_read"),
        F.expr("sum(n_read - n_sound) AS records_rejected"),
        F.expr("sum(n_sound) FILTER (WHERE stored) AS records_stored"),
        F.expr("sum(n_first) FILTER (WHERE NOT stored) AS records_inserted"),
    )
    return (
        build_request_windows(documents.sparkSession, days, FULL)
        .join(weekly_counts, "window_start", "left")
        .fillna(0)
        .selectExpr("window_start", *_OUTCOMES)
        .withColumn(
            "inserted_so_far",
            F.sum("records_inserted").over(over_calendar("window_start")),
        )
    )


def outcomes_by_page(pages: DataFrame, staged: DataFrame) -> DataFrame:
    """Count catalog load outcomes for each landed page, with a running total of inserted rows."""
    entries = catalog_entries(pages, keep_empty=True).selectExpr(
        *PAGE_ORDER, "id", "entry_no", "reason IS NULL AS sound"
    )
    staged_ids = (
        staged.select(*CATALOG.key).distinct().withColumn("stored", F.lit(True))
    )
    entries = lookup(materialize(entries), staged_ids, CATALOG.key).withColumn(
        "stored", is_true("stored")
    )
    # Each document has exactly one row that is either its first entry or a placeholder with a null entry_no.
    read_counts = entries.groupBy("page_no").agg(
        F.expr("count_if(entry_no IS NULL OR entry_no = 0) AS n_documents"),
        F.expr("count_if(entry_no IS NULL AND sound OR entry_no = 0) AS n_readable"),
        F.expr("count(entry_no) AS records_read"),
        F.expr("count(entry_no) FILTER (WHERE NOT sound) AS records_rejected"),
        F.expr("count(entry_no) FILTER (WHERE sound AND stored) AS records_stored"),
    )
    insert_counts = (
        entries.filter("entry_no IS NOT NULL AND sound AND NOT stored")
        .transform(leading_rows, CATALOG.key, PAGE_ORDER)
        .groupBy("page_no")
        .agg(F.count("*").alias("records_inserted"))
    )
    page_counts = read_counts.join(insert_counts, "page_no", "left").fillna(0)
    page_counts = page_counts.selectExpr(
        "page_no", "n_documents", "n_readable", *_OUTCOMES
    )
    running_totals = with_preceding(
        page_counts,
        [],
        ["page_no"],
        sums={"inserted_so_far": F.col("records_inserted")},
    )
    return running_totals.withColumn(
        "inserted_so_far", F.expr("inserted_so_far + records_inserted")
    )
