"""Parse feed documents, which map each date to the objects making a close approach on that date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neolake.conventions import Days
from neolake.functions import is_number_text, parse_number, valid_day
from neolake.schemas import DAILY_SOURCE
from neolake.sources.documents import (
    ENTRY_COLUMNS,
    ENTRY_FIELDS,
    FETCH_ORDER,
    EMPTY_STRUCT,
    parse_bodies,
    filter_valid,
)

FEED_ENTRY = f"""struct<
    {ENTRY_FIELDS},
    close_approach_data array<struct<
        close_approach_date string,
        orbiting_body string,
        relative_velocity struct<kilometers_per_hour string>,
        miss_distance struct<kilometers string>
    >>
>"""


def filter_overlapping_requests(documents: DataFrame, date_range: Days) -> DataFrame:
    """Return documents whose request window overlaps ``date_range``; only these can contain valid entries for it."""
    return documents.filter(
        (F.col("end_date") >= date_range.first)
        & (F.col("start_date") <= date_range.last)
    )


def parse_feed(documents: DataFrame, entry_type: str) -> DataFrame:
    """Add the parsed ``document`` and a rejection ``reason`` (null for valid documents)."""
    fields = f"near_earth_objects map<string, array<{entry_type}>>"
    return parse_bodies(documents, fields, F.isnotnull("document.near_earth_objects"))


def skim_feed(documents: DataFrame) -> DataFrame:
    """Run :func:`parse_feed` without parsing entry fields, for jobs that do not need them."""
    return parse_feed(documents, EMPTY_STRUCT)


def feed_entries(documents: DataFrame) -> DataFrame:
    """Explode the feed into one row per entry and one per invalid document, in a single pass. Supports streaming input.

    Each row has the source columns plus ``fetch_id``, ``fetched_ts``, ``entry_no`` (its index in that date's array),
    ``day`` (the parsed ``date``, if valid) and ``reason`` (the first validation failure, or null if the row is valid).
    Only the first approach of each entry is read.
    """
    entries_by_date = parse_feed(documents, FEED_ENTRY).select(
        *FETCH_ORDER,
        "start_date",
        "end_date",
        "reason",
        F.explode_outer("document.near_earth_objects").alias("date", "entries"),
    )
    entries = (
        entries_by_date.withColumn("day", valid_day("date"))
        .select("*", F.posexplode_outer("entries").alias("entry_no", "entry"))
        .filter("entry_no IS NOT NULL OR reason IS NOT NULL")
        .selectExpr(
            "*", *ENTRY_COLUMNS, "get(entry.close_approach_data, 0) AS approach"
        )
    )
    speed = F.col("approach.relative_velocity.kilometers_per_hour")
    distance = F.col("approach.miss_distance.kilometers")
    rejection_reason = (
        F.when(F.expr("(day BETWEEN start_date AND end_date) IS NOT TRUE"), "bad_day")
        .when(
            F.expr("est_diameter_min IS NULL OR est_diameter_max IS NULL"),
            "no_diameter",
        )
        .when(
            F.expr("coalesce(array_size(entry.close_approach_data), 0) = 0"),
            "no_approach",
        )
        .when(~(is_number_text(speed) & is_number_text(distance)), "bad_number")
    )
    typed_df = entries.withColumns(
        {
            "close_approach_date": F.col("approach.close_approach_date"),
            "velocity_kph": parse_number(speed),
            "miss_distance_km": parse_number(distance),
            "orbiting_body": F.col("approach.orbiting_body"),
            "reason": F.coalesce("reason", rejection_reason),
        }
    )
    return typed_df.select(*FETCH_ORDER, "entry_no", *DAILY_SOURCE, "day", "reason")


def flatten_feed(documents: DataFrame) -> DataFrame:
    """Return the valid entries from all valid documents, including duplicates."""
    return filter_valid(feed_entries(documents))
