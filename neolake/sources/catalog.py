"""Parse the catalog, a paginated list of all known objects with their past and predicted approaches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neolake.operators import first_per_key
from neolake.schemas import CATALOG_SOURCE
from neolake.sources.documents import (
    ENTRY_COLUMNS,
    ENTRY_FIELDS,
    FETCH_ORDER,
    EMPTY_STRUCT,
    latest_entry_order,
    parse_bodies,
    filter_valid,
)

LISTED_APPROACH = "struct<close_approach_date string, orbiting_body string>"

PAGE_ORDER = ("page_no", *FETCH_ORDER)


def parse_catalog(pages: DataFrame, entry_type: str) -> DataFrame:
    """Add the parsed ``document``, its ``total_pages`` and a rejection ``reason`` (null for valid pages)."""
    fields = f"page struct<total_pages bigint>, near_earth_objects array<{entry_type}>"
    has_required_fields = F.expr(
        "document.near_earth_objects IS NOT NULL AND document.page.total_pages IS NOT NULL"
    )
    return parse_bodies(pages, fields, has_required_fields).withColumn(
        "total_pages", F.col("document.page.total_pages")
    )


def parse_catalog_metadata(pages: DataFrame) -> DataFrame:
    """Run :func:`parse_catalog` without parsing entry fields, for jobs that do not need them."""
    return parse_catalog(pages, EMPTY_STRUCT)


def catalog_entries(
    pages: DataFrame, *, read_approaches: bool = False, keep_empty: bool = False
) -> DataFrame:
    """Explode pages into one row per entry and one per invalid page, in a single pass. Supports streaming input.

    Each row has the source columns plus ``page_no``, ``fetched_ts``, ``fetch_id``, ``entry_no`` (its index in the
    page), ``total_pages`` and ``reason`` (the first validation failure, or null if the row is valid).

    Args:
        read_approaches: Include the ``approaches`` array, which makes up most of a page and is otherwise only counted.
        keep_empty: Also emit a row for each valid page with no entries, with null ``entry_no`` and ``reason``.
    """
    approach_type = LISTED_APPROACH if read_approaches else EMPTY_STRUCT
    entry_type = f"struct<{ENTRY_FIELDS}, absolute_magnitude_h double, close_approach_data array<{approach_type}>>"
    entries = parse_catalog(pages, entry_type).select(
        *PAGE_ORDER,
        "total_pages",
        "reason",
        F.posexplode_outer("document.near_earth_objects").alias("entry_no", "entry"),
    )
    if not keep_empty:
        entries = entries.filter("entry_no IS NOT NULL OR reason IS NOT NULL")
    typed_df = entries.selectExpr(
        "*",
        *ENTRY_COLUMNS,
        "entry.absolute_magnitude_h",
        "entry.close_approach_data AS approaches",
        "bigint(array_size(entry.close_approach_data)) AS n_close_approaches",
    )
    reason = (
        F.when(F.isnull("entry_no"), F.col("reason"))
        .when(
            F.expr("est_diameter_min IS NULL OR est_diameter_max IS NULL"),
            "no_diameter",
        )
        .when(F.isnull("approaches"), "no_approach")
    )
    extra_cols = ["approaches"] if read_approaches else []
    return typed_df.select(
        *PAGE_ORDER,
        "entry_no",
        "total_pages",
        *CATALOG_SOURCE,
        *extra_cols,
        reason.alias("reason"),
    )


def flatten_catalog(pages: DataFrame, *, read_approaches: bool = False) -> DataFrame:
    """Return the valid entries from all valid pages, including duplicates."""
    return filter_valid(catalog_entries(pages, read_approaches=read_approaches))


def latest_per_object(entries: DataFrame) -> DataFrame:
    """Deduplicate by object id, keeping the first entry from the most recently fetched page that lists the object."""
    return first_per_key(entries.filter("id IS NOT NULL"), ["id"], latest_entry_order())
