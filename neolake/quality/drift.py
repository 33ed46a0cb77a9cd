"""Detect schema drift and value revisions in API responses over time."""

import json
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neolake.operators import first_per_key, with_preceding
from neolake.schemas import CATALOG, DAILY
from neolake.sources.catalog import flatten_catalog, parse_catalog
from neolake.sources.documents import FETCH_ORDER
from neolake.sources.feed import flatten_feed, parse_feed

# In compact JSON, capture the field names, punctuation and nulls before the next non-null scalar, then match it.
_JSON_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NEXT_VALUE_PATTERN = rf"\G((?:[\[\]{{}},]|null|{_JSON_STRING_PATTERN}:)*+)(?:{_JSON_STRING_PATTERN}|[^\]}},]++)"


def profile_json_fields(documents: DataFrame, pages: DataFrame) -> DataFrame:
    """Profile each JSON field path per source: entry count, null count, and first and last seen timestamps.

    There are many entries but few distinct JSON shapes, so values are masked in the JVM, entries are grouped by
    shape, and only the distinct shapes are traversed in Python.
    """
    feed = parse_feed(documents, entry_type="string").selectExpr(
        "'feed' AS source",
        "fetched_ts",
        "explode(map_values(document.near_earth_objects)) AS entries",
    )
    catalog = parse_catalog(pages, entry_type="string").selectExpr(
        "'catalog' AS source", "fetched_ts", "document.near_earth_objects AS entries"
    )
    entries = feed.unionByName(catalog).select(
        "source", "fetched_ts", F.explode("entries").alias("entry")
    )
    shapes = (
        entries.where(F.startswith("entry", F.lit("{")))
        .groupBy(
            "source",
            F.regexp_replace("entry", _NEXT_VALUE_PATTERN, "$1 0").alias("shape"),
        )
        .agg(
            F.count("*").alias("n"),
            F.min("fetched_ts").alias("first"),
            F.max("fetched_ts").alias("last"),
        )
    )
    return (
        shapes.select("*", F.explode(_field_paths("shape")).alias("path", "has_null"))
        .groupBy("source", "path")
        .agg(
            F.sum("n").alias("n_entries"),
            F.expr("sum(IF(has_null, n, 0)) AS n_null"),
            F.min("first").alias("first_seen_ts"),
            F.max("last").alias("last_seen_ts"),
        )
    )


def _field_paths(json_col: str) -> Column:
    """Map each dotted field path in a JSON string to whether it is ever null. Paths omit array indexes."""

    def walk(value: object, prefix: str) -> Iterator[tuple[str, bool]]:
        if isinstance(value, list):
            for element in value:
                yield from walk(element, prefix)
        elif isinstance(value, dict):
            for name, child in value.items():
                yield prefix + name, child is None
                yield from walk(child, f"{prefix}{name}.")

    @F.pandas_udf("map<string, boolean>")
    def extract_paths(json_strings: pd.Series) -> pd.Series:
        return json_strings.map(
            lambda json_str: dict(sorted(set(walk(json.loads(json_str), ""))))
        )

    return extract_paths(json_col)


def approach_revisions(documents: DataFrame) -> DataFrame:
    """Return changes to an approach's velocity, miss distance or hazard flag between consecutive feed responses."""
    tracked_cols = ("velocity_kph", "miss_distance_km", "is_potentially_hazardous")
    return _find_revisions(flatten_feed(documents), DAILY.key, tracked_cols)


def object_revisions(pages: DataFrame) -> DataFrame:
    """Return changes to an object's magnitude, diameter or hazard flag between consecutive catalog responses."""
    tracked_cols = (
        "absolute_magnitude_h",
        "est_diameter_min",
        "est_diameter_max",
        "is_potentially_hazardous",
    )
    return _find_revisions(flatten_catalog(pages), CATALOG.key, tracked_cols)


def _find_revisions(
    entries: DataFrame, key: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Find changes between a key's versions (its first entry per response). A key's history may not fit in one task."""
    versions = first_per_key(
        entries.where("id IS NOT NULL"), [*key, "fetch_id"], ["entry_no"]
    )
    previous = {"previous": F.struct(*FETCH_ORDER, *tracked_cols)}
    with_previous = with_preceding(
        versions.select(*key, *FETCH_ORDER, *tracked_cols),
        key,
        FETCH_ORDER,
        maxima=previous,
    )
    unchanged = " AND ".join(f"{name} <=> previous.{name}" for name in tracked_cols)
    output_cols = ("fetch_id", *tracked_cols)
    return with_previous.where(
        f"previous IS NOT NULL AND NOT ({unchanged})"
    ).selectExpr(
        *key,
        *output_cols,
        *[f"previous.{name} AS previous_{name}" for name in output_cols],
    )
