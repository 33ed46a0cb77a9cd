"""Shared parsing helpers for feed documents and catalog pages."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# HTTP status codes.
OK = 200
NOT_FOUND = 404
THROTTLED = 429

# Entry fields common to both document types, and the columns they map to.
ENTRY_FIELDS = """
    id string,
    name string,
    is_potentially_hazardous_asteroid boolean,
    estimated_diameter struct<meters struct<estimated_diameter_min double, estimated_diameter_max double>>
"""
ENTRY_COLUMNS = (
    "entry.id",
    "entry.name",
    "entry.is_potentially_hazardous_asteroid AS is_potentially_hazardous",
    "entry.estimated_diameter.meters.estimated_diameter_min AS est_diameter_min",
    "entry.estimated_diameter.meters.estimated_diameter_max AS est_diameter_max",
)

# Use as an array element type to count and syntax-check elements at less than half the cost of fully parsing them.
EMPTY_STRUCT = "struct<>"

FETCH_ORDER = ("fetched_ts", "fetch_id")

_MARKER = f"_{uuid4().hex}"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_broken",
}


def parse_bodies(responses: DataFrame, fields: str, condition: Column) -> DataFrame:
    """Parse each body into ``document`` using the ``fields`` schema, and add a rejection ``reason`` (null if valid).

    The reason is ``bad_status`` for any status other than 200, and ``bad_body`` if the body is malformed JSON, does
    not match the declared types or fails ``condition``. ``document`` is null for rejected responses.
    """
    # from_json stops after the first value. To detect trailing content, wrap the body in an array before a sentinel:
    # extra content causes a syntax error, adds an element or closes the array. The random name prevents spoofing.
    wrapped_body = F.concat(
        F.lit(f'{{"{_MARKER}":['), "body", F.lit(f',{{"{_MARKER}":true}}]}}')
    )
    schema = f"{_MARKER} array<struct<{fields}, {_MARKER} boolean>>, _broken string"
    is_http_ok = F.equal_null("http_status", F.lit(OK))
    # Filters on a generator's output cannot be pushed down, so each body is parsed only once.
    parsed_df = responses.select(
        "*",
        F.inline(
            F.array(F.from_json(F.when(is_http_ok, wrapped_body), schema, _STRICT_JSON))
        ),
    )
    parsed_df = parsed_df.withColumn("document", F.get(_MARKER, 0))
    is_valid = (
        F.expr(f"get({_MARKER}, 1).{_MARKER} IS TRUE AND _broken IS NULL") & condition
    )
    return parsed_df.select(
        *responses.columns,
        F.when(is_valid, F.col("document")).alias("document"),
        F.when(~is_http_ok, "bad_status").when(~is_valid, "bad_body").alias("reason"),
    )


def filter_valid(df: DataFrame) -> DataFrame:
    """Return the documents or entries that passed validation."""
    return df.filter("reason IS NULL").drop("reason")


def filter_rejected(df: DataFrame) -> DataFrame:
    """Return the documents and entries that failed validation, with their rejection reasons."""
    return df.filter("reason IS NOT NULL")


def latest_entry_order() -> list[Column]:
    """Return sort expressions that order by most recent fetch first, then by entry position within the document."""
    return [F.desc("fetched_ts"), F.desc("fetch_id"), F.asc("entry_no")]
