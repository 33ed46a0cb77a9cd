"""Schemas and keys for landed API responses, staging tables and control tables."""

from collections.abc import Mapping
from dataclasses import dataclass

Columns = Mapping[str, str]

_RESPONSE_COLUMNS = {
    "fetched_ts": "timestamp_ntz",
    "http_status": "int",
    "body": "string",
}
FEED_DOCUMENT = {
    "fetch_id": "bigint",
    "start_date": "date",
    "end_date": "date",
    **_RESPONSE_COLUMNS,
}
CATALOG_PAGE = {"fetch_id": "bigint", "page_no": "bigint", **_RESPONSE_COLUMNS}

DAILY_SOURCE = {
    "id": "string",
    "date": "string",
    "name": "string",
    "est_diameter_min": "double",
    "est_diameter_max": "double",
    "is_potentially_hazardous": "boolean",
    "close_approach_date": "string",
    "velocity_kph": "double",
    "miss_distance_km": "double",
    "orbiting_body": "string",
}
CATALOG_SOURCE = {
    "id": "string",
    "name": "string",
    "absolute_magnitude_h": "double",
    "is_potentially_hazardous": "boolean",
    "est_diameter_min": "double",
    "est_diameter_max": "double",
    "n_close_approaches": "bigint",
}
LINEAGE = {"run_id": "string", "run_name": "string", "run_created_d": "timestamp_ntz"}
RUN_START = {"run_id": "string", "run_name": "string", "run_start_ts": "timestamp_ntz"}
RUN_REPORT = {
    "run_id": "string",
    "run_name": "string",
    "run_status": "string",
    "run_message": "string",
    "records_inserted": "int",
    "run_start_ts": "timestamp_ntz",
    "run_end_ts": "timestamp_ntz",
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def resolve_table_name(table: str, overrides: Mapping[str, str]) -> str:
    """Resolve a ``schema.table`` name using ``overrides``, which can remap individual tables or entire schemas."""
    schema, _, name = table.partition(".")
    return overrides.get(table, f"{overrides.get(schema, schema)}.{name}")


@dataclass(frozen=True)
class TableSpec:
    """Specification of a table maintained by the load jobs.

    Loads match on ``key`` to distinguish new rows from existing ones; uniqueness is not enforced. ``required`` columns
    are never null. ``monthly_by`` names the date column used to partition the table by month.
    """

    name: str
    columns: Columns
    key: tuple[str, ...]
    required: tuple[str, ...]
    monthly_by: str | None = None

    @property
    def short_name(self) -> str:
        """The table name without its schema prefix."""
        return self.name.partition(".")[2]


DAILY = TableSpec(
    "stg.neo_daily",
    {**DAILY_SOURCE, **LINEAGE},
    key=("id", "date"),
    required=("date", *LINEAGE),
    monthly_by="date",
)
CATALOG = TableSpec(
    "stg.neo_catalog",
    {**CATALOG_SOURCE, **LINEAGE},
    key=("id",),
    required=("n_close_approaches", *LINEAGE),
)
FEED_QUARANTINE = TableSpec(
    "stg.feed_quarantine",
    {
        "fetch_id": "bigint",
        "date": "string",
        "entry_no": "int",
        "id": "string",
        "reason": "string",
    },
    key=("fetch_id", "date", "entry_no"),
    required=("fetch_id", "reason"),
)
CATALOG_QUARANTINE = TableSpec(
    "stg.catalog_quarantine",
    {
        "fetch_id": "bigint",
        "entry_no": "int",
        "page_no": "bigint",
        "id": "string",
        "reason": "string",
    },
    key=("fetch_id", "entry_no"),
    required=("fetch_id", "page_no", "reason"),
)
LEDGER = TableSpec(
    "tech.run_ledger",
    {
        **RUN_REPORT,
        "records_inserted": "bigint",
        "run_mode": "string",
        "covered_to": "date",
    },
    key=("run_id",),
    required=("run_id", "run_name", "run_status", "records_inserted", "run_start_ts"),
)
PARAMS = TableSpec(
    "tech.load_params",
    {"param_name": "string", "param_value": "string"},
    key=("param_name",),
    required=("param_name",),
)

LOAD_TABLES = (DAILY, CATALOG, FEED_QUARANTINE, CATALOG_QUARANTINE, LEDGER, PARAMS)
