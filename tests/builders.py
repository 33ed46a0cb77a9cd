"""Test data builders for documents, staged rows and snapshots. All content is synthetic."""

import json
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from neolake.schemas import (
    CATALOG,
    CATALOG_PAGE,
    DAILY,
    FEED_DOCUMENT,
    PARAMS,
    RUN_REPORT,
    to_ddl,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

SNAPSHOT_TABLES = {
    "feed_documents": FEED_DOCUMENT,
    "catalog_pages": CATALOG_PAGE,
    "neo_daily": DAILY.columns,
    "neo_catalog": CATALOG.columns,
    "run_ledger": RUN_REPORT,
    "run_updates": RUN_REPORT,
    "load_params": PARAMS.columns,
}

DAY = "2025-06-01"
NOON = datetime(2025, 6, 1, 12)


def to_arrow(columns, rows):
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def make_df(spark, columns, rows):
    """Create a DataFrame from dicts, filling missing fields with null."""
    return spark.createDataFrame(to_arrow(columns, rows), to_ddl(columns))


def feed(spark, *documents):
    return make_df(spark, FEED_DOCUMENT, documents)


def pages(spark, *documents):
    return make_df(spark, CATALOG_PAGE, documents)


def write_snapshot(folder, **tables):
    """Write all snapshot tables as Parquet. Tables that are not provided are written empty."""
    for name, columns in SNAPSHOT_TABLES.items():
        pq.write_table(
            to_arrow(columns, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def approach(day=DAY, speed="1000.5", distance="2000000", body="Earth"):
    return {
        "close_approach_date": day,
        "relative_velocity": {"kilometers_per_hour": speed},
        "miss_distance": {"kilometers": distance},
        "orbiting_body": body,
    }


def entry(object_id, diameters=(10.0, 20.0), hazardous=False, **fields):
    return {
        "id": object_id,
        "name": f"object {object_id}",
        "absolute_magnitude_h": 20.5,
        "is_potentially_hazardous_asteroid": hazardous,
        "estimated_diameter": {
            "meters": dict(
                zip(("estimated_diameter_min", "estimated_diameter_max"), diameters)
            )
        },
        "close_approach_data": [approach()],
        **fields,
    }


def feed_document(fetch_id, entries_by_day, **fields):
    """Build a feed response spanning the given days. A higher ``fetch_id`` gets a later fetch timestamp."""
    days = [] if "start_date" in fields else sorted(entries_by_day)
    return {
        "fetch_id": fetch_id,
        "start_date": date.fromisoformat(days[0] if days else DAY),
        "end_date": date.fromisoformat(days[-1] if days else DAY),
        "fetched_ts": NOON + timedelta(minutes=fetch_id),
        "http_status": 200,
        "body": json.dumps({"near_earth_objects": entries_by_day}),
        **fields,
    }


def catalog_page(fetch_id, page_no, entries, total_pages=10, **fields):
    return {
        "fetch_id": fetch_id,
        "page_no": page_no,
        "fetched_ts": NOON + timedelta(minutes=fetch_id),
        "http_status": 200,
        "body": json.dumps(
            {
                "page": {"number": page_no, "total_pages": total_pages},
                "near_earth_objects": entries,
            }
        ),
        **fields,
    }


def staged(object_id, day=DAY, **fields):
    """Build a row for either staging table."""
    lineage = {"run_id": "earlier", "run_name": "DAILY_LOAD", "run_created_d": NOON}
    return {"id": object_id, "date": day, "n_close_approaches": 0, **lineage, **fields}


def run(run_id, status="SUCCESS", start=NOON, end=NOON, name="DAILY_LOAD", **fields):
    timestamps = {"run_start_ts": start, "run_end_ts": end}
    return {
        "run_id": run_id,
        "run_name": name,
        "run_status": status,
        "records_inserted": 0,
        **timestamps,
        **fields,
    }


def seed_table(store, spark, spec, *rows):
    """Append rows to one of a store's tables."""
    store.extend(spec, lambda _: make_df(spark, spec.columns, rows))
