"""API clients. Each client maps a DataFrame of requests to a DataFrame of responses on the executors."""

import json
import os
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neolake.conventions import PAGE_SIZE
from neolake.schemas import CATALOG_PAGE, FEED_DOCUMENT, to_ddl
from neolake.scratch import materialize
from neolake.sources.catalog import parse_catalog_metadata
from neolake.sources.documents import FETCH_ORDER, NOT_FOUND, OK, filter_valid
from neolake.sources.http import Endpoint

URL_ENV_VAR = "NEOLAKE_SERVICE_URL"
API_KEY_ENV_VAR = "NEOLAKE_SERVICE_KEY"

# API endpoint paths, relative to the base URL.
FEED_PATH = "feed"
CATALOG_PATH = "neo/browse"


class Client(Protocol):
    """API client interface used by the extract jobs."""

    def feed(self, windows: DataFrame) -> DataFrame:
        """Fetch feed documents for each (``window_start``, ``window_end``) row."""

    def page_count(self) -> int:
        """Return the number of catalog pages."""

    def catalog(self, pages: DataFrame) -> DataFrame:
        """Fetch one response per ``page_no``, including failed responses."""


@dataclass(frozen=True)
class HttpClient(Client):
    """Client for the live API, limited to ``connections`` concurrent requests."""

    endpoint: Endpoint
    connections: int = 8

    @classmethod
    def from_environment(cls, connections: int = 8) -> "HttpClient":
        """Create a client from the base URL in ``NEOLAKE_SERVICE_URL`` and the API key in ``NEOLAKE_SERVICE_KEY``."""
        return cls(
            Endpoint(os.environ[URL_ENV_VAR], os.environ[API_KEY_ENV_VAR]), connections
        )

    def feed(self, windows: DataFrame) -> DataFrame:
        requests = windows.selectExpr(
            "window_start AS start_date", "window_end AS end_date"
        )
        query_params = {name: F.col(name) for name in requests.columns}
        return self._answer(requests, FEED_PATH, query_params).select(*FEED_DOCUMENT)

    def page_count(self) -> int:
        status, body = self.endpoint.request(
            CATALOG_PATH, {"page": 0, "size": PAGE_SIZE}
        )
        if status != OK:
            raise ConnectionError(
                f"The catalogue's first page came with status {status}"
            )
        return json.loads(body)["page"]["total_pages"]

    def catalog(self, pages: DataFrame) -> DataFrame:
        query_params = {"page": F.col("page_no"), "size": F.lit(PAGE_SIZE)}
        return self._answer(pages.select("page_no"), CATALOG_PATH, query_params).select(
            *CATALOG_PAGE
        )

    def _answer(
        self, requests: DataFrame, path: str, query_params: Mapping[str, Column]
    ) -> DataFrame:
        """Send each request and return the responses. ``fetch_id`` is a hash of the request and response timestamp."""
        endpoint = self.endpoint

        def fetch_responses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index, params in enumerate(batch["query"].to_pylist()):
                    status, body = endpoint.request(path, params)
                    yield (
                        batch.slice(row_index, 1)
                        .drop_columns("query")
                        .append_column(
                            "fetched_ts",
                            pa.array([datetime.now(UTC)], pa.timestamp("us")),
                        )
                        .append_column("http_status", pa.array([status], pa.int32()))
                        .append_column("body", pa.array([body], pa.string()))
                    )

        params_struct = F.struct(
            *[value.alias(name) for name, value in query_params.items()]
        )
        schema = f"{to_ddl(dict(requests.dtypes))}, fetched_ts timestamp_ntz, http_status int, body string"
        # Cluster adjacent requests in the same file so that loads filtering by date or page can skip other files.
        sorted_df = requests.repartitionByRange(
            self.connections, requests.columns
        ).sortWithinPartitions(requests.columns)
        responses = sorted_df.withColumn("query", params_struct).mapInArrow(
            fetch_responses, schema
        )
        fetch_id = F.xxhash64(*requests.columns, "fetched_ts")
        # Recomputation would resend the requests and could change the responses, so materialize before downstream use.
        return materialize(responses.withColumn("fetch_id", fetch_id))


class RecordedClient(Client):
    """Client that replays recorded responses instead of calling the API, for backfills and test runs."""

    def __init__(
        self, documents: DataFrame | None = None, pages: DataFrame | None = None
    ):
        self._documents = documents
        self._pages = pages

    def feed(self, windows: DataFrame) -> DataFrame:
        """Return all recorded documents whose start date falls within one of the windows."""
        dates_df = windows.select(
            F.explode(F.sequence("window_start", "window_end")).alias("start_date")
        )
        # Broadcast the dates to avoid shuffling response bodies; one row per calendar day keeps the size bounded.
        return self._documents.join(
            F.broadcast(dates_df), "start_date", "left_semi"
        ).select(*FEED_DOCUMENT)

    def page_count(self) -> int:
        """Return the maximum ``total_pages`` reported by any valid response."""
        return self._latest_readable.agg(F.max("total_pages")).first()[0] or 0

    def catalog(self, pages: DataFrame) -> DataFrame:
        """Return the latest valid response for each page, or a 404 with a negative ``fetch_id`` if there is none."""
        latest_df = self._latest_readable.join(pages, "page_no", "left_semi")
        matched_df = self._pages.join(
            latest_df.select("fetch_id"), "fetch_id", "left_semi"
        )
        missing_df = pages.join(
            self._latest_readable, "page_no", "left_anti"
        ).selectExpr(
            "-1 - page_no AS fetch_id",
            "page_no",
            "convert_timezone('UTC', localtimestamp()) AS fetched_ts",
            f"{NOT_FOUND} AS http_status",
        )
        return matched_df.unionByName(missing_df, allowMissingColumns=True).select(
            *CATALOG_PAGE
        )

    @cached_property
    def _latest_readable(self) -> DataFrame:
        valid_by_page = filter_valid(parse_catalog_metadata(self._pages)).groupBy(
            "page_no"
        )
        latest_fetch_id = F.max_by("fetch_id", F.struct(*FETCH_ORDER)).alias("fetch_id")
        return materialize(
            valid_by_page.agg(
                latest_fetch_id, F.max("total_pages").alias("total_pages")
            )
        )
