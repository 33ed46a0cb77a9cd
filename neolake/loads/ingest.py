"""Ingestion shared by the feed and catalog loads: quarantine invalid records and append rows with new keys."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neolake.conventions import Days
from neolake.errors import MalformedInputError
from neolake.frames import cached
from neolake.functions import date_text_within
from neolake.ledger.runs import Run
from neolake.operators import key_bytes, narrow_to, new_rows, unseen_first_copies
from neolake.schemas import (
    CATALOG,
    CATALOG_QUARANTINE,
    DAILY,
    FEED_QUARANTINE,
    TableSpec,
)
from neolake.session import run_concurrently
from neolake.sources.catalog import PAGE_ORDER, catalog_entries
from neolake.sources.documents import FETCH_ORDER, filter_rejected
from neolake.sources.feed import feed_entries
from neolake.storage.store import Store

# Upper bound on the broadcast size of one fetch_id.
_FETCH_ID_BYTES = 48


@dataclass(frozen=True)
class IngestSpec:
    """Ingestion settings for one document type. ``precedence`` orders documents that share a key."""

    entries: Callable[[DataFrame], DataFrame]
    precedence: tuple[str, ...]
    staging: TableSpec
    quarantine: TableSpec


FEED_INGEST = IngestSpec(feed_entries, FETCH_ORDER, DAILY, FEED_QUARANTINE)
CATALOG_INGEST = IngestSpec(catalog_entries, PAGE_ORDER, CATALOG, CATALOG_QUARANTINE)


@dataclass(frozen=True)
class IngestStats:
    """Statistics collected before writing: rejected records, and the size and dates of the keys to load."""

    bad_documents: int
    bad_entries: int
    first_bad_fetch_id: int | None
    key_bytes: int
    dates: Sequence[str] = ()

    @property
    def has_faults(self) -> bool:
        """Whether any document or entry was rejected."""
        return self.first_bad_fetch_id is not None

    @property
    def days(self) -> Days | None:
        """The date range covered by the keys, or ``None`` if they have no dates."""
        return Days.covering(self.dates) if self.dates else None


def ingest(
    store: Store,
    run: Run,
    route: IngestSpec,
    documents: DataFrame,
    days: Days | None = None,
    strict: bool = False,
) -> IngestStats:
    """Append valid entries with new keys to staging, limited to ``days`` if given, and count them in ``run``.

    For each key, all rows from the first document are kept, including duplicates. Invalid records are quarantined or,
    if ``strict``, fail the load before anything is written. The load is idempotent.

    All documents are parsed once and processed in one batch rather than window by window. Staging is read only for the
    dates the entries cover. If the incoming keys are small enough, they are broadcast to avoid shuffling staging.
    """
    parsed = route.entries(documents)
    required_columns = {
        *route.precedence,
        *route.staging.columns,
        *route.quarantine.columns,
    }
    should_load = (
        F.isnull("reason") & date_text_within("date", days)
        if days
        else F.isnull("reason")
    )
    entries = parsed.select(
        *[name for name in parsed.columns if name in required_columns],
        should_load.alias("wanted")
    )

    with cached(entries):
        stats = _tally(entries, route.staging)
        if strict and stats.has_faults:
            raise MalformedInputError(
                stats.bad_documents, stats.bad_entries, stats.first_bad_fetch_id
            )
        writes = [
            partial(_append_new, store, run, route, entries.filter("wanted"), stats)
        ]
        if stats.has_faults:
            writes.append(partial(quarantine, store, route.quarantine, entries, stats))
        run_concurrently(store.spark, *writes)
    return stats


def quarantine(
    store: Store, spec: TableSpec, entries: DataFrame, tally: IngestStats | None = None
) -> None:
    """Quarantine each rejected document and entry once. Its ``fetch_id`` and position trace it to the raw response.

    If ``tally`` is given and shows few rejects, they are deduplicated only against rows from the same documents.
    """

    def find_new_rejects(existing: DataFrame) -> DataFrame:
        if tally:
            n_bytes = _FETCH_ID_BYTES * (tally.bad_documents + tally.bad_entries)
            existing = narrow_to(
                existing, filter_rejected(entries), ["fetch_id"], n_bytes
            )
        # Rejects are sparse; without rebalancing, every input split would produce a tiny file.
        return new_rows(filter_rejected(entries), existing, spec.key).hint(
            "rebalance", "fetch_id"
        )

    store.extend(spec, find_new_rejects)


def _append_new(
    store: Store, run: Run, route: IngestSpec, wanted: DataFrame, tally: IngestStats
) -> None:
    def find_new_entries(staged: DataFrame) -> DataFrame:
        existing = narrow_to(staged, wanted, route.staging.key, tally.key_bytes)
        return run.stamp(
            unseen_first_copies(wanted, existing, route.staging.key, route.precedence)
        )

    if tally.key_bytes:
        run.records_inserted += store.extend(
            route.staging, find_new_entries, tally.days
        )


def _tally(entries: DataFrame, staging: TableSpec) -> IngestStats:
    aggregations = [
        F.expr("count_if(reason IS NOT NULL AND entry_no IS NULL)"),
        F.expr("count_if(reason IS NOT NULL AND entry_no IS NOT NULL)"),
        F.expr(
            "min_by(fetch_id, (fetched_ts, fetch_id)) FILTER (WHERE reason IS NOT NULL)"
        ),
        key_bytes(staging.key, where="wanted"),
    ]
    if "date" in staging.key:
        # Entries to load have valid dates, so this set is bounded by the number of calendar days.
        aggregations.append(F.expr("collect_set(date) FILTER (WHERE wanted)"))
    return IngestStats(*entries.agg(*aggregations).first())
