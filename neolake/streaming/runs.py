"""Streaming jobs for run events: merge completion reports into the ledger and detect timed-out runs."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from neolake.conventions import Days
from neolake.frames import cached
from neolake.functions import short_message, timestamp, within
from neolake.ledger.maintenance import CLOSING_COLUMNS
from neolake.operators import first_per_key, lookup, narrow_to, table_order
from neolake.schemas import LEDGER, RUN_START
from neolake.storage.lake import Lake
from neolake.storage.store import current_runs
from neolake.storage.upkeep import compact_if_needed
from neolake.streaming.sinks import for_each_batch, upsert

RUN_EVENTS = "tech.run_events"
RUN_OUTCOMES = "tech.run_outcomes"

REPORT_TIMEOUT = timedelta(hours=6)


def apply_reports(reports: DataFrame, lake: Lake) -> DataStreamWriter:
    """Merge completion reports into the ledger as they arrive, ignoring reports for unknown runs.

    The ledger returns each run's record with the latest end time, so a late or duplicate report never overwrites a
    newer state.
    """
    updates = reports.select("run_id", *CLOSING_COLUMNS).withColumn(
        "run_message", short_message("run_message")
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        with cached(
            first_per_key(
                batch_df,
                LEDGER.key,
                [F.desc("run_end_ts"), *table_order(CLOSING_COLUMNS)],
            )
        ) as latest:
            existing = current_runs(narrow_to(lake.read(LEDGER), latest, LEDGER.key))
            upsert(
                lake.table(LEDGER.name),
                existing.drop(*CLOSING_COLUMNS).join(latest, "run_id"),
                current_runs,
            )

    return for_each_batch(updates, lake, LEDGER.name, upsert_batch)


def watch_timeouts(
    starts: DataFrame, reports: DataFrame, lake: Lake, limit: timedelta = REPORT_TIMEOUT
) -> DataStreamWriter:
    """Maintain :func:`run_outcomes` by matching each started run to its first report within ``limit``, if any.

    Starts and reports may arrive in either order and with any delay, so they are buffered in a table instead of join
    state. An on-time report that arrives late still clears its run's timeout. Each batch joins only its own runs and
    reads only the days within ``limit`` of its events.
    """
    events = starts.select(*RUN_START).unionByName(
        reports.select("run_id", "run_end_ts"), allowMissingColumns=True
    )
    events = events.withColumn(
        "event_day", F.to_date(F.coalesce("run_start_ts", "run_end_ts"))
    )
    event_log = lake.table(RUN_EVENTS)
    outcomes = lake.table(RUN_OUTCOMES)
    event_log.create(dict(events.dtypes), monthly_by="event_day")
    outcomes.create({**RUN_START, "reported_ts": "timestamp_ntz"})
    is_on_time = F.col("reported_ts").between(
        F.col("run_start_ts"), F.col("run_start_ts") + limit
    )

    def match_run_events(batch_df: DataFrame) -> None:
        new_events = event_log.append(batch_df.distinct())
        days = _join_date_range(new_events, limit)
        if not days.count:
            return
        compact_if_needed(event_log, lambda df: df.distinct(), days)
        with cached(
            event_log.read(days).filter(within("event_day", days))
        ) as candidates:
            started = (
                candidates.filter("run_start_ts IS NOT NULL")
                .select(*RUN_START)
                .distinct()
            )
            started = started.join(
                new_events.select("run_id").distinct(), "run_id", "left_semi"
            )
            reported = candidates.filter("run_end_ts IS NOT NULL").selectExpr(
                "run_id", "run_end_ts AS reported_ts"
            )
            matched = lookup(reported, started, LEDGER.key, "inner").filter(is_on_time)
            upsert(
                outcomes,
                _first_report(matched.unionByName(started, allowMissingColumns=True)),
                _first_report,
            )

    return for_each_batch(events, lake, RUN_OUTCOMES, match_run_events)


def run_outcomes(
    lake: Lake, now: datetime | None = None, limit: timedelta = REPORT_TIMEOUT
) -> DataFrame:
    """Return each started run with its first on-time report timestamp, or ``timed_out`` if overdue as of ``now``.

    If ``now`` is omitted, both streams are assumed to have ended, so no further reports are expected.
    """
    is_overdue = F.col("run_start_ts") < timestamp(now - limit) if now else F.lit(True)
    return _first_report(lake.table(RUN_OUTCOMES).read()).withColumn(
        "timed_out", F.isnull("reported_ts") & is_overdue
    )


def _first_report(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy(*RUN_START).agg(F.min("reported_ts").alias("reported_ts"))


def _join_date_range(events: DataFrame, limit: timedelta) -> Days:
    """Return the days that may contain a match for these events. Only distinct dates are collected to the driver."""
    event_ts = F.coalesce("run_start_ts", "run_end_ts")
    days = events.select(
        F.explode(
            F.sequence(F.to_date(event_ts - limit), F.to_date(event_ts + limit))
        ).alias("day")
    )
    return Days.covering(
        days.agg(F.collect_set(F.col("day").cast("string"))).first()[0]
    )
