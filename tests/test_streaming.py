"""Tests that streaming results are independent of micro-batch boundaries, arrival order, restarts and replays."""

from datetime import timedelta
from functools import partial, partialmethod
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from neolake.plain_sql import load_plain_sql
from neolake.plans.windows import high_water_mark
from neolake.queries import all_queries
from neolake.schemas import DAILY, FEED_QUARANTINE, RUN_REPORT
from neolake.sources.landing import Landing, LandingZone
from neolake.streaming import catch_up, queries
from neolake.streaming.loads import distinct_entries, load_as_landed, pass_keys_once
from neolake.streaming.replay import replay
from neolake.streaming.runs import RUN_EVENTS, run_outcomes, watch_timeouts
from tests.builders import DAY, NOON, entry, feed, feed_document, make_df, run
from tests.compare import assert_rows_equal, column, run_duckdb, side_by_side, values

STREAMS = {
    name: query
    for name, query in all_queries().items()
    if query.__module__ == queries.__name__
}

# For queries that may emit any one entry per key, the name of the SQL query that lists the valid candidates.
CANDIDATE_SQL_NAMES = {
    "stream_key_dedup": "sound_feed_entries",
    "stream_hazard_alerts": "alerting_entries",
}


def rough_replay(job, archives, in_order=True):
    """Replay the archives in three batches, split in time order (possibly across ties) or pseudo-randomly.

    Simulate a crash between writing and committing the second batch, so the job reprocesses it.
    """
    lake = job.keywords["lake"]
    landings = [
        Landing(lake.spark, f"{lake.root}/in/{i}", dict(df.dtypes))
        for i, (df, _) in enumerate(archives)
    ]
    for batch_no in (1, 2, 3):
        for landing, (df, time_col) in zip(landings, archives):
            sort_keys = (
                [time_col, df.columns[0]] if in_order else [F.xxhash64(*df.columns)]
            )
            bucket = F.ntile(3).over(Window.partitionBy(F.lit(0)).orderBy(*sort_keys))
            landing.deliver(
                df.withColumn("third", bucket).filter(F.col("third") == batch_no)
            )
        catch_up(job(*[landing.stream() for landing in landings]))
        if batch_no == 2:
            (commits_dir,) = Path(urlsplit(lake.root).path).glob(
                "_checkpoints/*/commits"
            )
            (commits_dir / "1").unlink()
            (commits_dir / ".1.crc").unlink()


@pytest.fixture(scope="module")
def roughly_streamed(request, spark, awkward_dir):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(queries, "replay", rough_replay)
        with side_by_side(
            request, lambda name: STREAMS[name](spark, awkward_dir).toArrow()
        ) as futures:
            yield futures


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_reference_sql_after_rebatching_and_crash_recovery(
    roughly_streamed, awkward_dir, name
):
    actual = roughly_streamed[name].result()
    assert len(actual) > 0
    assert_rows_equal(actual, run_duckdb(awkward_dir, load_plain_sql(name)))
    if name in CANDIDATE_SQL_NAMES:
        assert set(values(actual)) <= set(
            values(
                run_duckdb(awkward_dir, load_plain_sql(CANDIDATE_SQL_NAMES[name])),
                *actual.column_names,
            )
        )


def test_load_logs_one_run_per_batch_without_advancing_high_water_mark(spark, lake):
    landing = LandingZone(spark, lake.root).feed
    landing.deliver(
        feed(
            spark,
            feed_document(1, {DAY: [entry("a"), entry("a"), entry("b", diameters=())]}),
        )
    )
    landing.deliver(feed(spark, feed_document(2, {DAY: [entry("c")]})))
    for _ in range(2):
        catch_up(load_as_landed(landing.stream(bytes_per_batch=1), lake))
    expected_runs = [("SUCCESS", "STREAM", 1), ("SUCCESS", "STREAM", 2)]
    assert (
        values(lake.runs(), "run_status", "run_mode", "records_inserted")
        == expected_runs
    )
    assert column(lake.read(FEED_QUARANTINE), "id") == ["b"]
    assert high_water_mark(lake.runs()) is None


def test_dedup_state_expires_with_watermark_and_late_rows_are_counted(
    spark, lake, caplog
):
    landing = LandingZone(spark, lake.root).feed
    late_counts = []
    for minutes_by_id in ({"a": 0}, {"a": 30, "b": 500}, {"a": 510, "too late": 40}):
        documents = [
            feed_document(minute, {DAY: [entry(key)]})
            for key, minute in minutes_by_id.items()
        ]
        landing.deliver(feed(spark, *documents))
        late_counts.append(
            catch_up(pass_keys_once(landing.stream(), lake, horizon=timedelta(hours=1)))
        )
    assert late_counts == [0, 0, 1] and "dropped 1 rows" in caplog.text
    assert values(distinct_entries(lake), "id", "fetch_id") == [
        ("a", 0),
        ("a", 510),
        ("b", 500),
    ]


def test_run_times_out_after_limit_and_late_report_clears_timeout(spark, lake):
    zone = LandingZone(spark, lake.root)

    def deliver_and_check_timeouts(landing, hours):
        landing.deliver(make_df(spark, RUN_REPORT, [run("a")]))
        catch_up(watch_timeouts(zone.starts.stream(), zone.reports.stream(), lake))
        return [
            run_outcomes(lake, NOON + timedelta(hours=n)).first().timed_out
            for n in hours
        ]

    assert deliver_and_check_timeouts(zone.starts, hours=[6, 7]) == [False, True]
    assert deliver_and_check_timeouts(zone.reports, hours=[7]) == [False]


def test_backlog_order_is_preserved_across_batches(spark, lake, monkeypatch):
    monkeypatch.setattr(
        Landing, "stream", partialmethod(Landing.stream, bytes_per_batch=1)
    )
    documents = [
        feed_document(n, {DAY: [entry(str(key), name=str(n)) for key in range(n + 1)]})
        for n in (3, 1, 0, 2)
    ]
    replay(
        partial(load_as_landed, lake=lake), [(feed(spark, *documents), "fetched_ts")]
    )
    assert values(lake.read(DAILY), "id", "name") == [
        (str(n), str(n)) for n in range(4)
    ]


def test_run_event_batch_prunes_unrelated_month_partitions(spark, lake):
    zone = LandingZone(spark, lake.root)
    month_end = NOON - timedelta(hours=13)

    def process_event(landing, event):
        landing.deliver(make_df(spark, RUN_REPORT, [event]))
        catch_up(watch_timeouts(zone.starts.stream(), zone.reports.stream(), lake))

    process_event(zone.starts, run("old", start=NOON - timedelta(days=400)))
    (old_file,) = lake.table(RUN_EVENTS).read().inputFiles()
    Path(urlsplit(old_file).path).write_text(
        "spoiled on purpose, so that reading it would fail"
    )
    process_event(zone.starts, run("new", start=month_end))
    process_event(zone.reports, run("new", end=month_end + timedelta(hours=6)))
    assert values(run_outcomes(lake), "run_id", "timed_out") == [
        ("new", False),
        ("old", True),
    ]
