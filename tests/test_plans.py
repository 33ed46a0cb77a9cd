"""Tests for planning which dates, request windows and pages a run processes."""

from datetime import date, datetime, timedelta

import pytest

from neolake.conventions import CATALOG_LOAD, DELTA, FULL, STREAM, Days
from neolake.operators import leading_rows
from neolake.plans.landing import retention_by_document
from neolake.plans.windows import high_water_mark, build_request_windows
from neolake.schemas import DAILY, LEDGER
from neolake.snapshot import Snapshot
from neolake.sources.documents import FETCH_ORDER
from neolake.sources.feed import flatten_feed
from neolake.staging.corrections import latest_entries
from tests.builders import make_df, run
from tests.compare import assert_rows_equal, values

START = date(2024, 2, 25)


@pytest.mark.parametrize(
    ("mode", "n_days", "n_windows"),
    [
        (FULL, -5, 0),
        (FULL, 0, 0),
        (FULL, 1, 1),
        (FULL, 7, 1),
        (FULL, 8, 2),
        (DELTA, 0, 0),
        (DELTA, 8, 8),
    ],
)
def test_windows_cover_date_range_without_gaps_or_overlaps(
    spark, mode, n_days, n_windows
):
    windows = values(
        build_request_windows(
            spark, Days(START, START + timedelta(days=n_days - 1)), mode
        )
    )
    assert [window_no for window_no, _, _ in windows] == list(range(1, n_windows + 1))
    offsets = [
        n
        for _, first_day, last_day in windows
        for n in range((first_day - START).days, (last_day - START).days + 1)
    ]
    assert offsets == list(range(n_days))


def test_high_water_mark_uses_only_completed_successful_daily_batch_runs(spark):
    later_end = datetime(2025, 6, 20)
    ignored_runs = [
        run("failed", "FAILED", end=later_end),
        run("unended", end=None),
        run("catalogue", end=later_end, name=CATALOG_LOAD),
        run("streamed", end=later_end, run_mode=STREAM),
    ]
    assert high_water_mark(make_df(spark, LEDGER.columns, ignored_runs)) is None
    assert high_water_mark(
        make_df(spark, LEDGER.columns, [*ignored_runs, run("older ledger")])
    ) == date(2025, 6, 1)


def test_run_crossing_midnight_does_not_skip_a_day(spark):
    overnight_run = run(
        "a", end=datetime(2025, 6, 2, 0, 5), run_mode=DELTA, covered_to=date(2025, 6, 1)
    )
    assert high_water_mark(make_df(spark, LEDGER.columns, [overnight_run])) == date(
        2025, 6, 1
    )


def test_retention_keeps_documents_needed_for_loads_and_corrections(spark, awkward_dir):
    documents_df = Snapshot(spark, awkward_dir).feed_documents
    retained_df = documents_df.join(
        retention_by_document(documents_df).filter("keep"), "fetch_id", "left_semi"
    )
    assert retained_df.count() < documents_df.count()
    assert_rows_equal(
        *[
            leading_rows(flatten_feed(df), DAILY.key, FETCH_ORDER)
            for df in (retained_df, documents_df)
        ]
    )
    assert_rows_equal(latest_entries(retained_df), latest_entries(documents_df))
