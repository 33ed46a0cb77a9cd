"""Check each report against hand-computed results on small synthetic datasets covering ties, nulls and boundaries."""

import json
import math
from datetime import date, datetime, timedelta
from functools import partial

import pytest

from neolake.queries import all_queries
from tests.builders import (
    DAY,
    NOON,
    approach,
    catalog_page,
    entry,
    feed_document,
    run,
    staged,
    write_snapshot,
)
from tests.compare import side_by_side, values

CASES = {}

day = date.fromisoformat


def case(name, expected, where="true", **tables):
    """Register a query test case. ``expected`` holds the sorted result rows after applying the ``where`` filter."""
    CASES[name] = tables, where, expected


def at(hours):
    return NOON + timedelta(hours=hours)


def catalog_entry(object_id, *approaches, **fields):
    """Build a catalog entry. Each approach is a date string or a (date, orbiting body) tuple."""
    approach_data = [
        approach(spec) if isinstance(spec, str) else approach(spec[0], body=spec[1])
        for spec in approaches
    ]
    return entry(object_id, close_approach_data=approach_data, **fields)


def entry_with_speed(object_id, speed, **fields):
    return entry(object_id, close_approach_data=[approach(speed=speed)], **fields)


def staged_approach(object_id, date_str, distance, body="Earth", **fields):
    return staged(
        object_id, date_str, miss_distance_km=distance, orbiting_body=body, **fields
    )


def sized(object_id, least, greatest, **fields):
    return staged(
        object_id, est_diameter_min=least, est_diameter_max=greatest, **fields
    )


unsound = partial(entry, diameters=())
valid_row = partial(
    sized,
    least=1.0,
    greatest=1.0,
    close_approach_date=DAY,
    velocity_kph=1.0,
    miss_distance_km=1.0,
)

case(
    "late_entry_audit",
    [("a", DAY, 1, 0, 2, True), ("b", "2025-05-30", 2, 2, 1, False)],
    run_ledger=[run("mark"), run("failed later", "FAILED", end=at(48))],
    neo_daily=[staged(None), staged("a ")],
    feed_documents=[
        feed_document(
            2,
            {
                DAY: [entry("a", hazardous=True)],
                "2025-05-30": [entry("b", hazardous=None)],
            },
            fetched_ts=NOON,
        ),
        feed_document(
            1,
            {DAY: [entry("a"), entry("a"), entry(None)], "2025-06-02": [entry("c")]},
            fetched_ts=NOON,
        ),
    ],
)
case(
    "quarantine_recovery",
    [
        (None, DAY, 1, 0, 1, "no_diameter", "staged"),
        ("a", DAY, 1, 1, 1, "no_diameter", "loadable"),
        ("b", DAY, 2, 0, 2, "bad_number", "lost"),
    ],
    neo_daily=[staged(None)],
    feed_documents=[
        feed_document(1, {DAY: [unsound(None), unsound("a"), unsound("b")]}),
        feed_document(
            2, {DAY: [entry("a"), entry_with_speed("b", "fast"), entry("c")]}
        ),
    ],
)
case(
    "coverage_gaps",
    [
        (day("2015-09-07"), day("2015-09-08"), 2, 0),
        (day("2015-09-11"), day("2025-06-23"), 3574, 2),
    ],
    neo_daily=[
        staged(None, date_str)
        for date_str in ("2015-09-09", "2015-09-10", "2020-02-30", "2025-06-24")
    ],
    feed_documents=[
        feed_document(1, {"2015-09-10": [], "2015-09-12": []}),
        feed_document(2, {"2015-09-12": []}),
        feed_document(3, {"2015-09-07": []}, http_status=500),
    ],
)
case(
    "null_key_load_audit",
    [(DAY, 4, 2, 1, 3, 2), ("2025-06-02", 1, 1, 1, 1, 0)],
    neo_daily=[staged(None), staged(None), staged("a")],
    feed_documents=[
        feed_document(
            1,
            {
                DAY: list(map(entry, [None, None, "a", "a "])),
                "2025-06-02": [entry(None)],
            },
        )
    ],
)
case(
    "feed_catalog_reconciliation",
    [("a", 1, 2, 1, day("2015-09-07")), ("b", 0, 0, 0, None)],
    neo_daily=[
        staged("a"),
        staged("a"),
        staged("a", "2020-01-01"),
        staged("a", "2020-02-30"),
        staged("unlisted"),
    ],
    catalog_pages=[
        catalog_page(1, 0, [catalog_entry("a", "2020-01-01"), catalog_entry("b")]),
        catalog_page(
            2,
            0,
            [
                catalog_entry(
                    "a",
                    "2015-09-06",
                    "2015-09-07",
                    DAY,
                    DAY,
                    "2025-06-24",
                    "2025-06-25",
                ),
                catalog_entry("a"),
            ],
        ),
    ],
)
case(
    "staging_column_profile",
    [
        ("neo_catalog", "id", 0, 0, 0, 0, 0, None, None),
        ("neo_daily", "id", 6, 3, 0, 2, 2, None, None),
        ("neo_daily", "velocity_kph", 6, 1, 2, 2, 2, -5.0, 0.0),
    ],
    where="column_name IN ('id', 'velocity_kph')",
    neo_daily=[
        staged(object_id, velocity_kph=speed)
        for object_id, speed in zip(
            [None, None, None, "", "", " "], [0.0, -0.0, -5.0, None, math.nan, math.inf]
        )
    ],
)
case(
    "staging_rule_checks",
    [
        *[(None, DAY, "earlier", "blank_id")] * 2,
        *[(None, DAY, "earlier", "repeated_key")] * 2,
        (" ", DAY, "earlier", "blank_id"),
        ("a", "2025-6-1", "earlier", "bad_day"),
        ("a", "2025-6-1", "earlier", "date_mismatch"),
        *[
            ("b", DAY, "lost", rule)
            for rule in ("bad_diameter", "bad_distance", "bad_speed", "unknown_run")
        ],
    ],
    run_ledger=[run("earlier")],
    neo_daily=[
        *map(valid_row, ["clean", None, None, " "]),
        valid_row("a", day="2025-6-1"),
        valid_row(
            "b", least=2.0, velocity_kph=0.0, miss_distance_km=math.nan, run_id="lost"
        ),
    ],
)
case(
    "repeated_key_origins",
    [
        (None, DAY, 2, 1, "earlier", NOON, "same_run"),
        ("a", DAY, 2, 2, "earlier", at(1), "overlap"),
        ("b", DAY, 2, 2, "earlier", at(2), "reloaded"),
        ("c", DAY, 2, 2, "crashed", NOON, "open_run"),
    ],
    run_ledger=[run("earlier", end=at(2))],
    neo_daily=[
        *map(staged, [None, None, "a", "b", "c", "once"]),
        staged("a", run_id="second", run_created_d=at(1)),
        staged("b", run_id="third", run_created_d=at(2)),
        staged("c", run_id="crashed"),
    ],
)
case(
    "staging_growth_history",
    [("2025-06", 3, 3, 2, 1, 1.0), ("2025-08", 2, 5, 4, 2, None)],
    neo_daily=[
        staged("a", "2025-05-29"),
        *[staged(None)] * 2,
        *[
            staged(object_id, "no day", run_created_d=datetime(2025, 8, 1))
            for object_id in ("a", "A")
        ],
    ],
)
case(
    "source_schema_drift",
    [
        ("feed", "X", 2, 1, NOON, at(1)),
        ("feed", "X.y", 1, 1, at(1), at(1)),
        ("feed", "id", 1, 0, NOON, NOON),
    ],
    feed_documents=[
        feed_document(
            hour,
            {},
            fetched_ts=at(hour),
            body=json.dumps({"near_earth_objects": {DAY: entries}}),
        )
        for hour, entries in enumerate(
            [[{"id": "a", "X": None}], [{"X": [{"y": 1}, {"y": None}]}, {}]]
        )
    ],
)
case(
    "feed_revisions",
    [
        ("a", DAY, 3, None, 2e6, False, 2, 10.0, 2e6, False),
        ("a", DAY, 5, 10.0, 2e6, False, 4, None, 2e6, False),
    ],
    feed_documents=[
        feed_document(
            n,
            {
                DAY: [
                    entry_with_speed("a", speed),
                    entry_with_speed("a", str(n)),
                    entry_with_speed(None, speed),
                ]
            },
            fetched_ts=NOON,
        )
        for n, speed in enumerate(["10", "1e1", "nan", "NaN", "10"], start=1)
    ],
)
case(
    "catalog_revisions",
    [("a", 3, 20.5, 10.0, 20.0, None, 2, 20.5, 10.0, 20.0, False)],
    catalog_pages=[
        catalog_page(
            n,
            5 - n,
            [
                entry("a", hazardous=flag),
                entry("a", hazardous=True),
                entry(None, hazardous=flag),
            ],
        )
        for n, flag in enumerate([False, False, None, None], start=1)
    ],
)
case(
    "closest_approaches_by_year",
    [
        (2024, 1, "9", day("2024-01-01"), 1.0),
        (2024, 2, "0", day("2024-12-31"), 5.0),
        (2024, 10, "7", day("2024-12-31"), 5.0),
    ],
    where="place NOT BETWEEN 3 AND 9",
    neo_daily=[
        *[staged_approach(str(n), "2024-12-31", 5.0) for n in range(11)],
        *[
            staged_approach("9", date_str, 1.0, " EARTH ")
            for date_str in ("2024-02-01", "2024-01-01")
        ],
        *[
            staged_approach(None, DAY, 1.0),
            staged_approach("a", DAY, 0.0),
            staged_approach("a", DAY, 1.0, "Mars"),
        ],
    ],
)
case(
    "size_hazard_cube",
    [
        ("all", "all", "all", 5, 2, 15.0),
        ("all", "giant", "all", 1, 1, None),
        ("all", "large", "all", 1, 1, None),
        ("all", "medium", "all", 1, 1, 20.0),
        ("all", "small", "all", 1, 1, 10.0),
        ("all", "unknown", "all", 1, 0, None),
    ],
    where="year != '2025' AND hazard != 'unknown'",
    neo_daily=[
        *[
            sized("a", 20.0, 29.0, velocity_kph=10.0),
            sized("a", 20.0, 30.0, velocity_kph=20.0),
        ],
        *[
            sized("a", 140.0, 140.0, velocity_kph=0.0),
            sized("b", 1000.0, 1000.0, velocity_kph=math.inf),
        ],
        *[sized(None, 0.0, 5.0), sized("c", 1.0, 1.0, day="no day")],
    ],
)
case(
    "rolling_approach_trend",
    [
        (day("2015-09-07"), 1, 2, 2, 1, 3.0),
        (day("2015-09-08"), 0, 1, 2, 1, 3.0),
        (day("2015-09-30"), 0, 0, 2, 1, 3.0),
        (day("2015-10-01"), 0, 0, 1, 0, None),
    ],
    where="approach_day <= '2015-09-08' OR approach_day BETWEEN '2015-09-30' AND '2015-10-01'",
    neo_daily=[
        *[
            staged_approach("a", "2015-09-01", 3.0, is_potentially_hazardous=True),
            staged_approach("b", "2015-09-01", 4.0),
        ],
        *[
            staged_approach("a", "2015-09-07", 0.0),
            staged_approach(None, "2015-09-07", 1.0),
        ]
        * 2,
    ],
)
case(
    "object_return_intervals",
    [("a", 5, day("2020-01-01"), day("2020-01-14"), 1, 5, 3.5, day("2020-01-02"))],
    neo_daily=[
        *[
            staged(object_id, f"2020-01-{n:02}")
            for n in (1, 2, 2, 7, 9, 14, 32)
            for object_id in ("a", None)
        ],
        *[staged("b")] * 2,
    ],
)
case(
    "record_close_approaches",
    [
        ("earth", day("2020-01-01"), 5.0, "10", None),
        ("earth", day("2020-01-03"), 4.0, None, 5.0),
    ],
    neo_daily=[
        *[
            staged_approach(object_id, "2020-01-01", 5.0)
            for object_id in ("9", "10", None)
        ],
        *[
            staged_approach("tie", "2020-01-02", 5.0),
            staged_approach(None, "2020-01-03", 4.0, " EARTH"),
        ],
        *[
            staged_approach("a", "2020-01-04", 0.0),
            staged_approach("a", "2020-01-04", 1.0, None),
        ],
    ],
)
case(
    "upcoming_hazard_watchlist",
    [("a", "object a", 20.0, day("2025-06-25"), 2, 7.0)],
    neo_daily=[
        staged_approach("a", "no day", 7.0),
        staged_approach("a", DAY, 1.0, "Mars"),
        staged_approach("a", DAY, -1.0),
    ],
    catalog_pages=[
        catalog_page(1, 0, [catalog_entry("cleared", "2030-01-01", hazardous=True)]),
        catalog_page(
            2,
            0,
            [
                catalog_entry("cleared", "2030-01-01"),
                catalog_entry("b", "2025-06-24", hazardous=True),
            ],
        ),
        catalog_page(
            3,
            1,
            [
                catalog_entry(
                    "a",
                    *["2030-01-01"] * 2,
                    ("2025-06-25", "earth "),
                    ("2026-01-01", "Mars"),
                    hazardous=True,
                )
            ],
        ),
    ],
)
case(
    "window_load_metrics",
    [
        (day("2025-06-09"), 0, 0, 0, 0, 0, 0),
        (day("2025-06-16"), 5, 1, 1, 2, 1, 2),
        (day("2025-06-23"), 1, 0, 0, 1, 0, 3),
    ],
    where="window_start >= '2025-06-09'",
    neo_daily=[staged(None, "2025-06-22")],
    feed_documents=[
        feed_document(1, {"2025-06-22": [unsound("a"), entry(None)]}),
        feed_document(2, {"2025-06-22": [entry("a"), entry("a")]}),
        feed_document(
            3, dict.fromkeys(["2025-06-22", "2025-06-24", "2025-06-25"], [entry("a")])
        ),
    ],
)
case(
    "page_load_metrics",
    [
        (0, 2, 1, 4, 1, 1, 2, 0, 2),
        (1, 1, 1, 0, 0, 0, 0, 0, 2),
        (5, 1, 1, 2, 0, 0, 1, 1, 3),
    ],
    neo_catalog=[staged(None)],
    catalog_pages=[
        catalog_page(1, 5, [entry("a"), entry("b")]),
        catalog_page(2, 0, [entry("a"), entry("a"), unsound("b"), entry(None)]),
        catalog_page(3, 0, [entry("c")], http_status=500),
        catalog_page(4, 1, []),
    ],
)
case(
    "request_quota_usage",
    [(day(DAY), 3, 1, 2), (day("2025-06-02"), 1, 0, 3)],
    feed_documents=[
        feed_document(n, {}, fetched_ts=at(hours))
        for n, hours in enumerate([10.5, 11.5, 12.25])
    ],
    catalog_pages=[catalog_page(1, 0, [], fetched_ts=at(11.5), http_status=429)],
)
case(
    "ledger_current_state",
    [
        ("lost", "DAILY_LOAD", "FAILED", "x" * 200, 0, NOON, NOON, 2, True),
        ("newer", "DAILY_LOAD", "SUCCESS", None, 0, NOON, at(1), 2, False),
        ("tied", "DAILY_LOAD", "SUCCESS", None, 0, NOON, NOON, 3, False),
    ],
    run_ledger=[run("tied", "FAILED"), run("newer", end=at(1))],
    run_updates=[
        *map(run, ["tied", "tied", "lost"]),
        run("newer", "FAILED"),
        run("lost", "FAILED", run_message="x" * 201),
    ],
)
case(
    "run_summary",
    [
        ("DAILY_LOAD", "IN PROGRESS", 1, 0, NOON, None, None, None),
        ("DAILY_LOAD", "SUCCESS", 3, 6, NOON, NOON + timedelta(seconds=1.5), 0.75, 1.5),
    ],
    run_ledger=[
        *[
            run(str(n), end=NOON + timedelta(seconds=n), records_inserted=2)
            for n in (-9, 0, 1.5)
        ],
        run("open", "IN PROGRESS", end=None),
    ],
)
case(
    "ledger_row_reconciliation",
    [
        ("a", "SUCCESS", 2, 2, "ok"),
        ("b", "SUCCESS", 0, 1, "understated"),
        ("c", "FAILED", 1, 1, "partial"),
        ("d", None, None, 1, "unlogged"),
        ("e", "FAILED", 1, 0, "overstated"),
    ],
    run_ledger=[
        run("a", records_inserted=2),
        run("b"),
        *[run(run_id, "FAILED", records_inserted=1) for run_id in "ce"],
    ],
    neo_daily=[staged("x", run_id=run_id) for run_id in "abcd"],
    neo_catalog=[staged("x", run_id="a")],
)
case(
    "overlapping_runs",
    [
        ("a", "DAILY_LOAD", at(0), at(1), 1),
        ("b", "DAILY_LOAD", at(1), at(2), 1),
        ("long", "DAILY_LOAD", at(0), at(3), 2),
    ],
    run_ledger=[
        *[
            run("a", end=at(1)),
            run("b", start=at(1), end=at(2)),
            run("long", "FAILED", end=at(3)),
        ],
        *[
            run("instant"),
            run("open", end=None),
            run("other load", end=at(3), name="CATALOG_LOAD"),
        ],
    ],
)
case(
    "failure_streaks",
    [
        ("DAILY_LOAD", "1", at(0), at(1), 2, "4", at(9)),
        ("DAILY_LOAD", "5", at(2), at(2), 1, None, None),
    ],
    run_ledger=[
        run(str(n), status, at(n // 2), at(9))
        for n, status in enumerate(
            ["SUCCESS", "FAILED", "IN PROGRESS", "FAILED", "SUCCESS", "FAILED"]
        )
    ],
)
case(
    "midnight_skipped_days",
    [("long", day("2025-06-02"), False, 2), ("long", day("2025-06-03"), True, 0)],
    run_ledger=[
        run("long", end=at(36)),
        run("failed", "FAILED", at(24), at(48)),
        run("next", start=at(48), end=at(49)),
    ],
    neo_daily=[staged("a", "2025-06-02")] * 2,
)
case(
    "load_freshness_history",
    [
        ("DAILY_LOAD", day(DAY), 1, 0, None, None),
        ("DAILY_LOAD", day("2025-06-02"), 0, 1, at(10), 0),
        ("DAILY_LOAD", day("2025-06-03"), 1, 0, at(10), 1),
    ],
    where=f"local_day BETWEEN '{DAY}' AND '2025-06-03'",
    run_ledger=[
        run("ends at midnight in summer time", end=at(10)),
        run("failed", "FAILED", at(48), at(48)),
    ],
)
case(
    "object_profile",
    [
        ("a", "both", "B", None, 0, False, 1, day(DAY), day(DAY), 2.0, True),
        ("b", "feed_only", None, None, None, None, 0, None, None, None, False),
        ("c", "catalog_only", None, None, 0, None, 0, None, None, None, False),
    ],
    neo_daily=[
        *[
            staged_approach("a", DAY, 5.0),
            staged_approach("a", DAY, 0.0),
            staged_approach("a", "no day", 2.0, is_potentially_hazardous=True),
        ],
        *[staged_approach("b", "no day", math.inf), staged(None)],
    ],
    neo_catalog=[
        *[
            staged(
                "a",
                name=name,
                is_potentially_hazardous=False,
                absolute_magnitude_h=math.nan,
            )
            for name in (None, "a", "B")
        ],
        *[staged("a", name="A", run_created_d=at(-1)), staged("c")],
    ],
)
case(
    "dim_object_history",
    [
        ("a", 1, None, None, None, None, day("2020-01-01"), day("2020-01-03"), 2),
        ("a", 2, "new", None, None, None, day("2020-01-03"), day("2020-01-09"), 1),
        ("a", 3, None, None, None, None, day("2020-01-09"), None, 1),
    ],
    neo_daily=[
        *[staged("a", f"2020-01-0{n}") for n in (0, 1, 1, 3, 9)],
        staged("a", "2020-01-02", est_diameter_min=math.nan),
        staged("a", "2020-01-03", name="new", run_created_d=at(1)),
    ],
)
case(
    "fact_catalog_approaches",
    [
        ("a", day("2025-06-20"), None, False, None),
        ("a", day("2025-06-24"), "Earth", False, None),
        ("a", day("2025-06-25"), None, True, 5),
        ("a", day("2025-06-25"), "earth", True, None),
    ],
    catalog_pages=[
        catalog_page(
            1,
            0,
            [
                catalog_entry("a", "1999-01-01"),
                catalog_entry("b"),
                catalog_entry(None, DAY),
                catalog_entry("c", "2025-02-30"),
            ],
        ),
        catalog_page(
            2,
            0,
            [
                catalog_entry(
                    "a",
                    ("2025-06-25", None),
                    *["2025-06-24"] * 2,
                    ("2025-06-20", None),
                    ("2025-06-25", "earth"),
                )
            ],
        ),
    ],
)


@pytest.fixture(scope="module")
def reports(request, spark, tmp_path_factory):
    data_dirs = {name: tmp_path_factory.mktemp(name) for name in CASES}

    def run_report(name):
        tables, where, _ = CASES[name]
        return values(
            all_queries()[name](
                spark, write_snapshot(data_dirs[name], **tables)
            ).filter(where)
        )

    with side_by_side(request, run_report) as futures:
        yield futures


@pytest.mark.parametrize("name", CASES)
def test_report_returns_expected_rows(reports, name):
    assert reports[name].result() == CASES[name][-1]
