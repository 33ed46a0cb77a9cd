"""Tests for ingesting API responses and files into typed rows. The malformed JSON and the API key are synthetic."""

import json
from datetime import date, datetime

import pytest

from neolake.conventions import FULL, Days
from neolake.plans.windows import build_request_windows, find_requests_to_retry
from neolake.schemas import DAILY_SOURCE, FEED_DOCUMENT
from neolake.sources.catalog import (
    catalog_entries,
    flatten_catalog,
    parse_catalog_metadata,
)
from neolake.sources.clients import RecordedClient
from neolake.sources.extract import (
    extract_catalog,
    extract_feed,
    landed_by_page,
    pages_to_request,
)
from neolake.sources.feed import feed_entries, flatten_feed, skim_feed
from neolake.sources.http import Endpoint
from neolake.sources.landing import (
    Landing,
    LandingZone,
    read_feed_files,
    read_page_files,
)
from tests.builders import (
    DAY,
    approach,
    catalog_page,
    entry,
    feed,
    feed_document,
    pages,
)
from tests.compare import assert_rows_equal, column, values
from tests.service import API_KEY, fake_service

JUNE = Days(date(2025, 6, 1), date(2025, 6, 17))


def test_flatten_feed_uses_first_approach(spark):
    approaches = [
        approach("2025-06-02", " 1e3 ", "nan", "Mars"),
        approach(speed="broken"),
    ]
    document = feed_document(
        1,
        {
            DAY: [entry("7 ", hazardous=True, close_approach_data=approaches)],
            "2025-06-02": [],
        },
    )
    assert values(flatten_feed(feed(spark, document)), *DAILY_SOURCE) == [
        ("7 ", DAY, "object 7 ", 10.0, 20.0, True, "2025-06-02", 1000.0, None, "Mars")
    ]


def test_rejection_reason_is_first_failed_validation(spark):
    entries = [
        entry(None),
        entry("a", diameters=(1.0, None), close_approach_data=[]),
        entry("b", close_approach_data=[]),
        entry("c", close_approach_data=[approach(speed="1d")]),
    ]
    entries_by_day = {
        DAY: entries,
        "2025-06-02": [entry("d", diameters=())],
        "June": [entry("e")],
    }
    document = feed_document(
        1, entries_by_day, start_date=date(2025, 6, 1), end_date=date(2025, 6, 1)
    )
    reasons = {
        None: None,
        "a": "no_diameter",
        "b": "no_approach",
        "c": "bad_number",
        "d": "bad_day",
        "e": "bad_day",
    }
    assert values(feed_entries(feed(spark, document)), "id", "reason") == list(
        reasons.items()
    )


@pytest.mark.parametrize("read", [feed_entries, skim_feed])
def test_malformed_body_or_bad_status_rejects_entire_document(spark, read):
    valid_doc = feed_document(0, {DAY: [entry("a"), entry("b")]})
    body = valid_doc["body"]
    bodies = [
        None,
        "",
        "<html>",
        body[:-30],
        body + "x",
        f"[{body}]",
        body.replace('"b"', '"\\x"'),
        "{}",
    ]
    suffixes = [
        ',"x":1',
        ',"_whole":true}<html>',
        f",{body}",
        ",{}",
        '],"x":[1',
        ",null]}<html>",
        "]}",
    ]
    bodies += [body + suffix for suffix in suffixes]
    responses = [{**valid_doc, "body": text} for text in bodies] + [
        {**valid_doc, "http_status": code} for code in (None, 503)
    ]
    assert (
        column(read(feed(spark, *responses)), "reason")
        == ["bad_body"] * len(bodies) + ["bad_status"] * 2
    )


def test_catalog_entries_include_position_and_approach_count(spark):
    entries = [
        entry("a", close_approach_data=None),
        entry("b", close_approach_data=[], absolute_magnitude_h=None),
        entry("c", close_approach_data=[None, {}, approach()]),
    ]
    entries_df = catalog_entries(pages(spark, catalog_page(1, 4, entries)))
    assert values(
        entries_df, "entry_no", "absolute_magnitude_h", "n_close_approaches", "reason"
    ) == [
        (0, 20.5, None, "no_approach"),
        (1, None, 0, None),
        (2, 20.5, 3, None),
    ]


def test_catalog_page_without_total_pages_is_rejected(spark):
    assert column(
        parse_catalog_metadata(pages(spark, catalog_page(1, 0, [], total_pages=None))),
        "reason",
    ) == ["bad_body"]


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_landing_round_trip_preserves_responses(spark, tmp_path, file_format):
    responses_df = feed(
        spark,
        feed_document(
            1,
            {},
            body='{\n"é\U0001f6f0": "\\u00e9"',
            fetched_ts=datetime(2025, 3, 30, 2, 30, 0, 123456),
        ),
        feed_document(2, {}, body=""),
        feed_document(3, {}, body=None, http_status=None),
    )
    landing = Landing(spark, str(tmp_path / "landing"), FEED_DOCUMENT, file_format)
    assert landing.read().isEmpty()
    landing.deliver(responses_df)
    assert_rows_equal(landing.read(), responses_df)


def test_raw_files_are_selected_by_filename(spark, tmp_path):
    multiline_json = json.dumps({"near_earth_objects": {DAY: [entry("a")]}}, indent=2)
    (tmp_path / "2025-06-01_2025-06-07.json").write_text(multiline_json)
    (tmp_path / "12.json").write_text(catalog_page(1, 12, [entry("b")])["body"])
    (tmp_path / "notes.txt").write_text("not a document")
    assert values(
        flatten_feed(read_feed_files(spark, str(tmp_path))), "id", "date"
    ) == [("a", DAY)]
    assert values(
        flatten_catalog(read_page_files(spark, str(tmp_path))), "id", "page_no"
    ) == [("b", 12)]


@pytest.mark.parametrize(
    ("statuses", "last"),
    [([None, 429, 200], 200), ([503, 503, 503], 503), ([404], 404)],
)
def test_request_retries_only_transient_errors(statuses, last):
    status_iter = iter(statuses)
    endpoint = Endpoint(
        "https://service.invalid",
        API_KEY,
        pause=0,
        get=lambda url, timeout: (next(status_iter), url),
    )
    status, body = endpoint.request("feed", {"page": 1})
    assert (status, list(status_iter)) == (last, [])
    assert API_KEY not in body + repr(endpoint)


def test_extract_feed_lands_each_window_without_api_key(spark, tmp_path):
    landing = LandingZone(spark, str(tmp_path)).feed
    extract_feed(fake_service(), build_request_windows(spark, JUNE, FULL), landing)
    assert [end_date.day for end_date in column(landing.read(), "end_date")] == [
        7,
        14,
        17,
    ]
    assert flatten_feed(landing.read()).count() == JUNE.count
    assert API_KEY not in "".join(column(landing.read(), "body"))


def test_extract_catalog_records_failed_page_and_continues(spark, tmp_path):
    client = fake_service(failing="page=1")
    landing = LandingZone(spark, str(tmp_path)).catalog
    requests_df = pages_to_request(spark, client)
    extract_catalog(client, requests_df, landing)
    assert values(landing.read(), "page_no", "http_status") == [
        (0, 200),
        (1, 500),
        (2, 200),
    ]
    assert values(landed_by_page(requests_df, landing.read()), "page_no", "landed") == [
        (0, True),
        (1, False),
        (2, True),
    ]


def test_extract_feed_is_idempotent(spark, tmp_path):
    recorded_df = feed(
        spark,
        feed_document(1, {DAY: []}),
        feed_document(2, {DAY: []}, http_status=None, body=None),
    )
    landing = LandingZone(spark, str(tmp_path)).feed
    for _ in range(2):
        extract_feed(
            RecordedClient(recorded_df),
            build_request_windows(spark, JUNE, FULL),
            landing,
        )
    assert_rows_equal(landing.read(), recorded_df)


def test_response_is_landed_unless_it_duplicates_latest(spark, tmp_path):
    landing = LandingZone(spark, str(tmp_path)).feed
    window_df = build_request_windows(spark, Days(JUNE.first, JUNE.first), FULL)
    for failing in ("nothing", "feed", "nothing", "nothing"):
        extracted_df = extract_feed(fake_service(failing), window_df, landing)
    landed_rows = values(landing.read(), "fetched_ts", "http_status", "fetch_id")
    assert [status for _, status, _ in landed_rows] == [200, 500, 200]
    assert column(extracted_df, "fetch_id") == [landed_rows[-1][2]]
    assert find_requests_to_retry(landing.read()).isEmpty()
