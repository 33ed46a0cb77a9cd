"""End-to-end CLI tests, from initializing a lake to publishing the warehouse."""

import re

import pytest

from neolake.cli import STREAMING_JOBS, MAINTENANCE_JOBS, main
from neolake.errors import ParameterError
from neolake.queries import all_queries
from neolake.schemas import DAILY
from neolake.sources.clients import HttpClient
from neolake.sources.landing import LandingZone
from neolake.storage.lake import Lake
from tests.builders import DAY, catalog_page, entry, feed, feed_document, pages
from tests.compare import column, values
from tests.service import fake_service

DOCUMENT = feed_document(1, {DAY: [entry("a"), entry("a"), entry("b", hazardous=True)]})
PAGE = catalog_page(1, 0, [entry("a")], total_pages=3)


@pytest.fixture
def root(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path / "lake"))
    zone.feed.deliver(
        feed(spark, DOCUMENT, feed_document(2, {"2025-05-01": []}, http_status=429))
    )
    zone.catalog.deliver(pages(spark, PAGE))
    return str(tmp_path / "lake")


@pytest.fixture
def neolake(spark, root):
    return lambda command, *args: main([command, root, *args], spark)


def test_builds_and_publishes_warehouse_from_landed_responses(
    spark, neolake, tmp_path, capsys
):
    neolake("init")
    neolake("run", "--as-of", DAY)
    neolake("maintain", *MAINTENANCE_JOBS)
    neolake("warehouse")
    neolake("warehouse", "--publish")
    assert values(spark.table("dwh.fact_approach"), "id", "month") == [
        ("a", "2025-06"),
        ("b", "2025-06"),
    ]
    assert values(spark.table("dwh.dim_object"), "id", "in_catalog") == [
        ("a", True),
        ("b", False),
    ]

    neolake("query", "fact_approach_daily", "--output", str(tmp_path / "report"))
    assert values(
        spark.read.parquet(str(tmp_path / "report")), "n_rows", "n_hazardous"
    ) == [(2, 1)]
    neolake("sql", "SELECT param_value FROM load_params")
    assert "DELTA" in capsys.readouterr().out
    neolake("unused")
    assert "stg/neo_daily/write-" in capsys.readouterr().out


def test_failed_requests_are_retried_and_backfilled(spark, neolake, root, monkeypatch):
    monkeypatch.setattr(
        HttpClient, "from_environment", lambda connections: fake_service()
    )
    neolake("init")
    neolake("refresh", "--as-of", DAY)
    neolake("refetch")
    neolake("backfill")
    assert column(Lake(spark, root).read(DAILY), "date") == [
        "2025-05-01",
        DAY,
        DAY,
        DAY,
    ]
    assert column(LandingZone(spark, root).pages(), "page_no") == [0, 1, 2]


def test_streaming_tables_are_queryable_with_sql(spark, neolake, root):
    neolake("init")
    neolake("stream", "objects")
    LandingZone(spark, root).feed.deliver(
        feed(spark, feed_document(3, {DAY: [entry("b")]}))
    )
    neolake("stream", "objects")
    neolake("sql", "SHOW VIEWS")
    assert values(spark.table("live_object"), "id", "n_entries") == [("a", 2), ("b", 2)]


def test_all_streaming_jobs_initialize_and_only_distinct_requires_horizon_days(
    neolake, monkeypatch
):
    jobs = []
    monkeypatch.setattr("neolake.cli.catch_up", jobs.append)
    for name in STREAMING_JOBS:
        neolake(
            "stream", name, *(["--horizon-days", "30"] if name == "distinct" else [])
        )
    assert len(jobs) == len(STREAMING_JOBS)
    with pytest.raises(SystemExit, match="--horizon-days"):
        neolake("stream", "distinct")


def test_export_is_queryable_with_sql(spark, awkward_dir, capsys):
    main(["sql", awkward_dir, "SELECT count(*) FROM run_ledger"], spark)
    assert "41|" in capsys.readouterr().out


def test_failed_run_propagates_error_to_scheduler(neolake):
    neolake("init")
    neolake("set", "EXECUTION_MODE", "weekly")
    with pytest.raises(ParameterError):
        neolake("run")
