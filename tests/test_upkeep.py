"""Tests for the persisted output and idempotency of the staging, ledger and warehouse maintenance jobs."""

import re
from datetime import datetime, timedelta

import pytest

from neolake.conventions import DELTA, FULL
from neolake.functions import loaded_since
from neolake.ledger.maintenance import (
    AMBIGUOUS_REPORTS_TABLE,
    close_stale_runs,
    merge_reports,
)
from neolake.ledger.runs import utc_now
from neolake.schemas import CATALOG, DAILY, LEDGER, RUN_REPORT
from neolake.snapshot import AS_OF, AS_OF_TIME, Snapshot
from neolake.staging.cleanup import compact_by_month, deduplicate, roll_back_failed_runs
from neolake.staging.corrections import (
    CATALOG_SYNC,
    DAILY_CORRECTION,
    correct_daily,
    archive_table_name,
    sync_catalog,
)
from neolake.storage.lake import Lake
from neolake.storage.upkeep import find_unreferenced_folders
from neolake.warehouse.arrivals import StagingIncrement
from neolake.warehouse.build import TABLES, update_warehouse
from neolake.warehouse.dimensions import (
    DIM_DESCRIPTION,
    latest_descriptions,
    merge_descriptions,
)
from neolake.warehouse.facts import FACT_DAILY
from neolake.warehouse.star import FACT_APPROACH
from tests.builders import (
    DAY,
    approach,
    catalog_page,
    entry,
    feed,
    feed_document,
    make_df,
    pages,
    run,
    staged,
    seed_table,
)
from tests.compare import assert_rows_equal, column, side_by_side, values

JOBS = {
    "deduplicate": (DAILY.name, lambda lake, snapshot: deduplicate(lake)),
    "roll back": (DAILY.name, lambda lake, snapshot: roll_back_failed_runs(lake)),
    "correct": (
        DAILY.name,
        lambda lake, snapshot: correct_daily(lake, snapshot.feed_documents),
    ),
    "sync": (
        CATALOG.name,
        lambda lake, snapshot: sync_catalog(lake, snapshot.catalog_pages),
    ),
    "merge reports": (
        LEDGER.name,
        lambda lake, snapshot: merge_reports(lake, snapshot.reports),
    ),
    "close stale runs": (
        LEDGER.name,
        lambda lake, snapshot: close_stale_runs(lake, AS_OF_TIME),
    ),
    "merge descriptions": (
        DIM_DESCRIPTION,
        lambda lake, snapshot: merge_descriptions(
            lake.table(DIM_DESCRIPTION), snapshot.feed_documents
        ),
    ),
}


@pytest.fixture(scope="module")
def states(request, spark, awkward_dir):
    def capture_table_states(name):
        (table_name, job), snapshot = JOBS[name], Snapshot(spark, awkward_dir)
        lake = snapshot.sandbox(DAILY, CATALOG, LEDGER)
        lake.table(DIM_DESCRIPTION).replace(latest_descriptions(snapshot.daily))
        table_states = [lake.table(table_name).read()]
        for _ in range(2):
            job(lake, snapshot)
            table_states.append(lake.table(table_name).read())
        return table_states

    with side_by_side(request, capture_table_states) as futures:
        yield futures


@pytest.mark.parametrize("name", JOBS)
def test_job_modifies_table_and_is_idempotent(states, name):
    before_df, first_run_df, second_run_df = states[name].result()
    assert not before_df.exceptAll(first_run_df).isEmpty()
    assert_rows_equal(second_run_df, first_run_df)


def test_correction_sets_lineage_on_upserted_rows_and_preserves_other_partitions(
    spark, lake
):
    seed_table(
        lake,
        spark,
        DAILY,
        staged("a"),
        staged("a"),
        staged("b"),
        staged("a", "2020-01-01"),
    )
    old_files = {path for path in lake.read(DAILY).inputFiles() if "2020-01" in path}
    upserted_df = correct_daily(
        lake, feed(spark, feed_document(1, {DAY: [entry("a"), entry("c")]}))
    )
    assert values(upserted_df, "id", "action", "rows_replaced") == [
        ("a", "updated", 2),
        ("c", "inserted", 0),
    ]
    assert column(lake.read(DAILY).filter("run_id = 'earlier'"), "id") == ["a", "b"]
    assert old_files < set(lake.read(DAILY).inputFiles())
    assert values(lake.runs(), "run_name", "run_status", "records_inserted") == [
        (DAILY_CORRECTION, "SUCCESS", 2)
    ]


def test_sync_sets_lineage_only_on_new_and_changed_objects(spark, lake):
    seed_table(
        lake, spark, CATALOG, staged("changed"), staged("unlisted"), staged("unlisted")
    )
    sync_catalog(
        lake, pages(spark, catalog_page(1, 0, [entry("changed"), entry("new")]))
    )
    expected_lineage = [
        ("changed", CATALOG_SYNC),
        ("new", CATALOG_SYNC),
        ("unlisted", "DAILY_LOAD"),
    ]
    assert values(lake.read(CATALOG), "id", "run_name") == expected_lineage
    assert values(lake.runs(), "run_name", "records_inserted") == [(CATALOG_SYNC, 2)]


def test_rollback_removes_only_rows_from_failed_runs(spark, lake):
    seed_table(
        lake,
        spark,
        LEDGER,
        run("bad", "FAILED"),
        run("good"),
        run("open", "IN PROGRESS", end=None),
    )
    for spec in (DAILY, CATALOG):
        seed_table(
            lake,
            spark,
            spec,
            *[
                staged("a", run_id=run_id)
                for run_id in ("bad", "good", "open", "unlogged")
            ]
        )
    roll_back_failed_runs(lake)
    for spec in (DAILY, CATALOG):
        assert column(lake.read(spec), "run_id") == ["good", "open", "unlogged"]


def test_compaction_merges_files_within_row_limit_and_preserves_rows(spark, lake):
    for i in range(5):
        seed_table(
            lake, spark, DAILY, staged(str(i)), staged(None), staged("a", "no day")
        )
    before_df = lake.read(DAILY)
    partition_stats_df = compact_by_month(Lake(spark, lake.root, rows_per_file=6))
    assert values(partition_stats_df, "month", "n_rows", "n_files") == [
        ("2025-06", 10, 2),
        ("invalid", 5, 1),
    ]
    assert_rows_equal(lake.read(DAILY), before_df)


def test_conflicting_reports_are_quarantined(spark, lake):
    seed_table(
        lake,
        spark,
        LEDGER,
        *[run(run_id, "IN PROGRESS", end=None) for run_id in ("clear", "torn")]
    )
    reports = [
        run("clear"),
        run("clear"),
        run("torn"),
        run("torn", "FAILED"),
        run("unknown"),
    ]
    merge_reports(lake, make_df(spark, RUN_REPORT, reports))
    assert values(lake.runs(), "run_id", "run_status") == [
        ("clear", "SUCCESS"),
        ("torn", "IN PROGRESS"),
    ]
    assert column(lake.table(AMBIGUOUS_REPORTS_TABLE).read(), "run_id") == [
        "torn",
        "torn",
    ]


def test_warehouse_update_reads_only_new_rows_and_affected_partitions_despite_stale_run(
    spark, tmp_path, monkeypatch
):
    lake = Lake(spark, str(tmp_path / "a lake"))
    recorded_reads = []
    build_increment = StagingIncrement.of
    lake.set_up()

    def spy_on_increment(new_rows, store):
        increment = build_increment(new_rows, store)
        recorded_reads.extend(
            [column(new_rows, "id"), extract_months(increment.rows.inputFiles())]
        )
        return increment

    def extract_months(paths):
        return set(re.findall(r"month=([\d-]+)", " ".join(paths)))

    seed_table(
        lake,
        spark,
        LEDGER,
        run("earlier", "IN PROGRESS", datetime(2017, 1, 13), end=None),
    )
    seed_table(
        lake,
        spark,
        DAILY,
        *[staged("a", day) for day in ("2016-01-01", "2020-01-01", DAY)]
    )
    update_warehouse(lake, pages(spark), AS_OF)
    files_before = {
        name: set(lake.table(name).read().inputFiles())
        for name in (FACT_APPROACH, FACT_DAILY)
    }
    seed_table(lake, spark, DAILY, staged("b", "2016-01-01"), staged("c"))
    monkeypatch.setattr(StagingIncrement, "of", spy_on_increment)
    update_warehouse(lake, pages(spark), AS_OF)

    assert recorded_reads == [["b", "c"], {"2016-01", "2025-06"}]
    for name, files in files_before.items():
        assert extract_months(
            files.intersection(lake.table(name).read().inputFiles())
        ) == {"2020-01"}
    assert column(lake.table(FACT_DAILY).read(), "n_objects") == [1, 2, 2]


def test_rollback_without_failed_runs_writes_no_staging_files(spark, lake):
    seed_table(lake, spark, DAILY, staged("a"))
    version_before = lake.table(DAILY.name).version()
    assert roll_back_failed_runs(lake).isEmpty()
    assert (
        lake.table(DAILY.name).version(),
        find_unreferenced_folders(lake.table(DAILY.name)),
    ) == (version_before, [])


def test_rollback_rewrites_only_affected_partitions(spark, lake):
    seed_table(lake, spark, LEDGER, run("bad", "FAILED"))
    seed_table(lake, spark, DAILY, staged("a", "2020-01-01"))
    unaffected_files = lake.read(DAILY).inputFiles()
    seed_table(
        lake,
        spark,
        DAILY,
        staged("b", run_id="bad"),
        staged("c", "no day", run_id="bad"),
    )
    assert values(roll_back_failed_runs(lake)) == [("neo_daily", "bad", 2, 2)]
    assert lake.read(DAILY).inputFiles() == unaffected_files


def test_rollback_restores_rows_replaced_by_crashed_corrections(
    spark, lake, monkeypatch
):
    for spec in (DAILY, CATALOG):
        seed_table(lake, spark, spec, staged("a"), staged("a"))
    original_dfs = [lake.read(DAILY), lake.read(CATALOG)]
    with monkeypatch.context() as patch:
        patch.setattr(lake, "close_run", lambda row, params: None)
        for name in ("first revision", "second revision"):
            correct_daily(
                lake,
                feed(
                    spark, feed_document(1, {DAY: [entry("a", name=name), entry("b")]})
                ),
            )
        sync_catalog(lake, pages(spark, catalog_page(1, 0, [entry("a")])))
    close_stale_runs(lake, utc_now() + timedelta(days=2))
    assert sum(column(roll_back_failed_runs(lake), "keys_lost")) == 1
    for spec, original_df in zip((DAILY, CATALOG), original_dfs):
        assert_rows_equal(lake.read(spec), original_df)


def test_correction_is_idempotent_when_value_overflows_double(spark, lake):
    documents_df = feed(
        spark,
        feed_document(
            1, {DAY: [entry("a", close_approach_data=[approach(speed="1e999")])]}
        ),
    )
    assert [column(correct_daily(lake, documents_df), "action") for _ in range(2)] == [
        ["inserted"],
        [],
    ]


def test_sync_archives_rows_with_null_id(spark, lake, caplog):
    seed_table(
        lake,
        spark,
        CATALOG,
        staged(None, name="nameless"),
        staged(None, name="nameless"),
    )
    assert sync_catalog(lake, pages(spark)).isEmpty()
    assert (
        column(lake.table(archive_table_name(CATALOG)).read(), "name")
        == ["nameless"] * 2
    )
    assert "2 rows without an id" in caplog.text


def test_warehouse_update_includes_load_in_progress_during_previous_update(
    spark, lake, awkward_dir
):
    snapshot = Snapshot(spark, awkward_dir)
    start = datetime(2024, 1, 1)

    def run_update(rebuild=False):
        mode = update_warehouse(lake, snapshot.catalog_pages, AS_OF, rebuild).run_mode
        return mode, [lake.table(name).read() for name in TABLES]

    def stage_rows(condition):
        lake.table(DAILY.name).append(snapshot.daily.filter(condition))
        lake.table(CATALOG.name).append(snapshot.catalog.filter(condition))

    seed_table(lake, spark, LEDGER, run("slow", "IN PROGRESS", start, end=None))
    is_late_arriving = loaded_since(start) & ~loaded_since(datetime(2025, 3, 30))
    stage_rows(~is_late_arriving)
    assert run_update()[0] == FULL
    stage_rows(is_late_arriving)
    (mode, incremental_dfs), (_, rebuilt_dfs) = run_update(), run_update(rebuild=True)
    assert mode == DELTA
    for actual_df, expected_df in zip(incremental_dfs, rebuilt_dfs):
        assert_rows_equal(actual_df, expected_df)
