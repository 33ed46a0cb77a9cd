"""Tests that writes are atomic, including under task failures and concurrent jobs. Test credentials are fake."""

import math
import re
import time
import traceback
from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from neolake.conventions import Days
from neolake.errors import RowCountMismatchError
from neolake.files import Files
from neolake.schemas import DAILY
from neolake.scratch import Workspace, materialize, get_checkpoint_dir
from neolake.session import run_concurrently
from neolake.snapshot import Snapshot
from neolake.staging.cleanup import compact_by_month
from neolake.storage.claims import CommitLog
from neolake.storage.upkeep import compact_if_needed, find_unreferenced_folders
from tests.builders import make_df, staged, seed_table
from tests.compare import column, values

EDGE_CASE_ROWS = [
    staged(None, "no day", name=""),
    staged(
        "7 ",
        name="é\U0001f6f0" * 20_000,
        velocity_kph=math.nan,
        miss_distance_km=1e-300,
    ),
    staged("7", run_created_d=datetime(2025, 3, 30, 2, 30, 0, 999_999)),
] * 2


@pytest.fixture
def table(spark, lake):
    numbers_table = lake.table("dwh.numbers")
    numbers_table.replace(spark.range(3))
    return numbers_table


def test_failed_rewrite_preserves_existing_rows(table):
    with pytest.raises(PySparkException):
        table.rewrite(
            lambda df: df.selectExpr("IF(id = 2, raise_error('stop'), id + 10) AS id")
        )
    assert column(table.read(), "id") == [0, 1, 2]


def test_rewrite_with_row_count_mismatch_is_not_committed(table):
    with pytest.raises(RowCountMismatchError):
        table.rewrite(
            lambda df: df.filter("id > 0"), expected_rows=lambda df: df.count()
        )
    assert column(table.read(), "id") == [0, 1, 2]
    assert len(find_unreferenced_folders(table)) == 1


def test_reads_have_snapshot_isolation(spark, table):
    snapshot_df = table.read()
    table.replace(spark.range(5, 6))
    assert (column(snapshot_df, "id"), column(table.read(), "id")) == ([0, 1, 2], [5])


def test_rewrite_retries_after_concurrent_append(spark, table):
    concurrent_appends = [spark.range(3, 4)]

    def double_ids(df):
        while concurrent_appends:
            table.append(concurrent_appends.pop())
        return df.selectExpr("id * 2 AS id")

    assert column(table.rewrite(double_ids), "id") == [0, 2, 4, 6]


def test_retried_task_rows_are_written_and_counted_once(spark, table):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = spark.range(50_000, numPartitions=2).mapInArrow(
        fail_at_end_of_first_attempt, "id bigint"
    )
    assert table.extend(lambda _: df) == 50_000
    assert table.read().count() == 50_003


def test_compaction_runs_when_folder_limit_is_exceeded(spark, table, monkeypatch):
    monkeypatch.setattr("neolake.storage.upkeep.MAX_FOLDERS", 2)
    for expected in ([0, 1, 2, 2, 3], [0, 1, 2, 3]):
        table.append(spark.range(2, 4))
        compact_if_needed(table, lambda df: df.distinct())
        assert column(table.read(), "id") == expected


def test_lock_serializes_jobs_and_recovers_after_crashed_job_lease_expires(
    spark, tmp_path
):
    commit_log = CommitLog(Files(spark, str(tmp_path)), str(tmp_path))
    events = []
    abandoned_lock = commit_log.turn(timedelta(seconds=0.5))
    abandoned_lock.__enter__()

    def job():
        with commit_log.turn(timedelta(hours=1)):
            events.append("in")
            time.sleep(0.3)
            events.append("out")

    run_concurrently(spark, job, job, job)
    assert events == ["in", "out"] * 3


def test_workspace_cleans_up_only_its_own_tables(spark):
    with Workspace(spark) as workspace:
        temp_df = workspace.save(spark.range(3))
        result_df = materialize(temp_df)
        temp_files = temp_df.inputFiles()
    assert temp_files and not any(
        Path(urlsplit(path).path).exists() for path in temp_files
    )
    assert column(result_df, "id") == [0, 1, 2]


def test_read_prunes_month_partitions(spark, lake):
    seed_table(
        lake,
        spark,
        DAILY,
        *[
            staged("a", day)
            for day in ("2015-09-07", "2020-01-01", "2025-06-01", "no day")
        ],
    )
    files = lake.read(DAILY, Days.covering(["2015-09-07", "2025-06-01"])).inputFiles()
    assert sorted(path.split("/")[-2] for path in files) == [
        "month=2015-09",
        "month=2025-06",
    ]


def test_date_filtered_read_includes_rows_appended_during_compaction(
    spark, lake, monkeypatch
):
    table = lake.table(DAILY.name)
    df = make_df(spark, DAILY.columns, [staged("a", "2025-06-01")])
    table.replace(df)
    stale_versions = [table.version()]
    compact_by_month(lake)
    monkeypatch.setattr(
        table,
        "version",
        lambda: (
            stale_versions.pop() if stale_versions else lake.table(DAILY.name).version()
        ),
    )
    table.append(df)
    assert lake.read(DAILY, Days.covering(["2025-06-01"])).count() == 2


def test_sandbox_inherits_rows_without_modifying_source_lake(spark, lake):
    seed_table(lake, spark, DAILY, staged("a"))
    sandbox = Snapshot(spark, lake.root).sandbox(DAILY)
    seed_table(sandbox, spark, DAILY, staged("b"))
    assert (column(sandbox.read(DAILY), "id"), column(lake.read(DAILY), "id")) == (
        ["a", "b"],
        ["a"],
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(9)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
