"""Check the physical plan properties that jobs rely on to handle large tables and data skew."""

import re
import statistics
from datetime import date

import pytest
from pyspark.sql import functions as F

from neolake.conventions import Days
from neolake.operators import (
    as_of_join,
    first_per_key,
    lookup,
    narrow_to,
    repeated_rows,
    summarize_keys,
    unseen_first_copies,
    with_preceding,
)
from neolake.schemas import DAILY
from neolake.snapshot import Snapshot
from neolake.sources.catalog import flatten_catalog
from neolake.sources.feed import filter_overlapping_requests, flatten_feed
from tests.compare import column, get_physical_plan, values

JUNE = Days(date(2025, 6, 1), date(2025, 6, 24))
N_ROWS = 240_000


@pytest.fixture
def snapshot(spark, sample_dir):
    return Snapshot(spark, sample_dir)


@pytest.fixture
def skewed(spark, configure):
    """Disable automatic broadcast joins and return a DataFrame in which a third of the rows share one id."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    return spark.range(N_ROWS, numPartitions=16).selectExpr(
        "id AS n", "IF(id % 3 = 0, 'hot', string(id)) AS id"
    )


def steps(df, node_name):
    return len(
        re.findall(rf"^\(\d+\) {node_name}\b", get_physical_plan(df), re.MULTILINE)
    )


def max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_each_json_body_is_parsed_once(snapshot):
    for df in (
        flatten_feed(snapshot.feed_documents),
        flatten_catalog(snapshot.catalog_pages),
    ):
        assert get_physical_plan(df.filter("id IS NOT NULL")).count("from_json(") == 1


def test_date_filter_is_pushed_down_to_document_scan(snapshot):
    assert "GreaterThanOrEqual(end_date,2025-06-01)" in get_physical_plan(
        flatten_feed(filter_overlapping_requests(snapshot.feed_documents, JUNE))
    )


def test_load_reads_only_staged_keys_in_date_range_and_shuffles_each_side_once(
    snapshot, skewed
):
    incoming_df = skewed.withColumn("date", F.col("id"))
    new_df = unseen_first_copies(
        incoming_df, snapshot.sandbox(DAILY).read(DAILY, JUNE), DAILY.key, ["n"]
    )
    assert "ReadSchema: struct<id:string,date:string>" in get_physical_plan(new_df)
    assert "GreaterThanOrEqual(date,2025-06-01)" in get_physical_plan(new_df)
    assert steps(new_df, "Exchange") == 2


@pytest.mark.parametrize(("limit", "broadcasts"), [("100m", 1), ("100k", 0)])
def test_keys_are_broadcast_only_within_threshold(skewed, configure, limit, broadcasts):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    assert steps(narrow_to(skewed, skewed, ["id"]), "BroadcastExchange") == broadcasts


def test_first_per_key_partially_deduplicates_before_shuffle(skewed):
    assert "row_number(), 1, Partial" in get_physical_plan(
        first_per_key(skewed, ["id"], ["n"])
    )


@pytest.mark.parametrize("join", ["left", "left_semi", "left_anti", "as_of"])
def test_skewed_join_partitions_stay_below_three_times_median_size(
    spark, skewed, configure, join
):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.enabled": "false",
        }
    )
    df = skewed.selectExpr("id", "1 AS time")
    lookup_df = spark.range(1000).selectExpr("string(id) AS id", "0 AS time")
    if join != "left_anti":
        lookup_df = lookup_df.replace("0", "hot")
    if join == "as_of":
        joined_df = as_of_join(df, lookup_df, ["id"], "time", "version").filter(
            "zeroifnull(version.time) = 0"
        )
    else:
        joined_df = lookup(
            df,
            (
                df.select("id").distinct()
                if join == "left_semi"
                else lookup_df.select("id")
            ),
            ["id"],
            join,
        )
    partition_sizes = column(joined_df.groupBy(F.spark_partition_id()).count(), "count")
    assert sum(partition_sizes) > 0.99 * N_ROWS and max(
        partition_sizes
    ) < 3 * statistics.median(partition_sizes)


def test_dry_run_shuffles_each_side_once(snapshot, skewed):
    summary_df = summarize_keys(
        skewed.withColumn("date", F.col("id")),
        snapshot.daily,
        DAILY.key,
        F.sum("n").alias("n"),
    )
    assert steps(summary_df, "Exchange") == 2


def test_hot_key_duplicates_stay_distributed_across_partitions(skewed):
    duplicates_df = repeated_rows(
        skewed.selectExpr("IF(id IN ('1', '2'), NULL, id) AS id"), ["id"]
    )
    assert values(duplicates_df.groupBy("id").count()) == [
        (None, 2),
        ("hot", N_ROWS / 3),
    ]
    assert max_partition_rows(duplicates_df) < N_ROWS / 30


def test_running_aggregate_splits_hot_key_across_partitions(skewed, configure):
    configure({"spark.sql.shuffle.partitions": "32"})
    running_counts_df = with_preceding(skewed, ["id"], ["n"], sums={"before": F.lit(1)})
    assert max_partition_rows(running_counts_df.filter("before >= 0")) < N_ROWS / 6
    assert running_counts_df.agg(F.max("before")).first()[0] == N_ROWS / 3 - 1
