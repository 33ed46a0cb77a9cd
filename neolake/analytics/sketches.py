"""Approximate queries using mergeable sketches, where exact results would require shuffling every distinct value."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neolake.functions import hazard_label, is_positive
from neolake.operators.bloom import might_contain
from neolake.schemas import DAILY
from neolake.sources.feed import flatten_feed
from neolake.warehouse.cleaning import dated, filter_identified_rows

OBJECT_SKETCH_TABLE = "dwh.monthly_object_sketch"
BLOOM_FILTER_TABLE = "tech.daily_key_filter"

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

_MERGE_BUCKETS = 512


def build_monthly_object_sketches(
    daily: DataFrame, log2_buckets: int = 14
) -> DataFrame:
    """Build a row count and a HyperLogLog sketch of ids per month (by default at most 16 KB, with 0.8% error)."""
    by_month = filter_identified_rows(daily).groupBy(
        F.substring("date", 1, 7).alias("month")
    )
    # Hash the ids first because the sketch ignores empty strings.
    return by_month.agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(F.xxhash64("id"), log2_buckets).alias("sketch"),
    )


def estimate_distinct_objects(sketches: DataFrame) -> DataFrame:
    """Estimate distinct objects per month, per year and overall (``all``) using only the monthly sketches."""
    periods = sketches.withColumn(
        "period", F.expr("explode(array(month, left(month, 4), 'all'))")
    )
    return periods.groupBy("period").agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_objects"),
    )


def estimate_approach_quantiles(
    daily: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of miss distance and speed by year and hazard flag."""
    group_cols = {
        "year": F.year("approach_day"),
        "hazard": hazard_label("is_potentially_hazardous"),
    }
    estimates = F.percentile_approx(
        "value", list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        dated(daily)
        .withColumns(group_cols)
        .unpivot(
            list(group_cols), ["miss_distance_km", "velocity_kph"], "measure", "value"
        )
        .filter(is_positive("value"))
        .groupBy(*group_cols, "measure")
        .agg(
            F.count("*").alias("n_values"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.004
) -> DataFrame:
    """Find string column values whose estimated fraction of all rows is at least ``min_support``, in a single pass.

    Each task keeps a frequent-items sketch per column, sized to keep the error below a tenth of ``min_support``.
    The sketches are merged in two stages so that no task receives one from every input split.
    """
    top_k = math.ceil(2 / min_support)
    max_tracked = math.ceil(40 / min_support)
    sketch_exprs = [
        F.expr(f"approx_top_k_accumulate(`{name}`, {max_tracked}) AS `{name}`")
        for name in columns
    ]
    estimate_exprs = [
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(`{name}`, {max_tracked}), {top_k}) AS `{name}`"
        )
        for name in columns
    ]
    return (
        df.withColumn("_merger", F.spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("_merger")
        .agg(F.count("*").alias("_n_rows"), *sketch_exprs)
        .groupBy(F.lit(True))
        .agg(F.sum("_n_rows").alias("_n_rows"), *estimate_exprs)
        .unpivot("_n_rows", list(columns), "column_name", "items")
        .select("*", F.inline("items"))
        .filter(
            F.isnotnull("item") & (F.col("count") >= F.col("_n_rows") * min_support)
        )
        .selectExpr("column_name", "item AS key_value", "count AS approx_rows")
    )


def probe_bloom_filter(documents: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Check each landed key against a Bloom filter of the staged keys; a false ``maybe_stored`` means it is new."""
    keys = (
        flatten_feed(documents).groupBy(*DAILY.key).agg(F.count("*").alias("n_entries"))
    )
    return might_contain(keys, bloom_filter, DAILY.key, "maybe_stored")
