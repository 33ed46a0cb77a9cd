"""Speed outlier removal by sigma clipping. Uses a log scale because unit errors are off by orders of magnitude."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neolake.functions import clean_text, is_positive
from neolake.operators import join_on
from neolake.scratch import materialize, materialize_counting


def sigma_clip_speeds(
    daily: DataFrame, n_sigma: float = 3.0, max_iterations: int = 20
) -> DataFrame:
    """For each orbited body, the speeds that remain when outliers are removed again and again until none is left.

    What remains of a body is always an interval, so the only state is one row per body. Each pass aggregates the
    speeds in it once, and skips the bodies that have settled.
    """
    valid = daily.filter(is_positive("velocity_kph") & F.isnotnull("orbiting_body"))
    speeds = materialize(
        valid.select(clean_text("orbiting_body").alias("orbiting_body"), "velocity_kph")
    )
    log_speed = F.log10("velocity_kph")

    def is_outlier(speed_col: str) -> Column:
        return F.abs(F.log10(speed_col) - F.col("mean")) > F.col("deviation") * n_sigma

    remaining = speeds.withColumn("n_all", F.lit(None).cast("bigint"))
    final_summaries = []
    for iteration in range(max_iterations + 1):
        summary = remaining.groupBy("orbiting_body").agg(
            F.coalesce(F.max("n_all"), F.count("*")).alias("n_all"),
            F.count("*").alias("n_kept"),
            F.lit(iteration).alias("n_rounds"),
            F.min("velocity_kph").alias("min_kept_kph"),
            F.max("velocity_kph").alias("max_kept_kph"),
            F.avg(log_speed).alias("mean"),
            F.stddev_pop(log_speed).alias("deviation"),
        )
        has_variance = F.log10("min_kept_kph") < F.log10("max_kept_kph")
        active = (
            has_variance
            & (is_outlier("min_kept_kph") | is_outlier("max_kept_kph"))
            & (iteration < max_iterations)
        )
        summary, n_active = materialize_counting(
            summary.withColumn("goes_on", active), "goes_on"
        )
        final_summaries.append(summary.filter("NOT goes_on"))
        if not n_active:
            break
        is_inlier = F.expr(
            "velocity_kph BETWEEN min_kept_kph AND max_kept_kph"
        ) & ~is_outlier("velocity_kph")
        remaining = join_on(
            speeds, summary.filter("goes_on"), ["orbiting_body"], "inner"
        ).filter(is_inlier)

    return reduce(DataFrame.union, final_summaries).selectExpr(
        "orbiting_body",
        "n_kept",
        "n_all - n_kept AS n_removed",
        "n_rounds",
        "min_kept_kph",
        "max_kept_kph",
        "power(10, mean) AS typical_kph",
    )
