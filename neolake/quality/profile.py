"""Column profiles and growth statistics for the staging tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neolake.frames import single_row_df
from neolake.functions import finite, over_calendar, valid_day
from neolake.schemas import DAILY


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column of the given tables: null, non-finite and exact distinct counts, top frequency and range.

    Each table is scanned once. Cells are grouped by value, so map-side aggregation absorbs skewed values.
    """
    profiles = [
        _profile_table(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, profiles)


def _profile_table(df: DataFrame) -> DataFrame:
    value_counts = (
        _unpivot_cells(df).groupBy("place", "text", "number").agg(F.sum("n").alias("n"))
    )
    return (
        value_counts.withColumn("finite", finite("number"))
        .withColumn("usable", F.expr("text IS NOT NULL OR finite IS NOT NULL"))
        .groupBy("place")
        .agg(
            F.get(F.lit(df.columns), "place").alias("column_name"),
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(IF(text IS NULL AND number IS NULL, n, 0)) AS n_null"),
            F.expr(
                "sum(IF(number IS NOT NULL AND finite IS NULL, n, 0)) AS n_not_finite"
            ),
            F.expr("count_if(usable) AS n_distinct"),
            F.expr("max(IF(usable, n, 0)) AS top_count"),
            F.expr("min(finite) AS min_number"),
            F.expr("max(finite) AS max_number"),
        )
        .drop("place")
    )


def _unpivot_cells(df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, plus a zero-weight row per column so that empty tables are still profiled."""
    cell_exprs = []
    for index, (name, dtype) in enumerate(df.dtypes):
        text_expr = "NULL" if dtype == "double" else f"`{name}`"
        number_expr = f"`{name}`" if dtype in ("double", "bigint", "int") else "NULL"
        cell_exprs.append(f"{index}, string({text_expr}), double({number_expr})")
    stack_expr = (
        f"stack({len(cell_exprs)}, {', '.join(cell_exprs)}) AS (place, text, number)"
    )
    placeholder_df = single_row_df(df.sparkSession, dict(df.dtypes), {})
    return df.selectExpr(stack_expr, "1L AS n").union(
        placeholder_df.selectExpr(stack_expr, "0L AS n")
    )


def growth_by_month(staged_df: DataFrame) -> DataFrame:
    """Return cumulative daily staging totals per load month, with the average lag in days from approach to load.

    Each key or object is counted in the month it was first loaded, turning running distinct counts into running sums.
    """
    df = staged_df.withColumn("month", F.trunc("run_created_d", "month"))
    lag_days = F.datediff("run_created_d", valid_day("date"))
    load_stats = df.groupBy("month").agg(
        F.count("*").alias("rows_added"), F.avg(lag_days).alias("avg_lag_days")
    )

    def count_new_keys(
        source_df: DataFrame, key: tuple[str, ...], alias: str
    ) -> DataFrame:
        return (
            source_df.groupBy(*key)
            .agg(F.min("month").alias("month"))
            .groupBy("month")
            .agg(F.count("*").alias(alias))
        )

    monthly_df = load_stats.join(
        count_new_keys(df, DAILY.key, "new_keys"), "month", "left"
    )
    monthly_df = monthly_df.join(
        count_new_keys(df.filter("id IS NOT NULL"), ("id",), "new_objects"),
        "month",
        "left",
    )
    cumulative_window = over_calendar("month")
    return monthly_df.select(
        F.substring(F.col("month").cast("string"), 1, 7).alias("load_month"),
        "rows_added",
        F.sum("rows_added").over(cumulative_window).alias("total_rows"),
        F.sum(F.zeroifnull("new_keys")).over(cumulative_window).alias("total_keys"),
        F.sum(F.zeroifnull("new_objects"))
        .over(cumulative_window)
        .alias("total_objects"),
        "avg_lag_days",
    )
