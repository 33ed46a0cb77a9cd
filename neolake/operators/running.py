"""Running aggregates over window partitions that are too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from neolake.scratch import Materializer, materialize

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def with_preceding(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    save: Materializer = materialize,
) -> DataFrame:
    """Add running sums and maxima per key, sorted by ``order`` and excluding the current row.

    With no preceding rows, a sum is 0 and a maximum is null. The maximum of a struct that starts with the order columns
    is the previous row, which gives ``lag`` and forward fill. Keys must not be null, and ``order`` should have no ties.

    A plain window sends all rows of a key to one task. Here the rows are evenly range-partitioned, the window runs
    within each partition, and the carry-over from earlier partitions is joined back. Only one key can span each
    partition boundary, so the carry-over has fewer rows than there are shuffle partitions and is safe to broadcast.
    The result reads the partitioned rows from wherever ``save`` materializes them.
    """
    sums, maxima = sums or {}, maxima or {}
    agg_funcs = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}
    agg_exprs = {name: agg_funcs[name](col) for name, col in {**sums, **maxima}.items()}

    # Range boundaries are sampled, so materialize the rows to give both branches below the same partitioning.
    partitioned = save(
        rows.repartitionByRange(*key, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )

    totals = partitioned.groupBy("_range", *key).agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    carry_window = (
        Window.partitionBy(*key).orderBy("_range").rowsBetween(*_PRECEDING_ROWS)
    )
    carry = F.struct(
        *[
            agg_func(name).over(carry_window).alias(name)
            for name, agg_func in agg_funcs.items()
        ]
    )
    carry_over = (
        totals.select(
            "_range",
            *key,
            carry.alias("_carry"),
            F.count("*").over(carry_window).alias("_earlier"),
        )
        .filter("_earlier > 0")
        .drop("_earlier")
    )

    local_window = (
        Window.partitionBy("_range", *key).orderBy(*order).rowsBetween(*_PRECEDING_ROWS)
    )
    local_aggs = partitioned.withColumns(
        {name: expr.over(local_window) for name, expr in agg_exprs.items()}
    )
    return local_aggs.join(F.broadcast(carry_over), ["_range", *key], "left").select(
        *rows.columns,
        *[
            (F.zeroifnull(name) + F.zeroifnull(f"_carry.{name}")).alias(name)
            for name in sums
        ],
        *[F.greatest(name, f"_carry.{name}").alias(name) for name in maxima],
    )
