"""Select the top-ranked rows per key. Null keys are grouped like any other key.

Filtering immediately on a rank lets Spark drop lower-ranked rows on the map side (a partial ``WindowGroupLimit``).
Each input partition then shuffles only its top rows, so a key with a third of all rows costs no more than any other.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from neolake.functions import finite_numbers

Order = Sequence[Column | str]


def first_per_key(rows: DataFrame, key: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate to exactly one row per key, keeping the first by ``order``."""
    return _filter_top_ranked(rows, key, order, F.row_number())


def leading_rows(rows: DataFrame, key: Sequence[str], order: Order) -> DataFrame:
    """Return all rows tied for first by ``order`` for each key, such as duplicates within its first document."""
    return _filter_top_ranked(rows, key, order, F.rank())


def table_order(columns: Iterable[str]) -> list[Column]:
    """Build a final tie-breaker (ascending, nulls last) that makes the result independent of input row order."""
    return [F.asc_nulls_last(name) for name in columns]


def newest_per_key(
    staged: DataFrame, key: Sequence[str], prefer: Order = ()
) -> DataFrame:
    """Return one staged row per key, ranked by ``prefer`` and then by most recent run.

    Non-finite numbers are ranked and returned as null.
    """
    tie_breakers = table_order(name for name in staged.columns if name not in key)
    return first_per_key(
        finite_numbers(staged), key, [*prefer, F.desc("run_created_d"), *tie_breakers]
    )


def _filter_top_ranked(
    rows: DataFrame, key: Sequence[str], order: Order, rank_expr: Column
) -> DataFrame:
    ranked = rows.withColumn(
        "_place", rank_expr.over(Window.partitionBy(*key).orderBy(*order))
    )
    return ranked.filter("_place = 1").drop("_place")
