"""Helpers for creating, sizing and caching DataFrames."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from neolake.schemas import Columns

_SIZE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40}


def single_row_df(
    spark: SparkSession, columns: Columns, values: Mapping[str, object]
) -> DataFrame:
    """Create a one-row DataFrame of typed literals without using a Python worker. Missing values become null."""
    casts = ", ".join(
        f"CAST(:{name} AS {dtype}) AS `{name}`" for name, dtype in columns.items()
    )
    sql_args = {
        name: None if values.get(name) is None else str(values[name])
        for name in columns
    }
    return spark.sql(f"SELECT {casts}", args=sql_args)


def empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so it can eliminate joins against it."""
    return spark.sql(empty_select_sql(columns))


def empty_select_sql(columns: Columns) -> str:
    """Build a SELECT statement that returns the given columns and no rows."""
    null_casts = ", ".join(
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
    )
    return f"SELECT {null_casts} LIMIT 0"


def conform_to_schema(rows: DataFrame, columns: Columns) -> DataFrame:
    """Select the given columns by name, in schema order, and cast them to their declared types."""
    return rows.selectExpr(
        *[f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in columns.items()]
    )


def repartition_small_scan(scan: DataFrame, partition_column: str) -> DataFrame:
    """Repartition a file scan across all cores if its input splits would leave at least half of them idle.

    Spark sizes splits by bytes on disk, and JSON compresses so well that a single split can take seconds to parse.
    Large inputs already have enough splits and are not shuffled.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(cores, partition_column)
        if 0 < scan.rdd.getNumPartitions() <= cores // 2
        else scan
    )


def fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Return whether a measured size is within the session's broadcast threshold (-1 disables broadcasting)."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.match(r"(-?\d+)([kmgt]?)", threshold).groups()
    return n_bytes <= int(number) * _SIZE_UNITS[unit]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions and unpersist it on exit. Lost blocks are recomputed."""
    rows.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield rows
    finally:
        rows.unpersist()
