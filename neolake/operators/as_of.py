"""As-of (point-in-time) join: match each row to the version of its key in effect at the row's timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neolake.operators.joins import lookup
from neolake.operators.running import with_preceding


def as_of_join(
    rows: DataFrame,
    versions: DataFrame,
    key: Sequence[str],
    ts_col: str,
    output_col: str,
) -> DataFrame:
    """Add the latest version of each row's key at or before its ``ts_col``, as the struct ``output_col``.

    ``versions`` must have one row per key and timestamp. Null keys and timestamps never match. The distinct lookup
    timestamps are unioned with the versions, sorted and forward-filled, so a key may have any number of either.
    """
    version = F.struct(
        ts_col, *[name for name in versions.columns if name not in (*key, ts_col)]
    )
    history = versions.select(
        *key, ts_col, version.alias("_version"), F.lit(False).alias("_asked")
    )
    lookup_times = (
        rows.select(*key, ts_col).distinct().withColumn("_asked", F.lit(True))
    )
    timeline = history.unionByName(lookup_times, allowMissingColumns=True).dropna(
        subset=[*key, ts_col]
    )
    filled = with_preceding(
        timeline, key, [ts_col, "_asked"], maxima={output_col: F.col("_version")}
    )
    return lookup(
        rows, filled.filter("_asked").select(*key, ts_col, output_col), [*key, ts_col]
    )
