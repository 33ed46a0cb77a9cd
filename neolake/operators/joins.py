"""Joins against stored keys. Joins are null-safe unless stated otherwise, so a null key is loaded only once.

Both sides grow with the data, so a side is broadcast only when it is known to be small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from neolake.frames import fits_broadcast
from neolake.functions import is_true
from neolake.operators.pick import Order, leading_rows
from neolake.scratch import materialize

WHOLE_KEY = ["_hash", "_key"]

_HOT_KEY_FRACTION = 0.001


def whole_key(key: Sequence[str]) -> list[Column]:
    """Build the ``WHOLE_KEY`` columns: the key's hash, then the key as a struct, whose null fields compare equal.

    Data ranked or grouped by these columns can be joined on them without the extra shuffle that a null-safe join
    would need. The hash resolves nearly all sort comparisons, which are slow for structs.
    """
    # Force nullable fields: structs that differ in nullability would be cast for the join, causing another shuffle.
    nullable_fields = [
        f"IF(`{name}` IS NULL, NULL, `{name}`) AS `{name}`" for name in key
    ]
    return [
        F.xxhash64(*key).alias("_hash"),
        F.expr(f"struct({', '.join(nullable_fields)}) AS _key"),
    ]


def unseen_groups(
    groups: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Anti-join rows just grouped or ranked by :func:`whole_key` against ``stored``, returning key columns first."""
    # Use a left join: the optimizer might push an anti-join below the aggregation, before hot keys are reduced.
    stored_keys = (
        stored.select(whole_key(key)).distinct().withColumn("_stored", F.lit(True))
    )
    unmatched = groups.join(stored_keys, WHOLE_KEY, "left").filter("_stored IS NULL")
    return unmatched.select(
        "_key.*", *[name for name in groups.columns if name not in (*WHOLE_KEY, *key)]
    )


def join_on(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on null-safe key equality. Unlike :func:`lookup`, this leaves skew to adaptive query execution (AQE)."""
    right_aliases = {name: f"_their_{name}" for name in key}
    join_condition = F.expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in right_aliases.items())
    )
    return rows.join(table.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: str = "left",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed rows to a lookup table that has one row per key.

    Narrow duplicate rows compress so well that AQE may not detect their skew, so hot keys use a broadcast join and
    only the remaining rows are shuffled. ``rows`` is read more than once and should be a plain scan. Pass
    precomputed ``counts`` (the key columns and ``count``) to save one scan.
    """
    if counts is None:
        hot_keys = _find_hot_keys(
            rows.groupBy(*key).count(), key, rows.agg(F.count("*")).scalar()
        )
    else:
        hot_keys = _find_hot_keys(counts, key, counts.agg(F.sum("count")).scalar())
    hot_lookup = F.broadcast(join_on(table, hot_keys, key, "left_semi"))
    hot_joined = join_on(
        join_on(rows, hot_keys, key, "left_semi"), hot_lookup, key, how
    )
    return hot_joined.union(
        join_on(join_on(rows, hot_keys, key, "left_anti"), table, key, how)
    )


def mark_stored(
    rows: DataFrame, stored: DataFrame, key: Sequence[str], name: str = "stored"
) -> DataFrame:
    """Add a flag indicating whether each row's key exists in ``stored``. Assumes ``rows`` has no hot keys."""
    stored_keys = stored.select(*key).distinct().withColumn(name, F.lit(True))
    return join_on(rows, stored_keys, key).withColumn(name, is_true(name))


def summarize_keys(
    rows: DataFrame, stored: DataFrame, key: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate ``rows`` by key and flag the keys that exist in ``stored``, shuffling each side at most once.

    The rows are materialized so that their size can be measured for :func:`narrow_to` without recomputing them.
    """
    observation = Observation()
    rows = materialize(rows.observe(observation, key_bytes(key).alias("n_bytes")))
    stored_keys = (
        narrow_to(stored, rows, key, observation.get["n_bytes"])
        .select(whole_key(key))
        .distinct()
    )
    groups = rows.groupBy(whole_key(key)).agg(*agg_exprs)
    flagged = groups.join(
        stored_keys.withColumn("stored", F.lit(True)), WHOLE_KEY, "left"
    )
    return flagged.select(
        "_key.*", *groups.columns[len(WHOLE_KEY) :], is_true("stored").alias("stored")
    )


def new_rows(
    rows: DataFrame, stored: DataFrame, key: Sequence[str], null_safe: bool = True
) -> DataFrame:
    """Return the rows whose key does not exist in ``stored``, including duplicates.

    Without ``null_safe``, a key containing a null never matches and is always treated as new. The stored keys are
    deduplicated first, because a skewed partition on the right side of an anti-join cannot be split.
    """
    stored_keys = stored.select(*key).distinct()
    return join_on(
        rows, stored_keys if null_safe else stored_keys.dropna(), key, "left_anti"
    )


def key_bytes(key: Sequence[str], where: str = "true") -> Column:
    """Build an aggregate giving an upper bound, in bytes, on the broadcast size of the rows' string keys."""
    row_size_sql = " + ".join(
        ["16", *[f"16 + zeroifnull(bigint(octet_length(`{name}`)))" for name in key]]
    )
    return F.expr(f"zeroifnull(sum(IF({where}, {row_size_sql}, 0)))")


def narrow_to(
    stored: DataFrame, rows: DataFrame, key: Sequence[str], n_bytes: int | None = None
) -> DataFrame:
    """Pre-filter a large table to the keys of a small batch, using a broadcast semi-join to avoid a shuffle.

    The batch's keys are sized with :func:`key_bytes` unless ``n_bytes`` is given. If they exceed the session's
    broadcast threshold, ``stored`` is returned unfiltered and the downstream join shuffles it.
    """
    if n_bytes is None:
        n_bytes = rows.agg(key_bytes(key)).first()[0]
    if not fits_broadcast(rows.sparkSession, n_bytes):
        return stored
    return join_on(stored, F.broadcast(rows.select(*key)), key, "left_semi")


def unseen_first_copies(
    rows: DataFrame, stored: DataFrame, key: Sequence[str], precedence: Order
) -> DataFrame:
    """Return the rows tied for first by ``precedence`` for each key missing from ``stored``.

    Every load deduplicates this way. It is equivalent to loading documents one at a time in that order, checking each
    against the table so far. Ranking runs first to reduce hot keys on the map side, and each side is shuffled once.
    """
    return unseen_groups(
        leading_rows(rows.select("*", *whole_key(key)), WHOLE_KEY, precedence),
        stored,
        key,
    )


def repeated_rows(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all rows that have a duplicate key."""
    duplicate_keys = rows.groupBy(*key).count().filter("count > 1")
    hot_keys = _find_hot_keys(duplicate_keys, key, rows.agg(F.count("*")).scalar())
    non_hot_rows = join_on(rows, hot_keys, key, "left_anti")
    return join_on(rows, hot_keys, key, "left_semi").union(
        join_on(non_hot_rows, duplicate_keys, key, "left_semi")
    )


def _find_hot_keys(
    counts: DataFrame, key: Sequence[str], total_rows: Column
) -> DataFrame:
    """Return the keys with over 0.1% of the rows. There are always fewer than 1,000, so they are broadcast."""
    return F.broadcast(
        counts.filter(F.col("count") > total_rows * _HOT_KEY_FRACTION).select(*key)
    )
