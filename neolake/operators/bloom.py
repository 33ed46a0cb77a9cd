"""A split-block Bloom filter stored as a table (Putze, Sanders and Singler, WEA 2007).

Spark's built-in Bloom filter is a single size-limited value that must fit in a task. This one has a row per 512-bit
block, and a key sets one bit in each of its block's eight words. It is built with an aggregation and probed with a
join, so it scales with the number of keys at a constant false positive rate.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neolake.operators.joins import join_on

_WORD_INDEXES = range(8)
_BLOCK_BITS = 64 * len(_WORD_INDEXES)


def build_filter(
    rows: DataFrame, key: Sequence[str], bits_per_key: int = 16
) -> DataFrame:
    """Build a Bloom filter of the rows' keys. At 16 bits per key, the false positive rate is about 0.1%."""
    n_blocks = max(math.ceil(rows.count() * bits_per_key / _BLOCK_BITS), 1)
    words = [F.expr(f"bit_or({_bit_mask_sql(i)}) AS word_{i}") for i in _WORD_INDEXES]
    blocks = _add_hash_columns(rows, key, n_blocks).groupBy("block").agg(*words)
    return blocks.withColumn("n_blocks", F.lit(n_blocks).cast("bigint"))


def might_contain(
    rows: DataFrame, bloom: DataFrame, key: Sequence[str], output_col: str
) -> DataFrame:
    """Add a flag that is true for every key in the Bloom filter, with occasional false positives."""
    first_block = bloom.select("n_blocks").first()
    probes = _add_hash_columns(rows, key, first_block.n_blocks if first_block else 1)
    all_set = " AND ".join(f"word_{i} & {_bit_mask_sql(i)} != 0" for i in _WORD_INDEXES)
    return join_on(probes, bloom, ["block"]).select(
        *rows.columns, F.expr(f"({all_set}) IS TRUE").alias(output_col)
    )


def _add_hash_columns(rows: DataFrame, key: Sequence[str], n_blocks: int) -> DataFrame:
    # Hashing skips nulls, so include a null flag per column to distinguish (null, x) from (x, null).
    hash_inputs = [col for name in key for col in (F.isnull(name), name)]
    block = F.pmod(F.xxhash64(*hash_inputs), F.lit(n_blocks))
    return rows.withColumns(
        {"block": block, "_bits": F.xxhash64(F.lit(1), *hash_inputs)}
    )


def _bit_mask_sql(word_index: int) -> str:
    return f"shiftleft(1L, int(shiftright(_bits, {6 * word_index}) & 63))"
