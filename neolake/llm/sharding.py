"""Size-balanced sharding using longest-processing-time scheduling (Graham, 1969).

Groups are assigned, largest first, to the least-loaded shard. Groups of equal size are interchangeable, so the
scheduler needs only a histogram of sizes and outputs a quota per shard for each size. This gives the same loads as
scheduling groups individually, while the groups themselves stay on the executors. Sizes that sum to ``T`` have fewer
than ``sqrt(2 T)`` distinct values.
"""

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neolake.llm.tasks import workspace
from neolake.operators import lookup, with_preceding
from neolake.scratch import Workspace

_QUOTA_SCHEMA = pa.schema(
    {"size": pa.int64(), "shards": pa.list_(pa.int32()), "ends": pa.list_(pa.int64())}
)


def stored_size(text_col: str = "text") -> Column:
    """Return the UTF-8 byte length of a text including its terminator, or 1 for null text."""
    return F.zeroifnull(F.octet_length(text_col)).cast("long") + 1


def text_digest(text_col: str = "text") -> Column:
    """Return the SHA-256 digest of a text column, treating null as empty."""
    return F.unhex(F.sha2(F.coalesce(text_col, F.lit("")), 256))


def assign_shards(
    df: DataFrame, n_shards: int, *, group: Column, size: Column, order: Column
) -> DataFrame:
    """Add or replace ``shard`` (zero-based) and ``slot`` (zero-based row number within the shard, by ``order``).

    Rows with the same ``group`` share a shard, and null is treated as a regular group. A ``size`` that is null or less
    than 1 counts as 1. The largest shard exceeds the smallest by at most the size of its own smallest group. Ties are
    broken by lowest group and lowest shard. Duplicate rows each get their own slot. If there are fewer groups than
    shards, the last shards are left empty.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    keyed = df.select(
        group.alias("group"),
        F.greatest(size.cast("long"), F.lit(1)).alias("size"),
        order.alias("place"),
        F.struct("*").alias("row"),
    )
    with workspace(df.sparkSession) as scratch:
        groups = scratch.save(
            keyed.groupBy("group").agg(
                F.sum("size").alias("size"), F.count("*").alias("count")
            )
        )
        sharded = lookup(
            keyed,
            _assign_groups_to_shards(groups.drop("count"), n_shards, scratch),
            ["group"],
            counts=groups,
        )
        numbered = with_preceding(
            sharded, ["shard"], ["place", "group"], sums={"slot": F.lit(1)}
        )
    row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return numbered.select(row.alias("row")).select("row.*")


def compute_shard_quotas(
    size_counts: Iterable[tuple[int, int]], n_shards: int
) -> Iterator[Counter]:
    """Yield the group count per shard for each ``(size, n_groups)`` pair, given in descending order of size."""
    heap = [(0, shard) for shard in range(n_shards)]
    for size, n_groups in size_counts:
        quotas = Counter()
        while n_groups:
            # Round-robin over the shards within one group of the lowest load, until they reach the next in the heap.
            candidates = [heapq.heappop(heap)]
            while (
                heap
                and len(candidates) < n_groups
                and heap[0] < (candidates[0][0] + size, candidates[0][1])
            ):
                candidates.append(heapq.heappop(heap))
            n_rounds = n_groups // len(candidates)
            if heap:
                n_rounds = min(
                    n_rounds, max(1, (heap[0][0] - candidates[-1][0]) // size)
                )
            for load, shard in candidates:
                quotas[shard] += n_rounds
                heapq.heappush(heap, (load + n_rounds * size, shard))
            n_groups -= n_rounds * len(candidates)
        yield quotas


def _assign_groups_to_shards(
    groups: DataFrame, n_shards: int, scratch: Workspace
) -> DataFrame:
    """Assign each ``group`` to the ``shard`` whose quota range contains its rank among groups of the same size."""
    histogram = scratch.save(groups.groupBy("size").count())
    size_counts = histogram.toArrow().sort_by([("size", "descending")]).to_pydict()
    quotas = {"size": size_counts["size"], "shards": [], "ends": []}
    for shard_quotas in compute_shard_quotas(
        zip(size_counts["size"], size_counts["count"]), n_shards
    ):
        quotas["shards"].append(list(shard_quotas))
        quotas["ends"].append(list(accumulate(shard_quotas.values())))
    quotas = scratch.save(
        groups.sparkSession.createDataFrame(pa.table(quotas, _QUOTA_SCHEMA))
    )

    ranked = scratch.save(
        with_preceding(
            groups, ["size"], ["group"], sums={"rank": F.lit(1)}, save=scratch.save
        )
    )
    shard = F.expr(
        "shards[size(filter(ends, quota_end -> quota_end <= rank))] AS shard"
    )
    return scratch.save(
        lookup(ranked, quotas, ["size"], counts=histogram).select("group", shard)
    )
