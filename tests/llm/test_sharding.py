"""Test shard scheduling by size class against greedy scheduling of individual groups."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from neolake.llm.sharding import (
    assign_shards,
    compute_shard_quotas,
    stored_size,
    text_digest,
)
from tests.compare import values
from tests.llm.corpus import documents


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60) | st.integers(1, 5000), st.integers(1, 80)),
    st.integers(1, 9),
)
def test_shard_quotas_match_greedy_scheduling(histogram, n_shards):
    size_counts = sorted(histogram.items(), reverse=True)
    loads = [0] * n_shards
    for (size, n_groups), quotas in zip(
        size_counts, compute_shard_quotas(size_counts, n_shards), strict=True
    ):
        expected = Counter()
        for _ in range(n_groups):
            least_loaded = loads.index(min(loads))
            loads[least_loaded] += size
            expected[least_loaded] += 1
        assert quotas == expected


def test_shard_quotas_scale_to_billions_of_equal_sized_groups():
    assert list(compute_shard_quotas([(10**12, 1), (10, 5 * 10**11)], 3))[1] == {
        0: 10**11,
        1: 2 * 10**11,
        2: 2 * 10**11,
    }


def test_duplicate_and_null_rows_get_unique_slots(spark, spread_out):
    docs = documents(
        spark,
        [*[(1, "éé")] * 3, (None, "éé"), (2, None), (3, None), (4, ""), (5, "x" * 18)],
    )
    sharded_df = assign_shards(
        docs, 2, group=text_digest(), size=stored_size(), order=F.col("doc_id")
    )
    assert sharded_df.columns == docs.columns
    ids_by_shard = [[None, 1, 1, 1], [2, 3, 4, 5]]
    expected = [
        (shard, slot, doc_id)
        for shard, ids in enumerate(ids_by_shard)
        for slot, doc_id in enumerate(ids)
    ]
    assert values(sharded_df, "shard", "slot", "doc_id") == expected


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(
            spark.range(1), 0, group=F.col("id"), size=F.lit(1), order=F.col("id")
        )
