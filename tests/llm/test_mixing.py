"""Test mixture targets against hand-computed values, rates against optimality conditions, and copies against rates."""

import math
import random
from collections import Counter

import pytest

from neolake.llm.mixing import MixtureConfig, mix, plan_mix, assign_cyclic_weights
from tests.builders import make_df
from tests.compare import column, values
from tests.llm.corpus import documents

SIZES = {
    "big": random.Random(1).choices(range(1, 120), k=300),
    None: range(20, 120),
    "tiny": [10],
    "unwanted": [40],
}
ROWS = [
    (1000 * source_index + n, "w " * size, None, source)
    for source_index, (source, sizes) in enumerate(SIZES.items())
    for n, size in enumerate(sizes)
]


def weights(spark, weights_by_source):
    rows = [
        {"source": source, "weight": weight}
        for source, weight in weights_by_source.items()
    ]
    return make_df(spark, {"source": "string", "weight": "double"}, rows)


@pytest.fixture(scope="module")
def equal_weights(spark):
    return weights(spark, {"big": 1, None: 1, "tiny": 1, "absent": 1})


@pytest.fixture(scope="module")
def plan(spark, equal_weights):
    return plan_mix(documents(spark, ROWS), equal_weights).toArrow()


def test_redistributes_shortfall_to_other_sources(plan):
    expected_target = (sum(map(sum, SIZES.values())) - 30) / 2
    assert dict(values(plan, "source", "target")) == {
        "big": expected_target,
        None: expected_target,
        "tiny": 30,
        "unwanted": 0,
    }
    assert values(plan, "source", "copies")[-2:] == [("tiny", 3), ("unwanted", 0)]


@pytest.mark.parametrize("source", ["big", None])
def test_sampling_rates_share_exponential_tilt_and_meet_target(plan, source):
    rows = [row for row in plan.to_pylist() if row["source"] == source]
    tilts = [math.log(row["rate"]) / row["size"] for row in rows if row["rate"] < 3]
    assert min(tilts) == pytest.approx(max(tilts))
    assert sum(row["rate"] * row["size"] for row in rows) == pytest.approx(
        rows[0]["target"], abs=0.5
    )
    assert all(
        math.floor(row["rate"]) <= row["copies"] <= math.ceil(row["rate"])
        for row in rows
    )
    assert sum(row["copies"] * row["size"] for row in rows) == pytest.approx(
        rows[0]["target"], abs=60
    )


def test_mix_matches_planned_copies_regardless_of_partitioning(
    spark, spread_out, plan, equal_weights
):
    docs_df = documents(spark, ROWS[::-1]).repartition(5)
    mixed_df = mix(docs_df, equal_weights)
    assert mixed_df.columns == docs_df.columns
    assert Counter(column(mixed_df, "doc_id")) == Counter(
        dict(values(plan, "doc_id", "copies"))
    )


def test_uniform_2x_upsampling_handles_duplicate_null_and_blank_rows(spark):
    docs_df = documents(
        spark, [(1, "a b"), (1, "a b"), (None, "c"), (2, None), (3, " ")]
    )
    plan_df = plan_mix(
        docs_df, weights(spark, {None: 1}), MixtureConfig(share=2, length_power=0)
    )
    assert values(plan_df, "doc_id", "size", "copies") == [
        (None, 1, 2),
        (1, 2, 2),
        (1, 2, 2),
        (2, 0, 1),
        (3, 0, 1),
    ]


def test_assigns_cyclic_weights_in_code_point_order_with_nulls_last(spark):
    docs_df = documents(
        spark, [(1, "", None, source) for source in ("é", "a", None, "B", "a", "")]
    )
    assert dict(values(assign_cyclic_weights(docs_df, (5, 2, 1)))) == {
        "": 5,
        "B": 2,
        "a": 1,
        "é": 5,
        None: 2,
    }
