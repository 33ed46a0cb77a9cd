"""Compare operators with brute-force results, using low-cardinality data to produce duplicate keys, ties and nulls."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F

from neolake.operators import (
    as_of_join,
    join_on,
    lookup,
    merge,
    narrow_to,
    new_rows,
    unseen_first_copies,
    with_preceding,
)
from neolake.operators.bloom import build_filter, might_contain
from neolake.operators.components import connected_components
from tests.builders import make_df
from tests.compare import assert_rows_equal, column, values

COLUMNS = {"id": "string", "date": "string", "time": "int", "row": "int"}
KEY = ["id", "date"]


def random_rows(seed, count):
    rng = random.Random(seed)
    ids = ["hot"] * 5 + [None, "", "a", "a ", "b", "c"]
    return [
        {
            "id": rng.choice(ids),
            "date": rng.choice([None, "a", "b"]),
            "time": rng.randrange(12),
            "row": row_index,
        }
        for row_index in range(count)
    ]


def table(spark, *rows):
    return make_df(
        spark,
        {"id": "string", "value": "int"},
        [dict(zip(("id", "value"), row)) for row in rows],
    )


@pytest.fixture(autouse=True)
def many_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.mark.parametrize(
    ("null_safe", "expected"),
    [(True, ["a ", "b", "b"]), (False, [None, "a ", "b", "b"])],
)
def test_new_rows_keeps_duplicates_and_matches_keys_exactly(spark, null_safe, expected):
    df = table(spark, ["a"], ["a "], ["b"], ["b"], [None])
    assert (
        column(
            new_rows(df, table(spark, ["a"], ["a"], [None]), ["id"], null_safe), "id"
        )
        == expected
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_set_based_load_matches_sequential_document_loads(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    incoming = random_rows(1, 200)
    existing = random_rows(2, 6)
    seen_keys, expected = {(row["id"], row["date"]) for row in existing}, []
    for fetch_time in range(12):
        inserted = [
            row
            for row in incoming
            if row["time"] == fetch_time and (row["id"], row["date"]) not in seen_keys
        ]
        seen_keys |= {(row["id"], row["date"]) for row in inserted}
        expected += inserted

    df = make_df(spark, COLUMNS, incoming)
    loaded_df = unseen_first_copies(
        df, narrow_to(make_df(spark, COLUMNS, existing), df, KEY), KEY, ["time"]
    )
    assert_rows_equal(loaded_df, make_df(spark, COLUMNS, expected))


@pytest.mark.parametrize("key", [[], ["id"]])
def test_running_aggregates_match_window_functions(spark, key):
    df = make_df(spark, COLUMNS, random_rows(3, 400)).filter("id IS NOT NULL")
    window = (
        Window.partitionBy(F.lit(0), *key)
        .orderBy("time", "row")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.withColumns(
        {
            "sum": F.zeroifnull(F.sum("row").over(window)),
            "most": F.max("row").over(window),
        }
    )
    actual_df = with_preceding(
        df,
        key,
        ["time", "row"],
        sums={"sum": F.col("row")},
        maxima={"most": F.col("row")},
    )
    assert_rows_equal(actual_df, expected_df)


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_as_of_join_matches_latest_version_at_or_before_row_time(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    null_time_row = {"id": "hot", "time": None, "row": 200}
    rows = [*random_rows(4, 200), null_time_row]
    versions = [
        *{(row["id"], row["time"]): row for row in random_rows(5, 20)}.values(),
        null_time_row,
    ]

    def find_match(row):
        comparable = [
            v for v in versions if None not in (row["id"], row["time"], v["time"])
        ]
        candidates = [
            v for v in comparable if v["id"] == row["id"] and v["time"] <= row["time"]
        ]
        return (
            max(candidates, key=lambda version: version["time"])["row"]
            if candidates
            else None
        )

    joined_df = as_of_join(
        make_df(spark, COLUMNS, rows),
        make_df(spark, COLUMNS, versions),
        ["id"],
        "time",
        "version",
    )
    assert values(joined_df.selectExpr("row", "version.row AS matched")) == [
        (row["row"], find_match(row)) for row in rows
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_plain_join_on_skewed_data(spark, how):
    df = table(
        spark, *[[[None, "hot", "lacking", str(n)][n % 4], n] for n in range(2000)]
    )
    lookup_df = table(
        spark, [None, 1], ["hot", 2], ["3", 3], ["other", 4]
    ).withColumnRenamed("value", "found")
    assert_rows_equal(
        lookup(df, lookup_df, ["id"], how), join_on(df, lookup_df, ["id"], how)
    )


def test_merge_upserts_and_keeps_unmatched_target_rows(spark):
    target_df = table(spark, ["a", 1], ["b", 2])
    source_df = table(spark, ["b", None], ["c", 3])
    expected = [("a", 1, "kept"), ("b", None, "updated"), ("c", 3, "inserted")]
    assert (
        values(merge(target_df, source_df, ["id"]), "id", "value", "action") == expected
    )
    assert (
        values(
            merge(target_df, source_df, ["id"], insert=False), "id", "value", "action"
        )
        == expected[:2]
    )
    assert column(
        merge(target_df, source_df, ["id"], update_if=F.expr("new.value > old.value")),
        "value",
    ) == [1, 2, 3]


def test_merge_rejects_duplicate_source_keys(spark):
    with pytest.raises(PySparkException, match="Several source rows"):
        merge(
            table(spark, ["a", 1]), table(spark, ["a", 2], ["a", 3]), ["id"]
        ).collect()


def test_connected_components_on_shuffled_chain_star_and_cycle(spark):
    chain = random.Random(6).sample(range(200), 200)
    star = [(399, leaf) for leaf in range(300, 399)]
    edges = [
        *zip(chain, chain[1:]),
        *star,
        (501, 502),
        (502, 500),
        (500, 501),
        (600, 600),
    ]
    actual_df = connected_components(
        make_df(spark, {"a": "int", "b": "int"}, [{"a": a, "b": b} for a, b in edges])
    )
    components = {0: range(1, 200), 300: range(301, 400), 500: (501, 502)}
    assert values(actual_df) == [
        (node, root) for root, nodes in components.items() for node in nodes
    ]


@pytest.mark.parametrize("n_keys", [0, 1_000, 100_000])
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(spark, n_keys):
    keys_df = spark.range(n_keys + 20_000).selectExpr(
        "string(id) AS key", f"id < {n_keys} AS stored"
    )
    probed_df = might_contain(
        keys_df, build_filter(keys_df.filter("stored"), ["key"]), ["key"], "passes"
    )
    false_negatives, false_positives = probed_df.selectExpr(
        "count_if(stored > passes)", "count_if(passes > stored)"
    ).first()
    assert false_negatives == 0
    assert false_positives < 100
