"""Test the output of each pipeline stage and the handling of edge-case rows and empty tables."""

from collections import Counter

import pytest

import corpus_pipeline
from neolake.scratch import materialize
from tests.compare import column, side_by_side, values
from tests.llm.corpus import DOCUMENTS, documents, replace_words, prose, write_corpus

ITEM = prose("item", 30)
CLEAN = [(n, prose(n, 100 + n), "en", "ab"[n % 2]) for n in range(60)]
EDGE_CASES = [
    (None, prose("no id", 90), "en", "a"),
    (60, prose("long", 3000), None, None),
]
LOW_QUALITY = [
    (100, None),
    (101, ""),
    (102, "too short"),
    (103, "again and again " * 40),
]
DUPLICATES = [
    CLEAN[1],
    (110, CLEAN[2][1], "en", "a"),
    (111, replace_words(CLEAN[3][1], 50), "en", "b"),
]
CONTAMINATED = [(120, f"{prose('leak', 80)} {replace_words(ITEM, 12)}", "en", "a")]


@pytest.fixture(scope="module")
def runs(request, spark, tmp_path_factory, odd_corpus, empty_corpus):
    folder = write_corpus(tmp_path_factory.mktemp("planted"), benchmark=[(1, ITEM)])

    def run_stages(session):
        tables = [
            documents(
                session, CLEAN + EDGE_CASES + LOW_QUALITY + DUPLICATES + CONTAMINATED
            )
        ]
        for _, stage in corpus_pipeline.STAGES:
            tables.append(materialize(stage(session, tables[-1], folder)))
        return [table.toArrow() for table in tables]

    def run_scenario(name):
        session = spark.newSession()
        folders = {"odd": odd_corpus, "empty": empty_corpus}
        return (
            corpus_pipeline.run(session, folders[name]).toArrow()
            if name in folders
            else run_stages(session)
        )

    with side_by_side(request, run_scenario) as futures:
        yield futures


@pytest.mark.parametrize("name", ["planted"])
def test_each_filter_drops_only_its_target_rows(runs, name):
    input_table, *filtered, _, _ = runs[name].result()
    for table, remaining in zip(
        filtered, (DUPLICATES + CONTAMINATED, CONTAMINATED, []), strict=True
    ):
        assert table.column_names == input_table.column_names
        assert Counter(column(table, "doc_id")) == Counter(
            row[0] for row in CLEAN + EDGE_CASES + remaining
        )


@pytest.mark.parametrize("name", ["planted"])
def test_mixing_upweights_first_source_and_sharding_assigns_unique_slots(runs, name):
    *_, clean, mixed, sharded = runs[name].result()
    assert set(values(mixed)) < set(values(clean))
    source_counts = Counter(column(mixed, "source"))
    assert source_counts["a"] > 2 * source_counts["b"]
    assert values(sharded, *DOCUMENTS) == values(mixed, *DOCUMENTS)
    assert len(set(values(sharded, "shard", "slot"))) == len(mixed)
    assert len(set(values(sharded, "text", "shard"))) == len(set(column(mixed, "text")))


@pytest.mark.parametrize("name", ["odd", "empty"])
def test_pipeline_runs_end_to_end(runs, name):
    sharded = runs[name].result()
    assert sharded.column_names == [*DOCUMENTS, "shard", "slot"]
    assert (len(sharded) > 0) == (name == "odd")
