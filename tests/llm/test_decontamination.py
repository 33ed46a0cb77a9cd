"""Test spaced-seed decontamination against a brute-force sliding-window search."""

import random
from itertools import combinations

import pytest

from neolake.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from tests.compare import column, values
from tests.llm.corpus import BENCHMARK, documents, replace_words, prose, table

ITEM = " ".join(f"wörd{n}" for n in range(30))


@pytest.mark.parametrize(
    "overlap",
    [OverlapConfig(), OverlapConfig(8, 0), OverlapConfig(9, 1), OverlapConfig(20, 3)],
)
def test_seed_masks_tolerate_all_allowed_substitutions(overlap):
    for substituted_positions in combinations(
        range(overlap.window), overlap.substitutions
    ):
        assert any(
            set(mask.places).isdisjoint(substituted_positions)
            for mask in overlap.masks()
        )


def test_contamination_matches_brute_force(spark, spread_out, monkeypatch):
    def get_ngrams(text):
        return list(zip(*[text.split()[n:] for n in range(13)]))

    monkeypatch.setattr("neolake.llm.decontamination._HITS_PER_SALT", 3)
    rng = random.Random(1)
    items = [prose(f"item{n}", 14 + 3 * n) for n in range(4)]
    quotes = [
        replace_words(rng.choice(items), *rng.sample(range(20), rng.randrange(9)))
        for _ in range(120)
    ]
    texts = [
        f"{prose(n, n % 9)} {quote} {prose(-n, n % 4)}"
        for n, quote in enumerate(quotes)
    ]
    item_ngrams = [ngram for item in items for ngram in get_ngrams(item)]
    expected = [
        n
        for n, text in enumerate(texts)
        if any(
            sum(a != b for a, b in zip(ngram, item_ngram)) <= 2
            for ngram in get_ngrams(text)
            for item_ngram in item_ngrams
        )
    ]
    result_df = find_contamination(
        documents(spark, enumerate(texts)), table(spark, BENCHMARK, enumerate(items))
    )
    assert 30 < len(expected) < 100
    assert column(result_df.filter("contaminated"), "doc_id") == expected


def test_locates_overlaps_despite_case_punctuation_and_substitutions(spark):
    short_item = "one two three four five six seven eight nine"
    perturbed_item = replace_words(ITEM, 9, 20).upper().replace(" ", ", ")
    rows = [
        (1, f"«Intro»: {perturbed_item}. {short_item}"),
        (2, replace_words(short_item, 4)),
        (3, "hi"),
        (4, replace_words(short_item, 2, 4)),
    ]
    benchmark_df = table(
        spark,
        BENCHMARK,
        [(7, ITEM), (7, ITEM), (None, short_item), (9, "hi"), (10, None)],
    )
    result_rows = find_contamination(documents(spark, rows), benchmark_df).collect()
    assert {row.doc_id: list(map(tuple, row.overlaps)) for row in result_rows} == {
        1: [(1, 30, 7, 0), (31, 9, None, 0)],
        2: [(0, 9, None, 0)],
        3: [],
        4: [],
    }


@pytest.mark.parametrize(
    ("overlap", "allowed"), [(OverlapConfig(), 1), (OverlapConfig(substitutions=0), 0)]
)
def test_detects_short_items_with_allowed_substitutions_at_any_position(
    spark, overlap, allowed
):
    # The benchmark items and their perturbed copies are synthetic.
    items = {
        size: " ".join(f"item{size}word{n}" for n in range(size))
        for size in range(8, 13)
    }
    edits = [
        (size, positions)
        for size in items
        for n in range(3)
        for positions in combinations(range(size), n)
    ]
    texts = [
        f"before {replace_words(items[size], *positions)} after"
        for size, positions in edits
    ]
    result_df = find_contamination(
        documents(spark, enumerate(texts)),
        table(spark, BENCHMARK, items.items()),
        overlap,
    )
    expected = [
        n for n, (_, positions) in enumerate(edits) if len(positions) <= allowed
    ]
    assert column(result_df.filter("contaminated"), "doc_id") == expected


def test_drops_contaminated_rows_by_text_regardless_of_doc_id(spark):
    docs_df = documents(
        spark,
        [
            (1, ITEM),
            (1, ITEM),
            (1, "clean"),
            (None, ITEM),
            (None, None),
            (2, ""),
            (2, ""),
        ],
    )
    clean_df = drop_contaminated(docs_df, table(spark, BENCHMARK, [(1, ITEM)]))
    assert clean_df.columns == docs_df.columns
    assert values(clean_df, "doc_id", "text") == [
        (None, None),
        (1, "clean"),
        (2, ""),
        (2, ""),
    ]
