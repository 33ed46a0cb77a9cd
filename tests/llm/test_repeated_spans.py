"""Test substring deduplication against a brute-force lookup of all sliding windows."""

import random

import numpy as np
import pytest
from pyspark import TaskContext

from neolake.llm import repeated_spans
from neolake.llm.repeated_spans import remove_repeated_spans
from tests.compare import values
from tests.llm.corpus import documents, replace_words, prose, split_words


def kept_words(texts, window):
    seen, results = set(), []
    for doc_id, text in sorted(texts.items()):
        words = split_words(text)
        windows = list(zip(*[words[n:] for n in range(window)]))
        removed = {
            start + n
            for start, ngram in enumerate(windows)
            if ngram in seen
            for n in range(window)
        }
        results.append(
            (
                doc_id,
                len(removed),
                [word for i, word in enumerate(words) if i not in removed],
            )
        )
        seen.update(windows)
    return results


@pytest.mark.parametrize("window", [2, 7])
def test_matches_brute_force_on_graph_with_branches_and_cycles(
    spark, spread_out, window
):
    rng = random.Random(window)
    long_text = prose("long", 1500)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(80)]
    texts += [
        replace_words(long_text, *rng.sample(range(1500), n)) for n in range(8)
    ] + ["z " * 700, "y z " * 30 + "z " * 30]
    texts_by_id = dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    actual = values(
        remove_repeated_spans(documents(spark, texts_by_id.items()), window),
        "doc_id",
        "n_removed",
        "text",
    )
    assert [
        (doc_id, n_removed, split_words(text)) for doc_id, n_removed, text in actual
    ] == kept_words(texts_by_id, window)


def test_preserves_whitespace_and_handles_edge_cases(spark):
    rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (2, " é\na  b\tc\n\nx b c d\n"),
        (None, "a b c"),
        (3, None),
    ]
    result_df = remove_repeated_spans(
        documents(spark, [*rows, (2, "f g h i"), (4, "p q r p q r")]), window=3
    )
    assert values(
        result_df.selectExpr("doc_id", "text", "spans.start", "spans.n_words AS sizes")
    ) == [
        (None, "a b c", [], []),
        *[(1, "a b c d", [], [])] * 2,
        (2, " é\nx ", [1, 5], [3, 3]),
        (2, "f g h i", [], []),
        (3, "", [], []),
        (4, "p q r p q r", [], []),
    ]


def test_edge_hash_collisions_do_not_remove_text(spark, monkeypatch):
    monkeypatch.setattr(
        repeated_spans, "window_hashes", lambda hashes, positions: np.zeros_like(hashes)
    )
    result_df = remove_repeated_spans(
        documents(spark, [(1, "a b c d"), (2, "e f g h")]), window=3
    )
    assert values(result_df, "doc_id", "n_removed") == [(1, 0), (2, 0)]


def test_task_retries_with_reordered_input_do_not_change_result(spark, spread_out):
    def fail_once_then_reverse(batches):
        batches = list(batches)
        if TaskContext.get().attemptNumber() == 0:
            yield from batches
            raise OSError("executor lost")
        yield from reversed(batches)

    texts = {n: f"{prose(n, 20)} {prose(-(n % 7), 20)}" for n in range(100)}
    docs = documents(spark, texts.items()).coalesce(2)
    result_df = remove_repeated_spans(
        docs.mapInArrow(fail_once_then_reverse, docs.schema), window=5
    )
    assert values(result_df, "doc_id", "n_removed") == [
        row[:2] for row in kept_words(texts, 5)
    ]
