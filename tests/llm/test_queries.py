"""Test every corpus query against plain SQL or brute force on sample, edge-case and empty datasets."""

import html
import math
import re
import zlib
from collections import Counter, defaultdict

import pytest

from neolake.llm import queries
from neolake.plain_sql import load_plain_sql
from tests.compare import assert_rows_equal, column, schema_string, side_by_side
from tests.llm.corpus import run_duckdb, read_rows, split_words

COLUMNS = {
    "near_duplicate_groups": "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    "balanced_shards": "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
    "grown_shard int",
    "source_mix": "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    "language_model_scores": "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double",
    "page_main_text": "page_id bigint, url string, text string, n_chars bigint",
    "benchmark_contamination": "doc_id bigint, contaminated boolean, n_items bigint",
    "toxicity_scores": "doc_id bigint, held_out boolean, score double, predicted int",
    "url_verdicts": "page_id bigint, host string, path string, rule string, verdict string",
    "repeated_span_removal": "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    "quality_verdicts": "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean",
}
STATEMENTS = {
    "near_duplicate_groups": "near_duplicate_groups",
    "source_mix": "source_targets",
    "url_verdicts": "url_verdicts",
    "repeated_span_removal": "repeated_span_removal",
    "quality_verdicts": "quality_counts",
}


@pytest.fixture(scope="module", params=["larger_dir", "odd_corpus", "empty_corpus"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def outcomes(request, spark, folder):
    def run_query(name):
        df = getattr(queries, name)(spark.newSession(), folder)
        return schema_string(df), df.toArrow()

    with side_by_side(request, run_query) as futures:
        yield futures


@pytest.fixture
def result(outcomes, name):
    return outcomes[name].result()[1]


def is_held_out(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds == 2


def read_texts(folder):
    return {row["doc_id"]: row["text"] for row in read_rows(folder, "documents")}


@pytest.mark.parametrize("name", COLUMNS)
def test_query_returns_expected_schema_and_one_row_per_input_row(
    outcomes, folder, name
):
    schema, table = outcomes[name].result()
    assert schema.startswith(COLUMNS[name])
    key = table.column_names[0]
    input_rows = read_rows(folder, "pages" if key == "page_id" else "documents")
    assert column(table, key) == sorted(row[key] for row in input_rows)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_plain_sql(result, folder, name):
    assert_rows_equal(result, run_duckdb(folder, load_plain_sql(STATEMENTS[name])))


@pytest.mark.parametrize("name", ["balanced_shards"])
def test_shard_loads_match_greedy_scheduling(result, folder):
    texts = read_texts(folder)
    group_sizes = Counter()
    loads = [0] * 16
    shards_by_text = defaultdict(set)
    slots_by_shard = defaultdict(list)
    for row in result.to_pylist():
        text = texts[row["doc_id"]] or ""
        encoded = text.encode()
        assert (row["size"], row["text_crc32"]) == (
            len(encoded) + 1,
            zlib.crc32(encoded),
        )
        group_sizes[text] += row["size"]
        loads[row["shard"]] += row["size"]
        shards_by_text[text].add(row["shard"])
        slots_by_shard[row["shard"]].append(row["slot"])
    expected = [0] * 16
    for size in sorted(group_sizes.values(), reverse=True):
        expected[expected.index(min(expected))] += size
    assert loads == expected
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("name", ["source_mix"])
def test_each_source_is_sampled_within_half_a_document_of_target(result):
    assert all(
        row["taken"] in [n * row["size"] for n in range(4)]
        for row in result.to_pylist()
    )
    sources = result.group_by("source").aggregate(
        [("taken", "sum"), ("target", "max"), ("size", "max")]
    )
    for source in sources.to_pylist():
        assert (
            abs(source["taken_sum"] - source["target_max"])
            <= source["size_max"] / 2 + 1
        )


@pytest.mark.parametrize("name", ["language_model_scores"])
def test_baseline_matches_brute_force_and_model_outperforms_it(
    result, folder, larger_dir
):
    tokens = {
        doc_id: [*split_words(text, lower=True), None]
        for doc_id, text in read_texts(folder).items()
    }
    counts = Counter(
        token
        for doc_id, doc_tokens in tokens.items()
        if not is_held_out(doc_id, 7)
        for token in doc_tokens
    )
    n_tokens, gains = counts.total(), []
    for row in result.to_pylist():
        freqs = [counts[token] for token in tokens[row["doc_id"]]]
        assert (row["held_out"], row["train_tokens"]) == (
            is_held_out(row["doc_id"], 7),
            n_tokens,
        )
        assert (row["n_tokens"], row["n_known"]) == (len(freqs), sum(map(bool, freqs)))
        assert row["base_score"] == pytest.approx(
            sum(math.log10((n + 1) / (n_tokens + len(counts) + 1)) for n in freqs)
        )
        assert -math.inf < row["score"] < 0
        if row["held_out"]:
            gains.append(row["score"] - row["base_score"])
    if folder == larger_dir:
        assert sum(gain > 0 for gain in gains) > 0.9 * len(gains)


@pytest.mark.parametrize("name", ["page_main_text"])
def test_main_text_matches_full_article_element(result, folder):
    rows_by_id = {row["page_id"]: row for row in result.to_pylist()}
    for page in read_rows(folder, "pages"):
        if article := re.search(
            r"<article>(.*?)(</article>|$)", page["html"] or "", re.DOTALL
        ):
            blocks = [
                " ".join(split_words(html.unescape(block)))
                for block in re.split("<[^>]*>", article[1])
            ]
            assert rows_by_id[page["page_id"]]["text"] == "\n".join(
                filter(None, blocks)
            )
    assert all(row["n_chars"] == len(row["text"]) for row in rows_by_id.values())


@pytest.mark.parametrize("name", ["benchmark_contamination"])
def test_flags_only_documents_containing_benchmark_items(result, folder):
    def normalize(text):
        return " ".join(re.findall(r"\w+", (text or "").lower()))

    items = [
        normalize(item["text"])
        for item in read_rows(folder, "benchmark")
        if len(split_words(item["text"])) > 7
    ]
    expected = {
        doc_id
        for doc_id, text in read_texts(folder).items()
        if any(map(normalize(text).__contains__, items))
    }
    assert {
        row["doc_id"] for row in result.to_pylist() if row["contaminated"]
    } == expected


@pytest.mark.parametrize("name", ["toxicity_scores"])
def test_toxicity_is_predicted_for_held_out_documents(result, folder, larger_dir):
    rows = result.to_pylist()
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    assert all(row["held_out"] == is_held_out(row["doc_id"], 4) for row in rows)
    if folder == larger_dir:
        labels = {row["doc_id"]: row["toxic"] for row in read_rows(folder, "labels")}
        confusion = Counter(
            (labels.get(row["doc_id"]), row["predicted"])
            for row in rows
            if row["held_out"]
        )
        assert (
            confusion[1, 1] >= 2 * confusion[1, 0]
            and confusion[0, 0] >= 30 * confusion[0, 1]
        )


@pytest.mark.parametrize("name", ["quality_verdicts"])
def test_perplexity_bands_reject_only_low_quality_documents_missed_by_heuristics(
    result, folder, larger_dir
):
    rows = result.to_pylist()
    assert not any(row["base_failed"] and row["kept"] for row in rows)
    if folder == larger_dir:
        labels = {row["doc_id"]: row["quality"] for row in read_rows(folder, "labels")}
        confusion = Counter(
            (labels.get(row["doc_id"]), row["kept"])
            for row in rows
            if not row["base_failed"]
        )
        assert (
            confusion[1, False] == 0 and confusion[0, False] >= 9 * confusion[0, True]
        )
