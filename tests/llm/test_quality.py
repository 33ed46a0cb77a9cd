"""Test the Kneser-Ney model against a reference implementation, and the quality rules on each text category."""

import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import GroupedData

from neolake.llm.kneser_ney import train_kneser_ney
from neolake.llm.numbering import text_key
from neolake.llm.quality import QualityRules, assess_quality, drop_low_quality
from neolake.llm.tasks import to_list_array
from tests.compare import values
from tests.llm.corpus import documents, prose, split_words

TEXTS = [None, "", *[prose(seed % 150, seed % 90) for seed in range(200)]]


def reference_kneser_ney(texts, min_count=1):
    """Compute interpolated modified Kneser-Ney in pure Python, mapping singleton words to one unknown token."""
    word_counts = Counter(word for text in texts for word in split_words(text))
    padded = [
        ["|", "|", *[w if word_counts[w] > 1 else "?" for w in split_words(text)], "|"]
        for text in texts
    ]
    trigrams = [
        trigram for words in padded for trigram in zip(words, words[1:], words[2:])
    ]
    counts = {3: Counter(trigrams)}
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])
    n_rare = sum(count == 1 for count in word_counts.values())
    probs = [1 / (len(word_counts) - n_rare + 2)] * len(trigrams)
    for order in (1, 2, 3):
        n = Counter(counts[order].values())
        discounts = [0] + [
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
        ]
        counts_by_context = defaultdict(list)
        for ngram, count in counts[order].items():
            counts_by_context[ngram[:-1]].append(count)
        occurrences = Counter(trigram[-order:] for trigram in trigrams)
        discounted_counts = Counter()
        backoff_mass = Counter()
        for ngram, count in counts[order].items():
            if order == 1 or occurrences[ngram] >= min_count:
                discounted_counts[ngram] = count - discounts[min(count, 3)]
            backoff_mass[ngram[:-1]] += count - discounted_counts[ngram]
        for i, ngram in enumerate(trigram[-order:] for trigram in trigrams):
            discounted_count = discounted_counts[ngram]
            probs[i] = (discounted_count + backoff_mass[ngram[:-1]] * probs[i]) / sum(
                counts_by_context[ngram[:-1]]
            )
    return [
        prob / (n_rare + 1 if trigram[2] == "?" else 1)
        for prob, trigram in zip(probs, trigrams)
    ]


def token_probabilities(model, docs, are_corpus=False):
    """Return the token probabilities of each document, ordered by doc_id."""
    scored_df = model.score(
        lambda by_order, offsets: {"found": to_list_array(by_order[-1], offsets)},
        "found array<double>",
        None if are_corpus else docs,
    )
    keys_df = docs.select("doc_id", text_key().alias("text_key"))
    return [
        row.found
        for row in keys_df.join(scored_df, "text_key").orderBy("doc_id").collect()
    ]


def test_model_matches_reference_with_small_max_words(spark, spread_out):
    docs = documents(spark, enumerate(TEXTS))
    actual = token_probabilities(
        train_kneser_ney(docs, max_words=200, min_count=1), docs, are_corpus=True
    )
    assert np.allclose(
        np.concatenate(actual), reference_kneser_ney(TEXTS), rtol=1e-9, atol=0
    )


def test_scoring_new_texts_leaves_counts_unchanged_and_next_word_probabilities_sum_to_one(
    spark,
):
    model = train_kneser_ney(documents(spark, enumerate(TEXTS)), max_words=200)
    assert 100 < len(model.vocabulary.numbers) + 1 <= 202 < model.vocabulary.size
    word_counts = Counter(word for text in TEXTS for word in split_words(text))
    next_words = [
        "unseen",
        "",
        *[word for word in word_counts if word_counts[word] > 1],
    ]
    words = f"{TEXTS[80]} never seen".split()
    contexts = [words[max(0, end - 2) : end] for end in range(len(words) + 1)]
    texts = [
        *TEXTS,
        *[" ".join([*context, word]) for context in contexts for word in next_words],
    ]
    doc_probs = iter(token_probabilities(model, documents(spark, enumerate(texts))))
    corpus_probs = np.concatenate([next(doc_probs) for _ in TEXTS])
    assert np.allclose(
        corpus_probs, reference_kneser_ney(TEXTS, min_count=2), rtol=1e-9, atol=0
    )
    for context in contexts:
        unknown_prob, *known_probs = [next(doc_probs)[len(context)] for _ in next_words]
        assert sum(known_probs) + unknown_prob * (
            model.vocabulary.n_rare + 1
        ) == pytest.approx(1, abs=1e-9)


def test_perplexity_is_independent_of_max_words(spark):
    docs = documents(spark, enumerate(TEXTS))
    end_offsets = np.cumsum([len(split_words(text)) + 1 for text in TEXTS])
    doc_log_probs = np.split(
        np.log10(reference_kneser_ney(TEXTS, min_count=2)), end_offsets[:-1]
    )
    rows = (
        assess_quality(docs, model=train_kneser_ney(docs, max_words=20))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.perplexity for row in rows] == pytest.approx(
        [10 ** -log_probs.mean() for log_probs in doc_log_probs]
    )


def test_frequent_words_and_duplicates_are_counted_exactly_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr("neolake.llm.numbering.SENDER_BYTES", 1000)
    monkeypatch.setattr("neolake.llm.parcels.SHARD_BYTES", 3000)
    # Synthetic skew: one bigram inserted between all adjacent words, and many duplicates of one text.
    texts = [
        *TEXTS,
        *[" of the ".join(prose(seed, 20).split()) for seed in range(60)],
        *[prose(7, 10)] * 100,
    ]
    docs = documents(spark, enumerate(texts))
    model = train_kneser_ney(docs)
    assert model.corpus.select("part").distinct().count() > 1
    actual = token_probabilities(model, docs, are_corpus=True)
    assert np.allclose(
        np.concatenate(actual),
        reference_kneser_ney(texts, min_count=2),
        rtol=1e-9,
        atol=0,
    )


def test_shard_counting_peak_memory_is_under_200_bytes_per_token(
    spark, configure, monkeypatch
):
    peaks = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))
    apply_in_arrow = GroupedData.applyInArrow

    def apply_with_memory_tracing(grouped_data, func, schema):
        def record_peak_memory(table):
            tracemalloc.start()
            result = func(table)
            peaks.add([tracemalloc.get_traced_memory()[1]])
            tracemalloc.stop()
            return result

        return apply_in_arrow(grouped_data, record_peak_memory, schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", apply_with_memory_tracing)
    configure({"spark.sql.shuffle.partitions": "1"})
    words = np.random.default_rng(0).integers(20_000, size=(200, 1000))
    docs = documents(spark, enumerate(" ".join(map(str, text)) for text in words))
    doc_probs = token_probabilities(
        train_kneser_ney(docs, waves=1), docs, are_corpus=True
    )
    assert [len(probs) for probs in doc_probs] == [1001] * 200
    assert max(peaks.value) / words.size < 200


def test_assigns_rejection_reasons_using_per_language_thresholds(spark):
    def generate_gibberish(seed):
        return " ".join(map(hex, random.Random(seed).sample(range(10**9), 80)))

    top_words = [word for word, _ in Counter(prose(0, 9000).split()).most_common(8)]
    cases = {
        None: [
            *[(prose(seed, 100), "en") for seed in range(200)],
            *[(prose("copied", 100), "en")] * 40,
        ],
        "short": [(None, "en"), ("", "xx"), (prose(1, 49), "en")],
        "repetitive": [("again and again " * 30, "en")],
        "surprising": [(generate_gibberish(1), "en")] * 3,
        "predictable": [(" ".join(random.Random(1).choices(top_words, k=50)), "en")],
    }
    cases[None] += [(generate_gibberish(seed), None) for seed in range(10, 15)]
    reasons = [reason for reason, samples in cases.items() for _ in samples]
    docs = documents(
        spark,
        [(doc_id, *sample) for doc_id, sample in enumerate(sum(cases.values(), []))],
    )
    assert values(
        assess_quality(docs, QualityRules(below=4)), "doc_id", "reason"
    ) == list(enumerate(reasons))


def test_drop_low_quality_preserves_full_rows_with_null_or_duplicate_ids(spark):
    docs = documents(
        spark,
        [
            (None, prose(1, 60)),
            (1, prose(2, 60)),
            (1, prose(2, 60)),
            (1, "too short"),
            (2, None),
        ],
    )
    assert values(drop_low_quality(docs)) == values(docs.filter("length(text) > 20"))
