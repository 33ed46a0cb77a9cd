"""Test that the maximum-entropy model is a valid probability distribution and learns patterns from its features."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from neolake.llm.maxent import TrainingConfig, score_texts, tokenize, train_maxent
from tests.compare import values
from tests.llm.corpus import documents, prose, split_words

SMALL_TRAINING = TrainingConfig(hash_bits=12, max_words=300, steps=3)


def make_skip_gram_text(seed, match=True):
    """Generate triples where the first word determines the third, a pattern only a skip-gram feature can learn."""
    rng = random.Random(seed)
    pair_ids = [rng.randrange(8) for _ in range(60)]
    fillers = prose(seed, 60).split()
    return " ".join(
        f"open{pair_id} {word} close{pair_id if match else 7 - pair_id}"
        for pair_id, word in zip(pair_ids, fillers)
    )


TEXTS = [make_skip_gram_text(seed) for seed in range(300)]


@pytest.fixture(scope="module")
def model(spark):
    return train_maxent(documents(spark, enumerate(TEXTS)), SMALL_TRAINING)


def test_held_out_text_matching_pattern_scores_higher(spark, model):
    scored_df = score_texts(
        documents(
            spark,
            [(1, make_skip_gram_text(-1)), (2, make_skip_gram_text(-1, match=False))],
        ),
        model,
    )
    (_, base_score, match_score), (_, _, mismatch_score) = values(
        scored_df, "doc_id", "base_score", "score"
    )
    assert match_score > base_score + 30 and match_score > mismatch_score + 20


def test_next_word_probabilities_sum_to_one(spark, model):
    def get_probs_with_and_without_eos(texts):
        scores = np.array(
            values(
                score_texts(documents(spark, enumerate(texts)), model),
                "doc_id",
                "score",
            )
        )[:, 1]
        tokens = tokenize(pa.array(texts))
        softmax = model.softmax
        word_ids = softmax.words.find(tokens.hashes)
        eos_indices = tokens.offsets[1:] - 1
        unigram_prob = (len(TEXTS) + 1) / (model.n_tokens + model.n_types + 1)
        in_cell_prob = unigram_prob / softmax.prior.flat[softmax.cells[word_ids[-1]]]
        factors = [
            probs[outcomes[eos_indices], eos_indices]
            for _, outcomes, probs in softmax.factors(tokens, word_ids)
        ]
        return 10**scores, 10**scores / np.prod(factors, axis=0) / in_cell_prob

    vocabulary = {word for text in TEXTS for word in split_words(text)}
    probs_with_eos, (prefix_prob, *continuation_probs) = get_probs_with_and_without_eos(
        ["open3", *[f"open3 {word}" for word in [*vocabulary, "unseen"]]]
    )
    assert (probs_with_eos[0] + sum(continuation_probs)) / prefix_prob == pytest.approx(
        1, abs=1e-4
    )


def test_zero_weights_match_unigram_model_on_all_rows(spark, model):
    zero_weight_model = replace(
        model, softmax=replace(model.softmax, weights=0 * model.softmax.weights)
    )
    rows = [(None, None), (1, "OPEN1 unseen"), (1, "OPEN1 unseen"), (2, TEXTS[0])]
    scored = score_texts(documents(spark, rows), zero_weight_model).toArrow()
    assert values(scored, "doc_id", "n_tokens", "n_known") == [
        (None, 1, 1),
        (1, 3, 2),
        (1, 3, 2),
        (2, 181, 181),
    ]
    assert scored["score"].to_pylist() == pytest.approx(
        scored["base_score"].to_pylist()
    )


def test_training_is_independent_of_partitioning(spark, spread_out, model, monkeypatch):
    monkeypatch.setattr("neolake.llm.maxent._TOKENS_PER_TASK", 5000)
    retrained_model = train_maxent(
        documents(spark, enumerate(TEXTS)).repartition(4), SMALL_TRAINING
    )
    assert np.allclose(
        retrained_model.softmax.weights, model.softmax.weights, atol=1e-4
    )


def test_word_probabilities_within_cell_depend_on_context_and_sum_to_one(spark):
    texts = [f"ask{n} reply{n}" for n in range(3000)] * 10
    model = train_maxent(documents(spark, enumerate(texts)))
    softmax = model.softmax
    tokens = tokenize(
        pa.array([f"ask0 {word}" for word in " ".join(texts[:3000]).split()])
    )
    word_ids = softmax.words.find(tokens.hashes)
    cells = softmax.cells[word_ids[1::3]]
    same_cell_indices = np.flatnonzero(cells == cells[1])
    pairs = [f"ask0 reply{i // 2}" for i in same_cell_indices if i % 2]
    (_, match_score), *mismatches = values(
        score_texts(documents(spark, enumerate(pairs)), model), "doc_id", "score"
    )
    assert match_score > np.median([score for _, score in mismatches]) + 0.3

    in_cell_probs = np.ones(len(word_ids))
    for token_indices, _, (_, digits, probs) in softmax.word_factors(tokens, word_ids):
        in_cell_probs[token_indices] *= probs[digits, np.arange(len(digits))]
    assert len(softmax.splits) > 1 and in_cell_probs[1::3][
        same_cell_indices
    ].sum() == pytest.approx(1, abs=1e-4)


def test_distinguishes_context_words_beyond_max_words(spark):
    texts = [f"cue{n} {'odd' if n % 2 else 'even'}" for n in range(20)] * 30
    model = train_maxent(
        documents(spark, enumerate(texts)), replace(SMALL_TRAINING, max_words=3)
    )
    scored_df = score_texts(
        documents(spark, enumerate(["cue1 odd", "cue2 odd"])), model
    )
    (_, match_score), (_, mismatch_score) = values(scored_df, "doc_id", "score")
    assert match_score > mismatch_score + 0.3
