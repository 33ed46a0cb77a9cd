"""Test the toxicity grammar on each clause type, and supervised training. All insults and threats are synthetic."""

import random
import string

import numpy as np
import pyarrow as pa
import pytest

from neolake.llm.toxic_grammar import CASCADE, ENGLISH_LEXICON, Grammar, Symbol
from neolake.llm.toxicity import score_toxicity, train_toxicity
from neolake.llm.transducers import ArcTable, compose
from tests.compare import values
from tests.llm.corpus import LABELS, documents, replace_words, prose, table

WEIGHTS = {
    None: 0,
    "What a lovely day.": 0,
    "What an idiot.": 1,
    "You're an IDIOT!": 3,
    "Idiot, you!": 3,
    "You are kind. An idiot came.": 1,
    "You are not an idiot.": 0,
    "I don't think you are an idiot.": 0,
    "No, you idiot.": 3,
    "It is not late but you are stupid.": 3,
    "Sam said you are an idiot.": 0.3,
    "The sign read “you idiots” and you are a clown.": 3.3,
    "I'll hurt you.": 4,
    "We are going to kill all of them.": 4,
    "I will never hurt you.": 0,
    "Sam said I will hurt you.": 0.4,
    "This will kill the process.": 0,
    "I will stay. Hurt you": 0,
    "so " * 50_000 + "you moron": 3,
}


def test_clause_weights_depend_on_patterns_not_keywords():
    actual = Grammar().match(pa.array(WEIGHTS))["clause_weight"]
    assert dict(zip(WEIGHTS, actual)) == pytest.approx(WEIGHTS)


def test_composed_transducer_weights_match_sequential_application():
    alphabet = list(Symbol)[:10]
    codes = np.random.default_rng(1).integers(len(alphabet), size=5000)
    symbols = [alphabet[code] for code in codes]
    expected = np.zeros(len(codes))
    for transducer in CASCADE:
        state = transducer.start
        for i, symbol in enumerate(symbols):
            state, symbols[i], weight = transducer.arc(state, symbol)
            expected[i] += weight
    assert np.allclose(ArcTable(compose(*CASCADE), alphabet).weigh(codes), expected)


def test_default_model_scores_null_empty_and_duplicate_rows(spark):
    rows = [
        (None, "you stupid loser"),
        (1, None),
        (2, ""),
        (3, "take out the trash"),
        *[(4, "I will kill you")] * 2,
    ]
    scored_df = score_toxicity(documents(spark, rows)).selectExpr(
        "doc_id", "score >= 0.3 AS toxic"
    )
    assert values(scored_df) == [
        (None, True),
        (1, False),
        (2, False),
        (3, False),
        (4, True),
        (4, True),
    ]


def test_learns_new_insult_stem_without_overfitting_to_near_duplicates(spark):
    toxic = [
        f"{prose(n, 40)} zorbl{'aeiou'[n % 5]}x {prose(-n, 9)} zorbl{'stv'[n % 3]}o."
        for n in range(1, 20)
    ]
    near_duplicates = [
        replace_words(f"harmless rarity {toxic[0]}", 5 + n) for n in range(15)
    ]
    texts = [*toxic, *near_duplicates, *[prose(100 + n, 50) for n in range(200)]]
    labels = [(n, None, int(n < 34)) for n in range(len(texts))] + [
        (None, None, 1),
        (50, None, None),
        (0, None, 1),
    ]
    model = train_toxicity(
        documents(spark, enumerate(texts)), table(spark, LABELS, labels)
    )
    assert set(model.lexicon[Symbol.INSULT]) - set(ENGLISH_LEXICON[Symbol.INSULT]) == {
        "zorbl*"
    }

    unseen = [
        f"zorblig {prose(1, 50)} Zorblé",
        f"harmless rarity {prose(2, 50)}",
        "you are not a zorblig",
    ]
    scored_df = score_toxicity(documents(spark, enumerate(unseen)), model)
    assert values(scored_df.selectExpr("doc_id", "score >= 0.3 AS toxic")) == [
        (0, True),
        (1, False),
        (2, False),
    ]


def test_learns_insult_despite_many_higher_ranked_terms(spark):
    # Synthetic data: a heavily duplicated text whose random words yield over 7,000 terms, plus a less frequent insult.
    rng = random.Random(1)
    duplicated_text = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(1200)
    )
    toxic = [
        *[f"{duplicated_text} {n}" for n in range(15)],
        *[f"{n} zorb" for n in range(20, 28)],
    ]
    texts = [*toxic, *[prose(n, 50) for n in range(200)]]
    labels = [(n, None, int(n < len(toxic))) for n in range(len(texts))]
    model = train_toxicity(
        documents(spark, enumerate(texts)), table(spark, LABELS, labels)
    )
    assert "zorb*" in model.lexicon[Symbol.INSULT]
    assert (
        score_toxicity(documents(spark, [(1, "you zorb")]), model).first().score >= 0.3
    )
