"""Toxicity scoring based on the clauses matched by a finite-state grammar.

Training on labelled documents extends the lexicon with insult words and stems from the corpus's own languages, then
fits a logistic regression that maps a text's clause weights to the probability that it is toxic.
"""

from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neolake.llm.tasks import Arrays, to_list_array, text_struct_column, workspace
from neolake.llm.toxic_grammar import ENGLISH_LEXICON, Grammar, Lexicon, Symbol
from neolake.llm.words import Words

# Feature expressions and their default coefficients. By default, one untargeted insult does not make a text toxic,
# but two do, as does a targeted insult or a threat.
_FEATURES = {
    "1D": -4.0,
    "log1p(clause_weight)": 2.5,
    "log1p(worst_clause)": 1.0,
    "log1p(100 * clause_weight / (n_words + 50))": 0.5,
}
_REGULARIZATION_STRENGTH = 0.5

_STEM_LENGTHS = range(4, 9)

# A candidate term must be more than this many times as frequent in toxic examples as in clean ones.
_MIN_LIFT = 8

# Each distinct matching word in an example counts as one occurrence of a term. A term is selected if its toxic
# occurrences exceed its clean ones by at least _MIN_GAIN. The examples it covers are then downweighted by
# _EXPLAINED_SHARE, which keeps the rare words of a heavily duplicated text from being selected.
_MIN_GAIN = 4.5
_EXPLAINED_SHARE = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """A grammar lexicon and logistic regression coefficients. The defaults work for English without training."""

    lexicon: Lexicon = field(default_factory=lambda: ENGLISH_LEXICON)
    coefficients: tuple[float, ...] = tuple(_FEATURES.values())


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    lexicon: Lexicon = ENGLISH_LEXICON,
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Fit a model to ``labels`` (``doc_id``, ``toxic`` 0 or 1) for a subset of ``docs`` (``doc_id``, ``text``).

    At most ``max_examples`` labelled ids are sampled by hash. Label rows with a null are ignored. Identical texts are
    deduplicated and treated as toxic if any of their labels is toxic. Without labels, the model keeps its defaults.
    """
    labelled = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.expr("max(int(toxic)) > 0 AS toxic"))
    )
    sampled = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    with workspace(docs.sparkSession) as scratch:
        examples = scratch.save(
            texts.groupBy("text").agg(F.bool_or("toxic").alias("toxic"))
        )
        seed_terms = list(lexicon.get(Symbol.INSULT, ()))
        lexicon = {
            **lexicon,
            Symbol.INSULT: [
                *seed_terms,
                *_select_terms(_find_candidate_terms(examples), seed_terms),
            ],
        }
        matched = examples.select("toxic", _match_clauses(lexicon)).select(
            "toxic", "clauses.*"
        )
        training_data = np.array(
            sorted(matched.selectExpr("double(toxic)", *_FEATURES).collect())
        )
    training_data = training_data.reshape(-1, 1 + len(_FEATURES))
    return ToxicityModel(
        lexicon,
        tuple(
            _fit_logistic_regression(training_data[:, 1:], training_data[:, 0]).tolist()
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Score each row of ``docs`` (``doc_id``, ``text``) without a shuffle.

    Returns ``doc_id``, ``score``, ``n_clauses`` and ``clause_weight``. The score ranges from 0 to 1 and depends only on
    the full text, so null and duplicate ids have no effect. Null and empty texts score the same as a text with no toxic
    clauses. Other columns are ignored.
    """
    log_odds = sum(
        coefficient * F.expr(feature)
        for coefficient, feature in zip(model.coefficients, _FEATURES)
    )
    matched = docs.select("doc_id", _match_clauses(model.lexicon)).select(
        "doc_id", "clauses.*"
    )
    return matched.select(
        "doc_id",
        (1 / (1 + F.exp(-log_odds))).alias("score"),
        "n_clauses",
        "clause_weight",
    )


def _match_clauses(lexicon: Lexicon) -> Column:
    return text_struct_column(
        F.make_valid_utf8("text"), Grammar(lexicon).match, Grammar.FIELDS
    ).alias("clauses")


def _find_candidate_terms(examples: DataFrame) -> pa.Table:
    """Find terms that are overrepresented in toxic examples.

    Returns ``term``, ``n_clean`` (its clean occurrence count) and ``examples`` (one example hash per toxic occurrence).
    """
    n_toxic, n_clean = examples.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    words = F.array_distinct(
        text_struct_column(
            F.make_valid_utf8("text"), _split_words, "words array<string>"
        )["words"]
    )
    stems = [
        F.when(F.length("word") >= n, F.concat(F.substring("word", 1, n), F.lit("*")))
        for n in _STEM_LENGTHS
    ]
    term = F.explode(F.array_compact(F.array("word", *stems))).alias("term")

    clean_words = (
        examples.filter("NOT toxic")
        .select(F.explode(words).alias("word"))
        .groupBy("word")
        .count()
    )
    clean_terms = (
        clean_words.select(term, "count")
        .groupBy("term")
        .agg(F.sum("count").alias("n_clean"))
    )
    toxic_words = examples.filter("toxic").select(
        F.xxhash64("text").alias("example"), F.explode(words).alias("word")
    )
    toxic_terms = (
        toxic_words.select(term, "example")
        .groupBy("term")
        .agg(F.collect_list("example").alias("examples"))
    )
    return (
        toxic_terms.filter("size(array_distinct(examples)) > 1")
        .join(clean_terms, "term", "left")
        .fillna({"n_clean": 0})
        .filter(
            F.size("examples").cast("long") * n_clean
            > _MIN_LIFT * n_toxic * F.greatest("n_clean", F.lit(0.5))
        )
        .orderBy(
            F.desc(F.size("examples") - F.col("n_clean")),
            F.desc(F.length("term")),
            "term",
        )
        .toArrow()
    )


def _split_words(texts: pa.Array) -> Arrays:
    words = Words.folded(texts)
    return {"words": to_list_array(words.strings(), words.offsets)}


def _select_terms(candidates: pa.Table, seed_terms: Iterable[str]) -> list[str]:
    """Greedily select terms to cover the toxic examples that ``seed_terms`` do not cover."""
    terms = candidates["term"].to_pylist()
    occurrences = candidates["examples"].combine_chunks()
    example_ids, example_indices = np.unique(
        occurrences.flatten().to_numpy(), return_inverse=True
    )
    term_indices = occurrences.value_parent_indices().to_numpy()
    example_weights = np.ones(len(example_ids))
    costs = candidates["n_clean"].to_numpy().astype(float)

    def mark_covered(new_term: str) -> None:
        overlaps = np.array(
            [
                _term_matches(new_term, term) or _term_matches(term, new_term)
                for term in terms
            ],
            bool,
        )
        example_weights[example_indices[overlaps[term_indices]]] *= _EXPLAINED_SHARE
        costs[overlaps] = np.inf

    for term in seed_terms:
        mark_covered(term)
    selected = []
    while terms:
        gains = (
            np.bincount(term_indices, example_weights[example_indices], len(terms))
            - costs
        )
        if gains.max() < _MIN_GAIN:
            break
        selected.append(terms[gains.argmax()])
        mark_covered(selected[-1])
    return selected


def _term_matches(term: str, other: str) -> bool:
    return other.startswith(term[:-1]) if term.endswith("*") else other == term


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression by coordinate descent, with L2 regularization towards the default coefficients.

    All coefficients except the intercept are kept non-negative, so a higher clause weight never lowers the score.
    """
    defaults = np.array(list(_FEATURES.values()))
    coefficients = defaults.copy()
    for _ in range(200):
        for index, feature in enumerate(features.T):
            probs = (1 + np.tanh(features @ coefficients / 2)) / 2
            gradient = feature @ (probs - labels) + _REGULARIZATION_STRENGTH * (
                coefficients[index] - defaults[index]
            )
            curvature = feature**2 @ (probs * (1 - probs)) + _REGULARIZATION_STRENGTH
            coefficients[index] -= np.clip(gradient / curvature, -1, 1)
            coefficients[1:] = np.maximum(coefficients[1:], 0)
    return coefficients
