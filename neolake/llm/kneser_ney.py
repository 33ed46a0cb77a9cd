"""An interpolated modified Kneser-Ney trigram model (Chen and Goodman, 1998), with counting and lookups in Spark.

Every n-gram in the corpus is counted, one order at a time: raw counts for trigrams, and continuation counts (distinct
preceding words) for lower orders. The model grows with the corpus, so no task loads it in full. Instead, each slice of
texts receives only the counts for its own n-grams; see :mod:`neolake.llm.ngram_counts`.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from neolake.llm.ngram_counts import NgramCountJob, Exchange
from neolake.llm.numbering import BOUNDARY_ID, UNKNOWN_ID, Vocabulary, unpack_words
from neolake.llm.parcels import Shards
from neolake.llm.tasks import Arrays, workspace
from neolake.llm.vocabulary import Tokens
from neolake.llm.words import Words
from neolake.scratch import Materializer, materialize

# Discounts for counts of 0, 1, 2 and 3+, used when the corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = np.array([0.0, 0.5, 1.0, 1.5])

# Aggregates token probabilities (one array per n-gram order) into one row per text, given the text offsets.
Summarize = Callable[[list[np.ndarray], np.ndarray], Arrays]


@dataclass(frozen=True)
class KneserNeyModel:
    """A model that stores its ``corpus`` as ``n_slices`` rows of word ids, which is more compact than its n-grams."""

    vocabulary: Vocabulary
    corpus: DataFrame
    n_slices: int
    shards: Shards
    min_count: int
    waves: int

    def score(
        self, summarize: Summarize, schema: str, docs: DataFrame | None = None
    ) -> DataFrame:
        """Return ``text_key`` and the ``schema`` columns for each distinct ``text`` in ``docs`` (default: the corpus).

        ``summarize`` receives each token's unigram, bigram and trigram probabilities. The unknown-word probability is
        split among all words seen once plus one unseen word; otherwise gibberish would score highest.
        Each call recounts the corpus n-grams, so score all texts in a single call.
        """
        with workspace(self.corpus.sparkSession) as scratch:
            slices, query_slice_ids, shards = (
                self.corpus,
                range(self.n_slices),
                self.shards,
            )
            if docs is not None:
                query_slices, end = self.vocabulary.encode(
                    docs, self.n_slices, self.waves, scratch.save
                )
                slices, query_slice_ids = slices.union(query_slices), range(
                    self.n_slices, end
                )
                shards = Shards.at_least(
                    len(shards) + len(Shards.for_texts(docs, self.waves))
                )
            count_job = NgramCountJob(
                range(self.n_slices),
                query_slice_ids,
                self.vocabulary.size,
                self.min_count,
            )
            exchange = Exchange.of(slices, count_job, len(shards), self.waves)
            counts, sums, spectra = exchange.count(slices, scratch)
            score_fn = partial(
                _score_slice,
                exchange,
                spectra,
                self.vocabulary.size,
                self.vocabulary.n_rare,
                summarize,
            )
            scored_dfs = exchange.deliver(
                slices, counts, sums, score_fn, f"text_key binary, {schema}"
            )
            return materialize(
                reduce(DataFrame.union, map(scratch.save, scored_dfs)).dropDuplicates(
                    ["text_key"]
                )
            )


def tokenize(texts: pa.Array) -> Tokens:
    """Tokenize without normalising. Merge standalone punctuation into the previous word so it can't score as fluent."""
    words = Words(texts)
    is_token_start = ~words.are_symbols()
    is_token_start[words.offsets[:-1][words.counts > 0]] = True
    starts = np.flatnonzero(is_token_start)
    return Tokens.closed(
        np.add.reduceat(words.hashes(), starts), np.searchsorted(starts, words.offsets)
    )


def train_kneser_ney(
    docs: DataFrame,
    max_words: int = 400_000,
    min_count: int = 2,
    waves: int = 3,
    save: Materializer = materialize,
) -> KneserNeyModel:
    """Train a model on the ``text`` column of ``docs``, treating null as empty. Empty input gives a uniform model.

    Bigrams and trigrams that occur at least ``min_count`` times are kept, regardless of corpus size. The rest are
    pruned and count towards their context's back-off weight, so a text can't score as fluent on its own n-grams alone.

    Tasks hold up to ``max_words`` word ids in memory; the rest are looked up with a join. N-grams are counted in
    ``waves`` passes to reduce peak disk usage. Neither setting affects the scores.
    """
    texts = docs.select("text")
    with workspace(docs.sparkSession):
        vocabulary = Vocabulary.of(texts, tokenize, max_words, save)
        corpus, n_slices = vocabulary.encode(texts, 0, waves, save)
    return KneserNeyModel(
        vocabulary, corpus, n_slices, Shards.for_texts(texts, waves), min_count, waves
    )


def _score_slice(
    exchange: Exchange,
    spectra: np.ndarray,
    n_outcomes: int,
    n_rare: int,
    summarize: Summarize,
    row: pa.Table,
    parcels: pa.Table,
) -> pa.Table:
    word_ids = unpack_words(row["words"][0].as_py())
    n1, n2, _, _, n_seen, total = spectra[0]
    n3_plus = n_seen - n1 - n2
    empty_context = np.array(
        [[n1], [n2], [n3_plus], [total - n1 - 2 * n2 - 3 * n3_plus], [0]]
    )
    word_counts, word_contexts, word_idx = exchange.words.found(word_ids, parcels)
    p_unigram = _NgramOrder(empty_context, spectra[0]).interpolate(
        word_counts, 0, 1 / n_outcomes
    )[word_idx]
    bigrams = _NgramOrder(word_contexts, spectra[1])
    p_bigram = np.empty_like(p_unigram)
    p_trigram = np.empty_like(p_unigram)
    for wave in exchange.waves:
        stats = wave.found(word_ids, parcels)
        p_bigram[stats.places] = p_lower = bigrams.interpolate(
            stats.pair, word_idx[stats.places - 1], p_unigram[stats.places]
        )
        p_trigram[stats.places] = _NgramOrder(stats.contexts, spectra[2]).interpolate(
            stats.trigram, stats.which, p_lower
        )

    unk_divisor = np.where(word_ids == UNKNOWN_ID, n_rare + 1, 1)
    offsets = np.append(0, np.flatnonzero(word_ids == BOUNDARY_ID) + 1)
    summary = summarize(
        [p_unigram / unk_divisor, p_bigram / unk_divisor, p_trigram / unk_divisor],
        offsets,
    )
    return pa.table({"text_key": row["keys"][0].values, **summary})


class _NgramOrder:
    """Smoothing statistics for a set of contexts of one n-gram order. Unseen contexts back off entirely."""

    def __init__(self, contexts: np.ndarray, count_of_counts: np.ndarray):
        self._discounts = discounts = _discounts(count_of_counts[:4])
        n1, n2, n3_plus, excess_count, pruned_count = contexts
        totals = n1 + 2 * n2 + 3 * n3_plus + excess_count + pruned_count
        self._freed = (
            discounts[1] * n1
            + discounts[2] * n2
            + discounts[3] * n3_plus
            + pruned_count
            + (totals == 0)
        )
        self._totals = np.maximum(totals, 1)

    def interpolate(
        self,
        counts: np.ndarray,
        context_idx: np.ndarray | int,
        p_lower: np.ndarray | float,
    ) -> np.ndarray:
        """Return each discounted count over its context total, plus the back-off weight times ``p_lower``."""
        discounted_counts = counts - self._discounts[np.minimum(counts, 3)]
        return (discounted_counts + self._freed[context_idx] * p_lower) / self._totals[
            context_idx
        ]


def _discounts(count_of_counts: np.ndarray) -> np.ndarray:
    if not count_of_counts.all():
        return _FALLBACK_DISCOUNTS
    k = np.arange(1, 4)
    estimates = (
        k
        - (k + 1)
        * count_of_counts[0]
        / (count_of_counts[0] + 2 * count_of_counts[1])
        * count_of_counts[1:]
        / count_of_counts[:-1]
    )
    return np.append(0, np.where(estimates > 0, estimates, _FALLBACK_DISCOUNTS[1:]))
