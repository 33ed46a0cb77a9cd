"""A hashed maximum-entropy language model with a class-factored softmax (Goodman, 2001; Mikolov et al., 2011).

``P(word | history) = P(class | history) * P(word | class, history)``. Each factor is a softmax that starts from the
add-one unigram distribution and adds one row of weights per history feature: the previous word, the previous bigram,
and the words two and three positions back. Features are hashed to rows of a fixed-size weight table. The columns are
the classes, or the *subclasses* within a class. Words in the same subclass are distinguished by further factors of the
same kind, one per digit of their rank in it. Row sums therefore normalise the softmax exactly for any vocabulary size.

Training uses synchronous gradient steps, each on a separate mini-batch of documents. Tasks compute per-partition
gradients, Spark sums them, and only the sum, which is the size of the weight table, is collected to the driver.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neolake.llm.arrays import (
    HASH_MULTIPLIER,
    SortedHashIndex,
    sizes_to_offsets,
    run_offsets,
    splitmix64,
    segment_sums,
)
from neolake.llm.tasks import (
    Arrays,
    to_list_array,
    text_struct_column,
    slice_by_bytes,
    workspace,
)
from neolake.llm.vocabulary import Tokens, count_tokens, get_frequent_tokens
from neolake.llm.words import Words
from neolake.operators import lookup
from neolake.scratch import materialize

# Branching factor: the number of classes, and of subclasses per class.
WIDTH = 16

_START_TOKEN = 4
_START = -2
_BATCH_TOKENS = 4096
_TOKENS_PER_TASK = 2_000_000
_GRADIENT_BLOCKS = 256

# Added to each weight's curvature to keep updates small when there are few observations.
_DAMPING = 4.0

# Active weight rows, target columns and predicted probabilities for a batch of tokens.
Factor = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training a weight table of ``2 ** hash_bits`` rows, in ``epochs`` passes of ``steps`` steps each.

    Tasks hold the counts of up to ``max_words`` frequent words in memory; the rest are looked up with a join. These
    rare words act as history features like any other, but are predicted as one group, split by unigram probability.
    """

    hash_bits: int = 17
    max_words: int = 400_000
    steps: int = 6
    epochs: int = 1


@dataclass(frozen=True)
class SoftmaxLevel:
    """A level that predicts one digit of a word's rank in its cell. Words sharing a cell and higher digits form a group.

    A word's slot is ``group * WIDTH + digit``, or -1 if its cell is too small to need this level.
    ``prior[group, digit]`` is the unigram probability of the slot's words within their group.
    """

    slots: np.ndarray
    prior: np.ndarray


@dataclass(frozen=True)
class HierarchicalSoftmax:
    """The model parameters that tasks hold in memory. Their size is bounded by :class:`TrainingConfig`.

    ``counts`` and ``cells`` are aligned with the frequent ``words``, plus a final entry for all other words. A word's
    cell is ``class * WIDTH + subclass``, and ``prior[class, subclass]`` is the unigram probability of the cell's words.
    """

    words: SortedHashIndex
    counts: np.ndarray
    cells: np.ndarray
    prior: np.ndarray
    splits: list[SoftmaxLevel]
    weights: np.ndarray

    def factors(self, tokens: Tokens, word_ids: np.ndarray) -> Iterator[Factor]:
        """Yield the class factor and then the subclass factor for the tokens."""
        features = _hash_features(tokens)
        classes, subclasses = np.divmod(self.cells[word_ids], WIDTH)
        # The last row holds the class priors; the other rows hold the priors within each class.
        priors = np.vstack([self.prior, self.prior.sum(axis=1)]).astype(np.float32)
        for parent_ids, targets in (
            (np.full_like(classes, WIDTH), classes),
            (classes, subclasses),
        ):
            rows = (features + parent_ids * HASH_MULTIPLIER >> 32) & (
                len(self.weights) - 1
            )
            yield rows, targets, self._softmax(rows, priors, parent_ids)

    def word_factors(
        self, tokens: Tokens, word_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, Factor]]:
        """Yield, for each level, the indices of the tokens that use it, their slot priors and the factor."""
        features = _hash_features(tokens)
        group_offset = WIDTH + 1
        for level in self.splits:
            indices = np.flatnonzero(level.slots[word_ids] >= 0)
            groups, digits = np.divmod(
                level.slots[word_ids[indices]].astype(np.int64), WIDTH
            )
            rows = (
                features.take(indices, 1) + (group_offset + groups) * HASH_MULTIPLIER
                >> 32
            ) & (len(self.weights) - 1)
            yield indices, level.prior[groups, digits], (
                rows,
                digits,
                self._softmax(rows, level.prior, groups),
            )
            group_offset += len(level.prior)

    def _softmax(
        self, rows: np.ndarray, priors: np.ndarray, parent_ids: np.ndarray
    ) -> np.ndarray:
        probabilities = np.empty((WIDTH, len(parent_ids)), np.float32)
        for start in range(0, len(parent_ids), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            scores = np.exp(
                self.weights.take(rows[:, batch], axis=0).sum(axis=0)
            ) * priors.take(parent_ids[batch], axis=0)
            probabilities[:, batch] = scores.T
            probabilities[:, batch] /= probabilities[:, batch].sum(axis=0)
        return probabilities


@dataclass(frozen=True)
class MaxentModel:
    """A trained ``softmax`` and a DataFrame of (``token``, ``count``) rows for all ``n_types`` distinct tokens."""

    softmax: HierarchicalSoftmax
    token_counts: DataFrame
    n_tokens: int
    n_types: int


def tokenize(texts: pa.Array) -> Tokens:
    """Split each text into words, lowercase ASCII letters and append an end-of-text token."""
    words = Words.lowered(texts)
    return Tokens.closed(words.hashes(), words.offsets)


def train_maxent(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> MaxentModel:
    """Train a model on ``docs`` (``doc_id``, ``text``). Null text is treated as empty; rows are not deduplicated."""
    with workspace(docs.sparkSession):
        token_counts = materialize(count_tokens(docs, tokenize))
        n_tokens, n_types = token_counts.agg(
            F.zeroifnull(F.sum("count")), F.count("*")
        ).first()
        softmax = _build_unigram_softmax(
            *get_frequent_tokens(token_counts, config.max_words),
            n_tokens + n_types + 1,
            config,
        )

        batch_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(config.steps))
        n_partitions = n_tokens // (config.steps * _TOKENS_PER_TASK) + 1
        for step in range(config.steps * config.epochs):
            texts = (
                docs.filter(batch_id == step % config.steps)
                .select("text")
                .coalesce(n_partitions)
            )
            observed, expected = _compute_feature_counts(texts, softmax)
            # Damped Newton step (gradient / curvature). A token's features all update at once, so scale the step down.
            newton_step = (observed - expected) / ((observed + expected) / 2 + _DAMPING)
            learning_rate = 2 / (_START_TOKEN + step)
            # Rows must stay contiguous, or every lookup would copy the table.
            softmax = replace(
                softmax,
                weights=np.ascontiguousarray(
                    softmax.weights + learning_rate * newton_step.T
                ),
            )
    return MaxentModel(softmax, token_counts, n_tokens, n_types)


def score_texts(docs: DataFrame, model: MaxentModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and two scores for each row of ``docs`` (``doc_id``, ``text``).

    ``score`` is the log10 probability of the whole text under the model, and ``base_score`` is the same under the
    add-one unigram model. Both treat all out-of-vocabulary words as a single outcome. Null text is treated as empty
    and has only the end-of-text token. Rows are scored independently, even if their ids are null or duplicated. A
    model trained on no data scores every text as 0. Other columns are ignored.
    """
    schema = "n_tokens long, log_counts double, gain double, rare array<long>"
    scores = text_struct_column(
        "text", partial(_score_batch, model.softmax), schema
    ).alias("scores")
    indexed_df = docs.select(
        "doc_id", scores, F.monotonically_increasing_id().alias("row_no")
    )
    with workspace(docs.sparkSession):
        scored_df = materialize(indexed_df.select("doc_id", "row_no", "scores.*"))

    rare_df = lookup(
        scored_df.select("row_no", F.explode("rare").alias("token")),
        model.token_counts,
        ["token"],
        "inner",
    )
    rare_stats = rare_df.groupBy("row_no").agg(
        F.count("*").alias("n_rare"), F.expr("sum(log10(count + 1)) AS rare_log_counts")
    )
    log_total = float(np.log10(model.n_tokens + model.n_types + 1))
    base_score = (
        F.col("log_counts")
        + F.zeroifnull("rare_log_counts")
        - F.col("n_tokens") * log_total
    )
    return scored_df.join(rare_stats, "row_no", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - F.size("rare") + F.zeroifnull("n_rare")).alias("n_known"),
        base_score.alias("base_score"),
        (base_score + F.col("gain")).alias("score"),
    )


def _build_unigram_softmax(
    hashes: np.ndarray, counts: np.ndarray, total: int, config: TrainingConfig
) -> HierarchicalSoftmax:
    """Bin words into cells by descending frequency, splitting the remaining mass evenly. The last is for rare words."""
    by_frequency = np.argsort(-counts, kind="stable")
    cum_counts = sizes_to_offsets(counts[by_frequency] + 1)
    rare_cell = WIDTH * WIDTH - 1
    cells = np.full(len(counts) + 1, rare_cell)
    prior = np.zeros(WIDTH * WIDTH)
    start = 0
    for cell in range(rare_cell):
        end = np.searchsorted(
            cum_counts,
            cum_counts[start]
            + (cum_counts[-1] - cum_counts[start]) / (rare_cell - cell),
        )
        cells[by_frequency[start:end]], prior[cell] = (
            cell,
            cum_counts[end] - cum_counts[start],
        )
        start = end
    prior[rare_cell] = total - cum_counts[-1]
    weights = np.zeros((1 << config.hash_bits, WIDTH), np.float32)
    prior = prior.reshape(WIDTH, WIDTH) / total
    levels = list(_build_softmax_levels(by_frequency, cells, counts))
    return HierarchicalSoftmax(
        SortedHashIndex(hashes), np.append(counts, 0), cells, prior, levels, weights
    )


def _build_softmax_levels(
    by_frequency: np.ndarray, cells: np.ndarray, counts: np.ndarray
) -> Iterator[SoftmaxLevel]:
    """Yield enough levels to distinguish all words in the largest cell."""
    offsets = run_offsets(cells[by_frequency])
    sizes = np.diff(offsets)
    ranks = np.arange(len(by_frequency)) - np.repeat(offsets[:-1], sizes)
    sizes = np.repeat(sizes, sizes)
    stride = 1
    while (needs_level := sizes > stride).any():
        word_ids = by_frequency[needs_level]
        word_ranks = ranks[needs_level]
        groups = np.cumsum(word_ranks % (stride * WIDTH) == 0) - 1
        slots = np.full(len(cells), -1, np.int32)
        slots[word_ids] = groups * WIDTH + word_ranks // stride % WIDTH
        masses = np.bincount(
            slots[word_ids], counts[word_ids] + 1, (groups[-1] + 1) * WIDTH
        ).reshape(-1, WIDTH)
        yield SoftmaxLevel(
            slots, (masses / masses.sum(axis=1, keepdims=True)).astype(np.float32)
        )
        stride *= WIDTH


def _hash_features(tokens: Tokens) -> np.ndarray:
    lag1 = tokens.previous(tokens.hashes, _START)
    lag2 = tokens.previous(lag1, _START)
    features = np.stack(
        [lag1, splitmix64(lag2) + lag1, lag2, tokens.previous(lag2, _START)]
    )
    return splitmix64(features * _START_TOKEN + np.arange(_START_TOKEN)[:, None])


def _compute_feature_counts(
    texts: DataFrame, softmax: HierarchicalSoftmax
) -> np.ndarray:
    """Return the observed and model-expected counts for each weight's (feature, outcome) pair."""
    schema = "block long, counts binary"
    partition_counts = texts.mapInArrow(
        partial(_count_partition_features, softmax), schema
    )
    block_sums = (
        partition_counts.groupBy("block")
        .applyInArrow(_sum_gradient_blocks, schema)
        .toArrow()
    )
    counts = np.zeros((2, WIDTH, len(softmax.weights)), np.float32)
    for block, block_sum in zip(block_sums["block"].to_pylist(), block_sums["counts"]):
        counts.reshape(_GRADIENT_BLOCKS, -1)[block] = np.frombuffer(
            block_sum.as_buffer(), np.float32
        )
    return counts


def _count_partition_features(
    softmax: HierarchicalSoftmax, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    observed, expected = counts = np.zeros((2, WIDTH, len(softmax.weights)))
    for texts in (
        batch["text"][chunk]
        for batch in batches
        for chunk in slice_by_bytes(batch["text"])
    ):
        tokens = tokenize(texts)
        word_ids = softmax.words.find(tokens.hashes)
        word_factors = (
            factor for _, _, factor in softmax.word_factors(tokens, word_ids)
        )
        for rows, targets, probabilities in chain(
            softmax.factors(tokens, word_ids), word_factors
        ):
            np.add.at(
                observed.reshape(-1),
                (targets * len(softmax.weights) + rows).ravel(),
                1.0,
            )
            for column, column_probabilities in zip(expected, probabilities):
                # A single float32 column stays in the CPU cache during the scatter-add.
                chunk_counts = np.zeros(len(column), np.float32)
                for feature_rows in rows:
                    np.add.at(chunk_counts, feature_rows, column_probabilities)
                column += chunk_counts
    blocks = [
        block.astype(np.float32).tobytes()
        for block in counts.reshape(_GRADIENT_BLOCKS, -1)
    ]
    yield pa.record_batch({"block": np.arange(_GRADIENT_BLOCKS), "counts": blocks})


def _sum_gradient_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.float64(0)
    for batch in batches:
        for counts in batch["counts"]:
            total = total + np.frombuffer(counts.as_buffer(), np.float32)
    yield pa.record_batch(
        {"block": batch["block"][:1], "counts": [total.astype(np.float32).tobytes()]}
    )


def _score_batch(softmax: HierarchicalSoftmax, texts: pa.Array) -> Arrays:
    tokens = tokenize(texts)
    word_ids = softmax.words.find(tokens.hashes)
    # The likelihood ratio against the unigram model is the product of each factor's probability over its prior.
    ratios = 1 / softmax.prior.ravel()[softmax.cells[word_ids]]
    for _, targets, probabilities in softmax.factors(tokens, word_ids):
        ratios *= probabilities[targets, np.arange(len(targets))]
    for indices, prior, (_, targets, probabilities) in softmax.word_factors(
        tokens, word_ids
    ):
        ratios[indices] *= probabilities[targets, np.arange(len(targets))] / prior
    return {
        "n_tokens": np.diff(tokens.offsets),
        "log_counts": segment_sums(
            np.log10(softmax.counts[word_ids] + 1), tokens.offsets
        ),
        "gain": segment_sums(np.log10(ratios), tokens.offsets),
        "rare": to_list_array(
            tokens.hashes[word_ids < 0],
            sizes_to_offsets(segment_sums(word_ids < 0, tokens.offsets)),
        ),
    }
