"""Count all n-grams in a corpus and send each slice of texts the counts needed to score it.

The counts grow with the corpus, so no single task holds them all. Each slice partitions its trigrams across shards by
middle word. A shard then has all the data for a trigram, its *history* (first two words) and its *pair* (last two
words), and returns statistics for all three at once. Trigrams of a hot word, one too frequent for a single shard, are
hash-partitioned instead, and their histories and pairs are aggregated in a second shuffle.

Responses preserve request order, so they do not need to include the n-grams. A history or pair is keyed by
``middle_word * vocabulary_size + other_word``.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neolake.llm.arrays import HASH_MULTIPLIER, splitmix64
from neolake.llm.numbering import BOUNDARY_ID, count_shuffle_parts, unpack_words
from neolake.llm.parcels import PAYLOAD_SCHEMA, Shards, read_shard_records
from neolake.scratch import Workspace

ORDER = 3

# Statistics per context: the number of n-grams extending it with a count of 1, 2, and 3 or more, the sum of their
# counts in excess of 3, and the sum of the pruned counts, which back off entirely.
_N_CONTEXT_FIELDS = 5

# Count-of-counts per order: the number of n-grams with each count from 1 to 4, the distinct count, and the total count.
_N_COUNT_OF_COUNTS = 6

# Word ID quantiles define equally sized shards. A word that spans three quantiles fills at least half a shard.
_QUANTILES_PER_SHARD = 4
_HOT_WORD_QUANTILES = 3


class NgramCounts(NamedTuple):
    """The ``trigram`` and ``pair`` counts at token positions ``places``. ``which`` maps each token to its context."""

    places: np.ndarray
    trigram: np.ndarray
    pair: np.ndarray
    contexts: np.ndarray
    which: np.ndarray


@dataclass(frozen=True)
class NgramCountJob:
    """The slices to count (``counted``), the slices that request counts (``asking``) and the vocabulary ``size``."""

    counted: range
    asking: range
    size: int
    min_count: int


@dataclass(frozen=True)
class _ShuffleStep:
    """A shuffle that routes requests from slices to ``shards``, and responses back to the slices' shards, ``homes``."""

    name: str
    census: NgramCountJob
    shards: Shards
    homes: Shards

    def _at_shards(
        self, func: Callable[[pa.Table], Iterable[pa.Table]], *payloads: DataFrame
    ) -> DataFrame:
        def process_shard(table: pa.Table) -> pa.Table:
            empty_sizes = pa.table({"size": pa.array([], pa.int64())})
            return pa.concat_tables(
                [*func(table), empty_sizes], promote_options="default"
            )

        grouped = self.shards.gather(
            reduce(DataFrame.union, [df.drop("size") for df in payloads])
        )
        return grouped.applyInArrow(process_shard, f"{PAYLOAD_SCHEMA}, size long")

    def _shard_of(self, keys: np.ndarray) -> np.ndarray:
        return splitmix64(keys) % len(self.shards)

    def _add(
        self, kind: str, keys: np.ndarray, values: Sequence[np.ndarray]
    ) -> pa.Table:
        return self.shards.send(kind, [keys, *values], self._shard_of(keys))

    def _ask_for(self, kind: str, slice_id: int, keys: np.ndarray) -> pa.Table:
        keys = np.sort(keys)
        keys = keys[_is_run_start(keys)]
        return self._add(f"ask {kind}", keys, [np.full(len(keys), slice_id)])

    def _look_up(
        self,
        kind: str,
        payloads: pa.Table,
        keys: np.ndarray,
        values: Sequence[np.ndarray],
    ) -> pa.Table:
        """Respond to :meth:`_ask_for` requests by searching the sorted ``keys``. Missing keys default to 0."""
        requested, slice_ids = read_shard_records(payloads, f"ask {kind}", 2)
        idx = np.searchsorted(keys, requested)
        idx[np.append(keys, -1)[idx] != requested] = len(keys)
        return self._answer(
            kind,
            self._shard_of(requested[:1]),
            slice_ids,
            [np.append(col, 0)[idx] for col in values],
        )

    def _answer(
        self,
        kind: str,
        shard: np.ndarray,
        slice_ids: np.ndarray,
        values: Sequence[np.ndarray],
    ) -> pa.Table:
        records = [np.broadcast_to(shard, len(slice_ids)), *values]
        if not (needs_response := slice_ids >= self.census.asking.start).all():
            records, slice_ids = [col[needs_response] for col in records], slice_ids[
                needs_response
            ]
        return self.homes.send(f"answer {self.name} {kind}", records, slice_ids)

    def _answers(
        self,
        kind: str,
        payloads: pa.Table,
        n_values: int,
        keys: np.ndarray | None = None,
    ) -> np.ndarray:
        """Read a slice's responses in shard order, or aligned with the requested ``keys`` if given."""
        records = read_shard_records(
            payloads, f"answer {self.name} {kind}", 1 + n_values
        )
        shard_dtype = np.min_scalar_type(len(self.shards))
        order = np.argsort(records[0].astype(shard_dtype), kind="stable")
        if keys is not None:
            order = _scatter(
                np.argsort(self._shard_of(keys).astype(shard_dtype), kind="stable"),
                order,
            )
        return records[1:].take(order, axis=1)


@dataclass(frozen=True)
class _UnigramStats(_ShuffleStep):
    """Computes each word's continuation count (number of distinct preceding words) and context statistics."""

    def add_pairs(
        self, pairs: np.ndarray, counts: np.ndarray, retained: np.ndarray
    ) -> Iterator[pa.Table]:
        """For each pair, add one to its last word's count and add the pair's count to its middle word's context."""
        yield _count_of_counts(2, counts)
        middle, last = np.divmod(pairs, self.census.size)
        words, inverse = _unique_sorted_with_inverse(np.sort(last[counts > 0]))
        yield self._add("word counts", words, [np.bincount(inverse)])
        words, inverse = _unique_sorted_with_inverse(middle)
        yield self._add(
            "word contexts", words, _compute_context_stats(inverse, counts, retained)
        )

    def count(self, wave_results: DataFrame) -> DataFrame:
        """Aggregate the partial counts emitted by :meth:`add_pairs`."""
        return self._at_shards(
            self._tally, wave_results.filter("kind IN ('word counts', 'word contexts')")
        )

    def answer(self, slices: DataFrame, unigrams: DataFrame) -> DataFrame:
        """Look up the unigram statistics for every word in ``slices``."""

        def lookup_words(payloads: pa.Table) -> Iterator[pa.Table]:
            words, *values = read_shard_records(
                payloads, "words", 2 + _N_CONTEXT_FIELDS
            )
            yield self._look_up("words", payloads, words, values)

        requests = _map_slices(
            lambda slice_id, words: [self._ask_for("words", slice_id, words)], slices
        )
        return self._at_shards(
            lookup_words, requests, unigrams.filter("kind = 'words'")
        )

    def found(
        self, words: np.ndarray, payloads: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the counts and context statistics of a slice's distinct words, and each token's index into them."""
        unique_words, inverse = _unique_with_inverse(words)
        values = self._answers("words", payloads, 1 + _N_CONTEXT_FIELDS, unique_words)
        return values[0], values[1:], inverse

    def _tally(self, payloads: pa.Table) -> Iterator[pa.Table]:
        # Texts are delimited by boundary tokens, so the words that end a pair are the same as those that start one.
        words, (counts,) = _sum_received_by_key(payloads, "word counts", 1)
        _, contexts = _sum_received_by_key(payloads, "word contexts", _N_CONTEXT_FIELDS)
        yield self._add("words", words, [counts, *_zero_pruned_contexts(contexts)])
        yield _count_of_counts(1, counts)


@dataclass(frozen=True)
class _RangePartitionedWave(_ShuffleStep):
    """Range-partitions trigrams by middle word, splitting at ``borders`` and excluding the hot words in ``common``."""

    words: _UnigramStats
    borders: np.ndarray
    common: np.ndarray

    def count(self, slices: DataFrame, work: Workspace) -> DataFrame:
        """Compute this wave's responses, count-of-counts and partial unigram statistics."""
        return work.save(self._at_shards(self._tally, _map_slices(self._ask, slices)))

    def found(self, words: np.ndarray, payloads: pa.Table) -> NgramCounts:
        """Read the counts for a slice's tokens that belong to this wave."""
        positions, first, middle = self._questions(words)
        context_idx = np.cumsum(_is_run_start(middle, first)) - 1
        contexts = self._answers("histories", payloads, _N_CONTEXT_FIELDS)
        return NgramCounts(
            positions, *self._answers("trigrams", payloads, 2), contexts, context_idx
        )

    def _questions(self, words: np.ndarray) -> list[np.ndarray]:
        in_range = np.flatnonzero(
            (words >= self.borders[0]) & (words < self.borders[-1])
        )
        positions, first, middle = _get_trigram_windows(
            words, in_range[~np.isin(words[in_range], self.common)]
        )
        order = _stable_argsort((middle - self.borders[0]) * self.census.size + first)
        return [positions[order], first[order], middle[order]]

    def _shard_of(self, keys: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.borders[1:], keys, side="right")

    def _ask(self, slice_id: int, words: np.ndarray) -> Iterator[pa.Table]:
        positions, first, middle = self._questions(words)
        records = [
            np.broadcast_to(slice_id, len(positions)),
            middle,
            first,
            words[positions],
        ]
        yield self.shards.send("trigrams", records, self._shard_of(middle))

    def _tally(self, payloads: pa.Table) -> Iterator[pa.Table]:
        slice_ids, middle, first, last = read_shard_records(payloads, "trigrams", 4)
        shard = self._shard_of(middle[:1])
        run_starts = np.flatnonzero(_is_run_start(slice_ids, middle, first))
        middle *= self.census.size
        index = _Trigrams(
            np.add(first, middle, out=first), np.add(last, middle, out=last)
        )
        slice_ids = slice_ids.copy()
        del middle, first, last

        counts = np.bincount(
            index.which[slice_ids < self.census.counted.stop], minlength=len(index.pair)
        )
        retained = counts * (counts >= self.census.min_count)
        pair_counts, occurrences = _sum_by_group(index.pair, [counts > 0, counts])
        pair_retained = pair_counts * (occurrences >= self.census.min_count)
        yield self._answer(
            "trigrams",
            shard,
            slice_ids,
            [retained[index.which], pair_retained[index.pair][index.which]],
        )
        yield from self.words.add_pairs(index.pairs, pair_counts, pair_retained)
        yield _count_of_counts(ORDER, counts)

        contexts = _zero_pruned_contexts(
            _compute_context_stats(index.history, counts, retained)
        )
        context_idx = index.history[index.which[run_starts]]
        del index, counts, retained, pair_counts, occurrences, pair_retained
        yield self._answer(
            "histories",
            shard,
            slice_ids[run_starts],
            [col[context_idx] for col in contexts],
        )


@dataclass(frozen=True)
class _HotWordWave(_ShuffleStep):
    """Hash-partitions trigrams of the hot middle words in ``common``. Senders emit at most one record per n-gram."""

    words: _UnigramStats
    common: np.ndarray

    def count(self, slices: DataFrame, work: Workspace) -> DataFrame:
        """Compute this wave's responses, count-of-counts and partial unigram statistics."""
        is_partial = F.col("kind").isin("histories", "pairs")
        trigrams = work.save(
            self._at_shards(
                self._tally_trigrams, _map_slices(self._ask_trigrams, slices)
            )
        )
        requests = _map_slices(
            self._ask_pairs, slices.filter(F.col("number") >= self.census.asking.start)
        )
        pairs = self._at_shards(
            self._tally_pairs, requests, trigrams.filter(is_partial)
        )
        results = work.save(pairs.union(trigrams.filter(~is_partial)))
        work.discard(trigrams)
        return results

    def found(self, words: np.ndarray, payloads: pa.Table) -> NgramCounts:
        """Read the counts for a slice's tokens that belong to this wave."""
        positions, *keys = self._questions(words)
        index = _Trigrams(*keys)
        (trigram,) = self._answers("trigrams", payloads, 1, index.hashes())
        (pair,) = self._answers("pairs", payloads, 1, index.pairs)
        contexts = self._answers(
            "histories", payloads, _N_CONTEXT_FIELDS, index.histories
        )
        return NgramCounts(
            positions,
            trigram[index.which],
            pair[index.pair][index.which],
            contexts,
            index.history[index.which],
        )

    def _questions(self, words: np.ndarray) -> list[np.ndarray]:
        positions, first, middle = _get_trigram_windows(
            words, np.flatnonzero(np.isin(words, self.common))
        )
        return [
            positions,
            middle * self.census.size + first,
            middle * self.census.size + words[positions],
        ]

    def _ask_trigrams(self, slice_id: int, words: np.ndarray) -> Iterator[pa.Table]:
        index = _Trigrams(*self._questions(words)[1:])
        partial_counts = np.bincount(index.which) * (slice_id in self.census.counted)
        last = (index.pairs % self.census.size)[index.pair]
        records = [
            np.broadcast_to(slice_id, len(partial_counts)),
            index.histories[index.history],
            last,
            partial_counts,
        ]
        yield self.shards.send("trigrams", records, self._shard_of(index.hashes()))

    def _ask_pairs(self, slice_id: int, words: np.ndarray) -> Iterator[pa.Table]:
        _, histories, pairs = self._questions(words)
        yield self._ask_for("histories", slice_id, histories)
        yield self._ask_for("pairs", slice_id, pairs)

    def _tally_trigrams(self, payloads: pa.Table) -> Iterator[pa.Table]:
        slice_ids, histories, last, partial_counts = read_shard_records(
            payloads, "trigrams", 4
        )
        index = _Trigrams(
            histories, histories // self.census.size * self.census.size + last
        )
        (counts,) = _sum_by_group(index.which, [partial_counts])
        retained = counts * (counts >= self.census.min_count)
        yield self._answer(
            "trigrams",
            self._shard_of(index.hashes()[:1]),
            slice_ids,
            [retained[index.which]],
        )
        yield self._add(
            "histories",
            index.histories,
            _compute_context_stats(index.history, counts, retained),
        )
        pair_counts, occurrences = _sum_by_group(index.pair, [counts > 0, counts])
        # Cap the extra occurrences at what is needed to reach min_count, to keep the payload small.
        extra_occurrences = np.minimum(
            occurrences - pair_counts, max(self.census.min_count - 1, 0)
        )
        yield self._add("pairs", index.pairs, [pair_counts, extra_occurrences])
        yield _count_of_counts(ORDER, counts)

    def _tally_pairs(self, payloads: pa.Table) -> Iterator[pa.Table]:
        histories, contexts = _sum_received_by_key(
            payloads, "histories", _N_CONTEXT_FIELDS
        )
        yield self._look_up(
            "histories", payloads, histories, _zero_pruned_contexts(contexts)
        )
        pairs, (counts, extra_occurrences) = _sum_received_by_key(payloads, "pairs", 2)
        retained = counts * (counts + extra_occurrences >= self.census.min_count)
        yield self._look_up("pairs", payloads, pairs, [retained])
        yield from self.words.add_pairs(pairs, counts, retained)


@dataclass(frozen=True)
class Exchange:
    """A shuffle plan that assigns tokens to ``waves`` by preceding word, then counts unigrams (``words``) last."""

    waves: list[_RangePartitionedWave | _HotWordWave]
    words: _UnigramStats
    n_parts: int

    @classmethod
    def of(
        cls, slices: DataFrame, job: NgramCountJob, n_shards: int, n_waves: int
    ) -> Self:
        """Partition the middle words into about ``n_waves`` waves of about ``n_shards`` shards each."""
        slice_shards = _create_shards(len(job.asking))
        n_parts = count_shuffle_parts(len(job.asking), n_waves)
        # Round the fan-out up to a multiple of n_parts so that a response's address identifies its slice's part.
        slice_shards = replace(
            slice_shards, fan_out=math.ceil(slice_shards.fan_out / n_parts) * n_parts
        )
        unigrams = _UnigramStats("all", job, _create_shards(n_shards), slice_shards)
        quantiles = _estimate_word_quantiles(
            slices, n_waves * n_shards * _QUANTILES_PER_SHARD
        )
        quantile_words, weights = np.unique(quantiles, return_counts=True)
        hot_words = quantile_words[weights >= _HOT_WORD_QUANTILES]
        weights = weights[weights >= _HOT_WORD_QUANTILES]

        waves = []
        split_points = quantiles[~np.isin(quantiles, hot_words)][
            _QUANTILES_PER_SHARD::_QUANTILES_PER_SHARD
        ]
        bounds = np.unique([0, *split_points, job.size])
        for start in range(0, len(bounds) - 1, n_shards):
            wave_bounds = bounds[start : start + n_shards + 1]
            excluded = hot_words[
                (hot_words >= wave_bounds[0]) & (hot_words < wave_bounds[-1])
            ]
            waves.append(
                _RangePartitionedWave(
                    str(len(waves)),
                    job,
                    _create_shards(len(wave_bounds) - 1),
                    slice_shards,
                    unigrams,
                    wave_bounds,
                    excluded,
                )
            )
        # Hot-word waves shuffle the least data, so they run last, when the other waves' responses are already on disk.
        wave_ids = (np.cumsum(weights) - weights) // (n_shards * _QUANTILES_PER_SHARD)
        for i in np.unique(wave_ids):
            # Use twice as many shards, because they hold histories and pairs as well as requests.
            shards = _create_shards(
                2 * weights[wave_ids == i].sum() / _QUANTILES_PER_SHARD
            )
            waves.append(
                _HotWordWave(
                    str(len(waves)),
                    job,
                    shards,
                    slice_shards,
                    unigrams,
                    hot_words[wave_ids == i],
                )
            )
        return cls(waves, unigrams, n_parts)

    def count(
        self, slices: DataFrame, work: Workspace
    ) -> tuple[DataFrame, DataFrame, np.ndarray]:
        """Return the combined results of all waves, the unigram statistics and the count-of-counts for each order."""
        wave_results = reduce(
            DataFrame.union, [wave.count(slices, work) for wave in self.waves]
        )
        unigrams = work.save(self.words.count(wave_results))
        count_of_counts = np.zeros((ORDER, _N_COUNT_OF_COUNTS))
        for i, size in (
            wave_results.union(unigrams)
            .filter("kind = 'spectrum'")
            .groupBy("address")
            .sum("size")
            .collect()
        ):
            count_of_counts.flat[i] = size
        return wave_results, unigrams, count_of_counts

    def deliver(
        self,
        slices: DataFrame,
        wave_results: DataFrame,
        unigrams: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> Iterator[DataFrame]:
        """Apply ``func`` to each requesting slice and its responses, yielding one DataFrame per ``part``."""
        slice_id = F.col("number")
        slice_shards = self.words.homes
        for part in range(self.n_parts):
            part_slices = slices.filter(
                (slice_id >= self.words.census.asking.start) & (F.col("part") == part)
            )
            responses = wave_results.filter(
                f"kind LIKE 'answer%' AND address % {self.n_parts} = {part}"
            )
            responses = responses.union(self.words.answer(part_slices, unigrams)).drop(
                "size"
            )
            grouped = part_slices.withColumn(
                "home", slice_shards.address(slice_id)
            ).groupBy("home")
            yield grouped.cogroup(slice_shards.gather(responses)).applyInArrow(
                lambda left, right: func(left, right), schema
            )


class _Trigrams:
    """A sorted index of the distinct trigrams in the given keys. ``which`` maps each input to its distinct trigram.

    For each distinct trigram, ``history`` and ``pair`` are indices into the distinct keys ``histories`` and ``pairs``.
    """

    def __init__(self, histories: np.ndarray, pairs: np.ndarray):
        order = _stable_argsort(pairs)
        self.pairs, pair_idx = _unique_sorted_with_inverse(pairs[order])
        history_order = _stable_argsort(histories[order])
        order = order[history_order]
        pair_idx = pair_idx[history_order]
        del history_order
        histories = histories[order]
        is_start = _is_run_start(histories, pair_idx)
        self.which = _scatter(order, np.cumsum(is_start) - 1)
        del order
        run_starts = np.flatnonzero(is_start)
        self.pair = pair_idx[run_starts]
        self.histories, self.history = _unique_sorted_with_inverse(
            histories[run_starts]
        )

    def hashes(self) -> np.ndarray:
        """Return a hash of each distinct trigram to use as its partition key."""
        return self.histories[self.history] * HASH_MULTIPLIER + self.pairs[self.pair]


def _create_shards(n_shards: float) -> Shards:
    return replace(Shards.at_least(n_shards), smooth=False)


def _map_slices(
    func: Callable[[int, np.ndarray], Iterable[pa.Table]],
    slices: DataFrame,
    schema: str = PAYLOAD_SCHEMA,
) -> DataFrame:
    """Apply ``func`` to each slice's ID and words, and return the resulting rows."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            for table in func(row["number"], unpack_words(row["words"])):
                yield from table.to_batches()

    return slices.select("number", "words").mapInArrow(process_batches, schema)


def _estimate_word_quantiles(slices: DataFrame, n_quantiles: int) -> np.ndarray:
    """Estimate word ID quantiles from a sample of tokens. They affect only partitioning, not the counts."""

    def sample_words(slice_id: int, words: np.ndarray) -> Iterator[pa.Table]:
        yield pa.table(
            {
                "word": np.random.default_rng(slice_id).choice(
                    words, len(words) // 1024 + 32
                )
            }
        )

    probabilities = ", ".join(f"{(i + 0.5) / n_quantiles}D" for i in range(n_quantiles))
    quantiles = F.expr(
        f"percentile_approx(word, array({probabilities}), {8 * n_quantiles})"
    )
    return np.array(
        _map_slices(sample_words, slices, "word long").agg(quantiles).first()[0] or [],
        np.int64,
    )


def _get_trigram_windows(
    words: np.ndarray, middle_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each middle index, return the next token's position (relative to the end) and its two preceding words."""
    middle = words[middle_idx]
    # Each text is treated as starting after two boundary tokens. The first wraps around to the last text's boundary.
    return (
        middle_idx + (1 - len(words)),
        np.where(middle == BOUNDARY_ID, BOUNDARY_ID, words[middle_idx - 1]),
        middle,
    )


def _compute_context_stats(
    context_idx: np.ndarray, counts: np.ndarray, retained: np.ndarray
) -> list[np.ndarray]:
    """Compute context statistics from each n-gram's context index, count and ``retained`` count (0 if pruned)."""
    (pruned,) = _sum_by_group(context_idx, [counts - retained])
    nonzero = np.flatnonzero(retained)
    context_idx = context_idx[nonzero]
    retained = retained[nonzero]
    return [
        *_sum_by_group(
            context_idx,
            [retained == 1, retained == 2, retained >= 3, np.maximum(retained - 3, 0)],
            len(pruned),
        ),
        pruned,
    ]


def _zero_pruned_contexts(contexts: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Zero out fully pruned contexts to save space. They back off entirely, just like unseen contexts."""
    n1, n2, n3_plus, excess, pruned = contexts
    return [n1, n2, n3_plus, excess, pruned * (n1 + n2 + n3_plus > 0)]


def _count_of_counts(order: int, counts: np.ndarray) -> pa.Table:
    histogram = np.bincount(np.minimum(counts, 5), minlength=6)
    sizes = np.array([*histogram[1:5], histogram[1:].sum(), counts.sum()])
    indices = (order - 1) * _N_COUNT_OF_COUNTS + np.arange(_N_COUNT_OF_COUNTS)
    return pa.table(
        {
            "kind": pa.repeat("spectrum", _N_COUNT_OF_COUNTS),
            "address": indices,
            "size": sizes,
        }
    )


def _sum_received_by_key(
    payloads: pa.Table, kind: str, n_values: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the distinct keys received by a shard and the sums of their values."""
    keys, *values = read_shard_records(payloads, kind, 1 + n_values)
    keys, inverse = _unique_with_inverse(keys)
    return keys, _sum_by_group(inverse, values)


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and each input key's index into them."""
    order = _stable_argsort(keys)
    unique_keys, inverse = _unique_sorted_with_inverse(keys[order])
    return unique_keys, _scatter(order, inverse)


def _unique_sorted_with_inverse(
    sorted_keys: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    is_start = _is_run_start(sorted_keys)
    return sorted_keys[np.flatnonzero(is_start)], np.cumsum(is_start) - 1


def _is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first record and each record that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = reduce(np.logical_or, [col[1:] != col[:-1] for col in columns])
    return is_start


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort``, packing each key with its index for speed. Wide keys need extra sort passes."""
    if not len(keys):
        return np.arange(0)
    index_bits = len(keys).bit_length()
    order = keys - keys.min()
    high_bits = (
        order >> 64 - index_bits if int(order.max()) >> 64 - index_bits else None
    )
    order <<= index_bits
    order |= np.arange(len(keys))
    order.view(np.uint64).sort()
    order &= (1 << index_bits) - 1
    return order if high_bits is None else order[_stable_argsort(high_bits[order])]


def _scatter(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
    result = np.empty_like(values)
    result[indices] = values
    return result


def _sum_by_group(
    group_ids: np.ndarray, values: Iterable[np.ndarray], min_length: int = 0
) -> list[np.ndarray]:
    return [np.bincount(group_ids, col, min_length).astype(np.int64) for col in values]
