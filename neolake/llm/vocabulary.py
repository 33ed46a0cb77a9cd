"""Token streams and token counts for building language models."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neolake.llm.arrays import run_offsets
from neolake.llm.tasks import slice_by_bytes

# Hash of the end-of-text token.
END = 0

# Number of text slices a task pre-aggregates before emitting partial counts to Spark.
_COUNT_SLICES = 32


@dataclass(frozen=True)
class Tokens:
    """Token ``hashes`` and per-text ``offsets`` for a batch of texts, each terminated by :data:`END`."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def closed(cls, hashes: np.ndarray, offsets: np.ndarray) -> Self:
        """Build a token stream by appending an end token to each text."""
        return cls(
            np.insert(hashes, offsets[1:], END), offsets + np.arange(len(offsets))
        )

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token within each text, using ``fill_value`` for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted


def count_tokens(texts: DataFrame, tokenize: Callable[[pa.Array], Tokens]) -> DataFrame:
    """Return the ``count`` of every ``token`` in the ``text`` column."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        streams = (
            tokenize(batch["text"][chunk]).hashes
            for batch in batches
            for chunk in slice_by_bytes(batch["text"])
        )
        while hashes := list(islice(streams, _COUNT_SLICES)):
            hashes = np.concatenate(hashes)
            hashes.sort()
            offsets = run_offsets(hashes)
            yield pa.record_batch(
                {"token": hashes[offsets[:-1]], "count": np.diff(offsets)}
            )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "token long, count long"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def get_frequent_tokens(counts: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and counts of up to ``limit`` most frequent tokens, excluding those seen only once."""
    histogram = (
        counts.groupBy("count")
        .agg(F.count("*"))
        .orderBy(F.desc("count"))
        .limit(limit + 1)
        .collect()
    )
    frequent = (
        counts.filter(F.col("count") >= max(2, min_count_threshold(histogram, limit)))
        .toArrow()
        .sort_by("token")
    )
    return frequent["token"].to_numpy(), frequent["count"].to_numpy()


def min_count_threshold(histogram: Iterable[tuple[int, int]], limit: int) -> int:
    """Return the lowest count threshold that keeps at most ``limit`` items.

    ``histogram`` contains (count, number of items) pairs in descending order of count.
    """
    for count, n_items in histogram:
        limit -= n_items
        if limit < 0:
            return count + 1
    return 1
