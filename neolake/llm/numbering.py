"""Encode texts as compressed sequences of word IDs, for a vocabulary of any size.

IDs of frequent words are looked up in task memory. The remaining IDs are resolved with a join.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neolake.llm.arrays import SortedHashIndex, sizes_to_offsets
from neolake.llm.parcels import SENDER_BYTES, split_byte_planes, fill_from_byte_planes
from neolake.llm.tasks import Arrays, to_list_array, map_texts
from neolake.llm.vocabulary import END, Tokens, count_tokens, get_frequent_tokens
from neolake.scratch import Materializer, Workspace

BOUNDARY_ID = 0
UNKNOWN_ID = 1
_FIRST_WORD_ID = 2

# Batches are shuffled at peak disk usage, so each wave is split into smaller parts. Tiny parts are not worth a job.
_PARTS_PER_WAVE = 3
_MIN_SLICES_PER_PART = 26

Tokenize = Callable[[pa.Array], Tokens]


@dataclass(frozen=True)
class Vocabulary:
    """Maps each repeated word to an ID below ``size``. The ``n_rare`` words seen once map to :data:`UNKNOWN_ID`.

    ``numbers`` holds the IDs of the ``frequent`` words in index order. The ``others`` table maps each remaining
    repeated ``token`` to its ID (``number``).
    """

    tokenize: Tokenize
    frequent: SortedHashIndex
    numbers: np.ndarray
    others: DataFrame
    size: int
    n_rare: int

    @classmethod
    def of(
        cls, texts: DataFrame, tokenize: Tokenize, max_words: int, save: Materializer
    ) -> Self:
        """Build a vocabulary from the ``text`` column, keeping at most ``max_words`` words in task memory."""
        with Workspace(texts.sparkSession) as scratch:
            counts = scratch.save(
                count_tokens(texts, tokenize).filter(F.col("token") != END)
            )
            hashes, frequencies = get_frequent_tokens(counts, max_words)
            word_ids = (
                np.argsort(np.argsort(-frequencies, kind="stable")) + _FIRST_WORD_ID
            )
            is_infrequent = F.col("count").between(
                2, int(frequencies.min(initial=np.iinfo(np.int64).max)) - 1
            )
            infrequent, size = _assign_sequential_ids(
                counts.filter(is_infrequent).select("token"),
                _FIRST_WORD_ID + len(hashes),
                save,
            )
            n_rare = counts.count() - (size - _FIRST_WORD_ID)
        return cls(
            tokenize,
            SortedHashIndex(hashes),
            np.append(word_ids, UNKNOWN_ID).astype(np.int32),
            infrequent,
            size,
            n_rare,
        )

    def encode(
        self, texts: DataFrame, start_id: int, waves: int, save: Materializer
    ) -> tuple[DataFrame, int]:
        """Encode the texts, returning one row per batch and the next unused batch ID.

        Each row has a batch ID (``number``) counted from ``start_id``, the ``keys`` of its texts, and ``words`` to
        decode with :func:`unpack_words`. Infrequent words are joined one ``part`` at a time, where the part is the
        batch ID modulo :func:`count_shuffle_parts`. Each part can be read independently.
        """
        encode_batch = partial(
            _encode_frequent, self.tokenize, self.frequent, self.numbers
        )
        schema = "keys array<binary>, words binary"
        keyed = texts.select(text_key().alias("key"), "text")
        with Workspace(texts.sparkSession) as scratch:
            batches = map_texts(
                keyed,
                encode_batch,
                f"{schema}, missing array<long>, uses binary",
                SENDER_BYTES,
            )
            batches, next_id = _assign_sequential_ids(batches, start_id, scratch.save)
            missing = batches.select(
                "number", F.posexplode("missing").alias("place", "token")
            )
            resolved = missing.join(
                self.others.withColumnRenamed("number", "word"), "token"
            )
            resolved = scratch.save(
                resolved.groupBy("number").agg(
                    F.expr("collect_list(struct(place, word)) AS found")
                )
            )
            n_parts = count_shuffle_parts(next_id - start_id, waves)
            part_filters = [
                F.col("number") % n_parts == part for part in range(n_parts)
            ]
            joined = [
                batches.drop("missing")
                .filter(in_part)
                .join(resolved.filter(in_part), "number", "left")
                for in_part in part_filters
            ]
            parts = [
                save(df.mapInArrow(_encode_infrequent, f"number long, {schema}"))
                for df in joined
            ]
            parts = [
                df.withColumn("part", F.lit(part)) for part, df in enumerate(parts)
            ]
            return reduce(DataFrame.union, parts), next_id


def count_shuffle_parts(n_batches: int, waves: int) -> int:
    """Return the number of parts to split a shuffle of ``n_batches`` batches into."""
    return max(1, min(waves * _PARTS_PER_WAVE, n_batches // _MIN_SLICES_PER_PART))


def text_key() -> Column:
    """Return the SHA-256 digest of the ``text`` column, treating null as empty."""
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def unpack_words(packed: bytes) -> np.ndarray:
    """Decode the word IDs of a batch, in which each text ends with :data:`BOUNDARY_ID`."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    word_ids = np.zeros(planes.shape[1], "<i8")
    fill_from_byte_planes(word_ids, planes)
    return word_ids


def _pack_words(word_ids: np.ndarray) -> bytes:
    planes = split_byte_planes(word_ids) or [word_ids.astype(np.uint8)]
    return bytes([len(planes)]) + zstandard.compress(b"".join(planes), 1)


def _assign_sequential_ids(
    df: DataFrame, start_id: int, save: Materializer
) -> tuple[DataFrame, int]:
    """Return ``df`` with consecutive IDs from ``start_id`` in the ``number`` column, and the next unused ID."""
    saved = save(df.withColumn("number", F.monotonically_increasing_id()))
    # monotonically_increasing_id puts the partition ID in the upper bits and the row index in the lower 33.
    partition = F.shiftright("number", 33).cast("int")
    row_index = F.col("number") % (1 << 33)
    sizes = dict(saved.groupBy(partition).count().collect())
    offsets = start_id + sizes_to_offsets(
        [sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)]
    )
    return saved.withColumn("number", F.lit(offsets)[partition] + row_index), int(
        offsets[-1]
    )


def _encode_frequent(
    tokenize: Tokenize,
    frequent: SortedHashIndex,
    numbers: np.ndarray,
    texts: pa.RecordBatch,
) -> Arrays:
    tokens = tokenize(texts["text"])
    word_ids = numbers[frequent.find(tokens.hashes)]
    word_ids[tokens.offsets[1:] - 1] = BOUNDARY_ID
    missing_hashes, missing_indices = np.unique(
        tokens.hashes[word_ids == UNKNOWN_ID], return_inverse=True
    )
    return {
        "keys": to_list_array(texts["key"], np.array([0, len(texts)])),
        "words": [_pack_words(word_ids)],
        "missing": to_list_array(missing_hashes, np.array([0, len(missing_hashes)])),
        "uses": [_pack_words(missing_indices)],
    }


def _encode_infrequent(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        word_ids = unpack_words(row["words"][0].as_py())
        missing_indices = unpack_words(row["uses"][0].as_py())
        positions, resolved_ids = row["found"].flatten().flatten()
        id_lookup = np.full(len(missing_indices), UNKNOWN_ID)
        id_lookup[positions.to_numpy()] = resolved_ids.to_numpy()
        word_ids[word_ids == UNKNOWN_ID] = id_lookup[missing_indices]
        yield pa.record_batch(
            {
                "number": row["number"],
                "keys": row["keys"],
                "words": [_pack_words(word_ids)],
            }
        )
