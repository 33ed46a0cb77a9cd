"""Vectorized shingling and SuperMinHash signatures (Ertl, 2017) for batches of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from neolake.llm.arrays import (
    HASH_MULTIPLIER,
    sizes_to_offsets,
    concat_ranges,
    splitmix64,
    segment_sums,
)
from neolake.llm.words import Words, window_hashes


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text and the per-text offsets.

    A text with fewer than ``shingle_words`` words yields one shingle; an empty text yields none.
    """
    words = Words.lowered(texts)
    # Zero-pad after each text so that a short text's only shingle does not run into the next text.
    starts = words.offsets + np.arange(len(words.offsets)) * shingle_words
    padded = np.zeros(starts[-1], np.int64)
    padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    shingles = window_hashes(padded, range(shingle_words))[
        concat_ranges(starts[:-1], counts)
    ]
    offsets = sizes_to_offsets(counts)

    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_distinct = np.diff(shingles, prepend=0) != 0
    is_distinct[offsets[:-1][counts > 0]] = True
    return shingles[is_distinct], sizes_to_offsets(segment_sums(is_distinct, offsets))


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Compute a signature of ``size`` slots for each set.

    The probability that two signatures match in a slot equals the Jaccard similarity of their sets.

    Each element seeds its own permutation of the slots. Its candidate value for the slot at rank ``j`` is ``j`` plus a
    random fraction, stored in units of 2^-32, and each slot keeps the minimum. An element has low values in only a few
    slots, which gives lower variance than independent hash functions. All sets are processed together, rank by rank.
    A set drops out once all its slots are filled, because later ranks cannot produce a smaller value.
    """
    unfilled = size << 32
    signatures = np.full((len(offsets) - 1, size), unfilled, np.int64)
    set_ids = np.flatnonzero(np.diff(offsets))
    counts = np.diff(offsets)[set_ids]
    swaps = np.empty((0, len(elements)), np.min_scalar_type(size))
    for rank in range(size):
        fraction, swap = generate_random_draws(elements, rank, size)
        swap = swap.astype(swaps.dtype)
        # Undo the earlier Fisher-Yates swaps to find the slot at this rank without storing a permutation per element.
        slot = swap.copy()
        for prev_rank in reversed(range(rank)):
            slot[slot == swaps[prev_rank]] = prev_rank
        np.minimum.at(
            signatures.reshape(-1),
            np.repeat(set_ids * size, counts) + slot,
            (rank << 32) + fraction,
        )

        is_active = signatures[set_ids].max(axis=1) == unfilled
        if not is_active.any():
            break
        element_mask = np.repeat(is_active, counts)
        elements = elements[element_mask]
        swaps = np.vstack([swaps, swap]).compress(element_mask, axis=1)
        set_ids = set_ids[is_active]
        counts = counts[is_active]
    return signatures


def generate_random_draws(
    elements: np.ndarray, rank: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's random draws for ``rank``: a 32-bit fraction and a swap index in ``[rank, size)``."""
    bits = splitmix64(elements + splitmix64(np.array([rank])))
    return bits & 0xFFFFFFFF, rank + ((bits >> 32 & 0xFFFFFFFF) * (size - rank) >> 32)


def compute_band_keys(
    elements: np.ndarray, offsets: np.ndarray, bands: int, band_rows: int
) -> np.ndarray:
    """Compute one LSH key per set and band by hashing the band's index and signature values."""
    signatures = compute_signatures(elements, offsets, bands * band_rows).reshape(
        -1, bands, band_rows
    )
    keys = np.arange(bands)
    for row in range(band_rows):
        keys = splitmix64(keys * HASH_MULTIPLIER + signatures[:, :, row])
    return keys
