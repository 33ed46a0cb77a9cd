"""NumPy helpers for hashes and ragged arrays. Hashes are ``int64`` (Spark's ``bigint``) and wrap on overflow."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier for polynomial hashes: 2^64 divided by the golden ratio, as a signed integer.
HASH_MULTIPLIER = np.int64(-0x61C8864680B583EB)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map 64-bit integers one-to-one to well-mixed hashes using the SplitMix64 output function."""
    bits = (values.astype(np.int64, copy=False) + HASH_MULTIPLIER).view(np.uint64)
    bits ^= bits >> 30
    bits *= np.uint64(0xBF58476D1CE4E5B9)
    bits ^= bits >> 27
    bits *= np.uint64(0x94D049BB133111EB)
    bits ^= bits >> 31
    return bits.view(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the 64-bit sum of each segment, or 0 for empty segments."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def covered(starts: np.ndarray, sizes: np.ndarray | int, length: int) -> np.ndarray:
    """Return a boolean mask of size ``length`` marking the positions inside any range. Ranges may overlap."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        starts + sizes, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def is_in(values: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Check whether each value is in ``members``. This is several times faster than ``np.isin`` on hashes."""
    return pc.is_in(values, value_set=pa.array(members)).to_numpy(zero_copy_only=False)


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Check whether each value occurs more than once."""
    sorted_values = np.sort(values)
    return is_in(values, sorted_values[1:][sorted_values[1:] == sorted_values[:-1]])


class SortedHashIndex:
    """Index over sorted, distinct hashes. They are uniformly distributed, so searches start from the leading bits."""

    def __init__(self, sorted_hashes: np.ndarray):
        self._hashes = np.append(sorted_hashes, np.iinfo(np.int64).max)
        self._bits = len(self._hashes).bit_length()
        bucket_sizes = np.zeros((1 << self._bits) + 1, np.int32)
        np.add.at(bucket_sizes[1:], self._leading_bits(self._hashes), np.int32(1))
        self._directory = np.cumsum(bucket_sizes, out=bucket_sizes)

    def __reduce__(self) -> tuple:
        """Serialize only the hashes, since tasks can rebuild the bucket directory cheaply."""
        return type(self), (self._hashes[:-1],)

    def _leading_bits(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 64 - self._bits) + (1 << self._bits - 1)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's index, or -1 if absent, so callers can append a default to their array of values."""
        positions = self._directory[self._leading_bits(hashes)].astype(np.int64)
        pending = np.flatnonzero(self._hashes[positions] < hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._hashes[positions[pending]] < hashes[pending]]
        return np.where(self._hashes[positions] == hashes, positions, -1)
