"""Vectorized word tokenization and hashing on Arrow buffers, without allocating a Python object per word."""

from collections.abc import Sequence
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from neolake.llm.arrays import (
    HASH_MULTIPLIER,
    sizes_to_offsets,
    concat_ranges,
    splitmix64,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_NOT_SPACE = bytes(not bytes([code]).isspace() for code in range(256))
_ALPHANUMERIC = bytes(code >= 0x80 or bytes([code]).isalnum() for code in range(256))
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
).view(np.int64)
_LONG_WORD_BYTES = 64


class Words:
    """The words in a batch of texts, indexed consecutively across the batch. Null texts have no words.

    ``data`` holds the concatenated bytes with a space after each text, and ``byte_offsets`` the start of each text.
    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has ``counts[t]`` words, starting at index ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes = _NOT_SPACE):
        padded = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        self.byte_offsets = sizes_to_offsets(pc.binary_length(padded).to_numpy())
        self.data = padded.buffers()[2][: self.byte_offsets[-1]].to_pybytes()
        self.in_word = self.classify_bytes(word_bytes).view(bool)
        self.starts, self.ends = (
            np.flatnonzero(np.diff(self.in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    @classmethod
    def lowered(cls, texts: pa.Array) -> Self:
        """Lowercase ASCII letters and tokenize on whitespace."""
        return cls(pc.ascii_lower(texts))

    @classmethod
    def folded(cls, texts: pa.Array) -> Self:
        """Tokenize into lowercase Unicode alphanumeric runs, for case- and punctuation-insensitive matching."""
        return cls(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
            ),
            _ALPHANUMERIC,
        )

    def __len__(self) -> int:
        return len(self.starts)

    def classify_bytes(self, table: bytes) -> np.ndarray:
        """Map each byte to its class using a 256-entry lookup table."""
        return np.frombuffer(self.data.translate(table), np.uint8)

    def are_symbols(self) -> np.ndarray:
        """Return a mask of the words that consist only of ASCII punctuation."""
        return ~np.logical_or.reduceat(
            self.classify_bytes(_ALPHANUMERIC).view(bool), self.starts
        )

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        word_data = np.frombuffer(self.data, np.uint8)[self.in_word]
        offsets = sizes_to_offsets(self.ends - self.starts).astype(np.int32)
        return pa.StringArray.from_buffers(
            len(self), pa.py_buffer(offsets), pa.py_buffer(word_data)
        )

    def hashes(self) -> np.ndarray:
        """Hash all bytes of each word, reading them in 8-byte blocks."""
        blocks = np.ndarray(len(self.data), "<i8", self.data + bytes(8), strides=(1,))
        sizes = self.ends - self.starts
        hashes = splitmix64(
            (blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
            + sizes * HASH_MULTIPLIER
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = sizes[pending] - offset
            block = (
                blocks[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = splitmix64(hashes[pending] + block)
            pending = pending[remaining_bytes > 8]
        hashes[pending] = hash_slices(
            self.data, self.starts[pending], self.ends[pending]
        )
        return hashes

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each sliding window of ``size`` words within a text."""
        n_windows = np.maximum(self.counts - size + 1, 0)
        return np.repeat(np.arange(len(n_windows)), n_windows), concat_ranges(
            self.offsets[:-1], n_windows
        )


def window_hashes(hashes: np.ndarray, relative_offsets: Sequence[int]) -> np.ndarray:
    """Combine the hashes at ``relative_offsets`` from each position into one hash, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(max(relative_offsets), np.int64)])
    combined = np.zeros(len(hashes), np.int64)
    for offset in relative_offsets:
        combined *= HASH_MULTIPLIER
        combined += padded[offset : offset + len(hashes)]
    return splitmix64(combined)


def hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the XXH3 digest of each slice of ``data``."""
    view = memoryview(data)
    digests = [
        xxhash.xxh3_64_intdigest(view[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(digests, np.uint64).view(np.int64)
