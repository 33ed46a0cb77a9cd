"""Test sorting and packing of n-gram keys, which need many bits when the vocabulary is large."""

import numpy as np
import pytest

from neolake.llm.ngram_counts import _stable_argsort
from neolake.llm.parcels import pack_by_label, unpack_records


@pytest.mark.parametrize("bits", [1, 40, 54, 55, 63])
def test_argsort_is_stable_for_any_key_width(bits):
    rng = np.random.default_rng(bits)
    keys = rng.choice(rng.integers(1 << bits, size=300), 1000)
    assert _stable_argsort(keys).tolist() == np.argsort(keys, kind="stable").tolist()


@pytest.mark.parametrize("n_records", [0, 1, 5, 400_000])
def test_sorted_unsorted_and_constant_fields_round_trip(n_records):
    rng = np.random.default_rng(n_records)
    wide_keys = rng.integers(-(1 << 63), 1 << 63, n_records)
    labels = rng.integers(3, size=n_records)
    fields = [
        wide_keys,
        np.sort(wide_keys),
        wide_keys % 3,
        labels,
        np.broadcast_to(-7, n_records),
    ]
    payloads = pack_by_label(fields, labels, smooth=False)
    assert list(payloads) == np.unique(labels).tolist()
    for label, payload in payloads.items():
        assert np.array_equal(
            unpack_records([payload], len(fields)), np.stack(fields)[:, labels == label]
        )
