"""Test the array helpers against pure Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from neolake.llm.arrays import SortedHashIndex
from neolake.llm.parcels import pack_by_label, unpack_records
from neolake.llm.tasks import slice_by_bytes
from neolake.llm.words import Words
from tests.llm.corpus import split_words

TEXTS = st.lists(
    st.none() | st.text("aB\x00é\U0001f6f0 \t\n\x0b\x0c\r\x1c\u00a0|", max_size=90),
    min_size=1,
)
INTEGERS = st.integers(-(2**63), 2**63 - 2)

no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(TEXTS)
def test_tokenization_matches_regex_and_hashes_map_one_to_one_to_words(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.strings().to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_hash_depends_on_every_byte_of_long_words():
    variants = [
        "a" * i + "b" + "a" * (size - i - 1)
        for size in (8, 9, 64, 65, 200)
        for i in range(size)
    ]
    assert len(set(Words(pa.array(variants)).hashes().tolist())) == len(variants)


def test_normalization_handles_unicode_case_and_punctuation():
    words = Words.folded(pa.array(["«ÉTÉ»—Привет, don't 42!"]))
    assert words.strings().to_pylist() == ["été", "привет", "don", "t", "42"]


@no_deadline
@given(TEXTS)
def test_slices_cover_all_texts_once(texts):
    assert [
        text
        for part in slice_by_bytes(pa.array(texts, pa.string()), 50)
        for text in texts[part]
    ] == texts


@no_deadline
@given(st.lists(st.tuples(INTEGERS, st.integers(0, 300))))
def test_packed_records_round_trip(rows):
    records = np.array(rows, np.int64).reshape(-1, 2).T
    for label, payload in pack_by_label(records, records[1]).items():
        assert list(zip(*unpack_records([payload], 2).tolist())) == [
            row for row in rows if row[1] == label
        ]


@no_deadline
@given(st.sets(INTEGERS), st.lists(INTEGERS))
def test_sorted_hash_index_handles_any_key_distribution(keys, probes):
    sorted_keys = sorted(keys)
    actual = SortedHashIndex(np.array(sorted_keys, np.int64)).find(
        np.array(sorted_keys + probes, np.int64)
    )
    assert actual.tolist() == [
        sorted_keys.index(key) if key in keys else -1 for key in sorted_keys + probes
    ]
