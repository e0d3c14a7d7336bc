"""Test the array helpers against pure Python equivalents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewloom.llm.arrays import SortedKeys, group_hashes
from reviewloom.llm.texts import TokenizedTexts, iter_chunks, hash_strings

HASHES = st.lists(
    st.integers(0, 40) | st.integers(2**64 - 3, 2**64 - 1) | st.integers(0, 2**64 - 1)
)


@settings(deadline=None)
@given(HASHES)
def test_grouping_is_a_stable_sort(values):
    groups = group_hashes(np.array(values, np.uint64))
    assert groups.order.tolist() == sorted(range(len(values)), key=values.__getitem__)
    assert groups.spread(groups.keys).tolist() == values
    assert groups.sum(np.ones(len(values), int)).tolist() == [
        values.count(key) for key in sorted(set(values))
    ]


@settings(deadline=None)
@given(HASHES, HASHES)
def test_find_returns_key_index_or_minus_one(keys, extra_probes):
    keys = sorted(set(keys))
    indices = SortedKeys(np.array(keys, np.uint64)).find(
        np.array(keys + extra_probes, np.uint64)
    )
    assert indices.tolist() == [
        keys.index(probe) if probe in keys else -1 for probe in keys + extra_probes
    ]


def test_word_hashes_are_independent_of_position():
    words = TokenizedTexts(["Été, 42 fois", "", "l'été"])
    assert words.counts.tolist() == [2, 0, 2]
    assert (
        words.hashes(words.starts, words.stops).tolist()
        == hash_strings(["été", "fois", "l", "été"]).tolist()
    )


def test_chunking_does_not_split_texts():
    texts = ["a" * 500, None, "b", "c" * 100, "d" * 100]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": texts})], limit=200)
    ]
    assert len(chunks) > 2 and sum(chunks, []) == texts
