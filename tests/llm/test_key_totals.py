"""Test that multi-level aggregation matches direct counts regardless of the number of levels."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow.compute as pc
import pytest

from reviewloom.llm.arrays import combine_hashes
from reviewloom.llm.key_totals import read_totals, aggregate_key_counts


@pytest.mark.parametrize("fan_in", [4, 100])
def test_each_chunk_receives_global_totals_for_its_keys(spark, fan_in):
    rng = np.random.default_rng(2)
    count_dtype = np.dtype(np.uint64)
    keys = [
        np.unique(combine_hashes(rng.zipf(1.3, size).astype(np.uint64), 0))
        for size in range(0, 400, 10)
    ]
    counts = [rng.integers(0, 3, len(chunk_keys)) << 31 for chunk_keys in keys]
    expected = sum((Counter(dict(zip(*pair))) for pair in zip(keys, counts)), Counter())

    def get_chunk_counts(row):
        return keys[row["chunk"][0].as_py()], counts[row["chunk"][0].as_py()]

    result = aggregate_key_counts(
        spark.range(len(keys)).toDF("chunk"), get_chunk_counts, 23, count_dtype, fan_in
    ).toArrow()
    for chunk_id, chunk_keys in enumerate(keys):
        totals = read_totals(result.filter(pc.field("sender") == chunk_id), count_dtype)
        assert totals.tolist() == [expected[key] for key in chunk_keys]
    assert pc.sum(result["distinct_keys"]).as_py() == len(expected)
    assert max(Counter(result["shard"].to_pylist()).values()) <= 3 * fan_in
