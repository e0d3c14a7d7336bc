"""Tests for SimHash near-duplicate grouping, checked against brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from reviewloom.llm.bit_slices import link_within_buckets
from reviewloom.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicates,
)
from tests.helpers import table
from tests.llm.corpora import (
    ascii_lower,
    assert_colliding_columns_preserved,
    make_corpus,
    edge_case_texts,
    generate_text,
    split,
    with_colliding_columns,
)


def reference_fingerprint(text):
    words = split(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def brute_force_groups(fingerprints, radius=3):
    return reference_connected_components(
        fingerprints,
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if a < b and (a ^ b).bit_count() <= radius
        ],
    )


def generate_clustered_fingerprints(rng, num_clusters, samples_per_cluster, flip_limit):
    fingerprints = set()
    for centre in (rng.getrandbits(64) for _ in range(num_clusters)):
        flippable_bits = rng.sample(range(64), 30)
        fingerprints |= {
            centre
            ^ sum(
                1 << bit
                for bit in rng.sample(flippable_bits, rng.randrange(flip_limit))
            )
            for _ in range(samples_per_cluster)
        }
    return sorted(fingerprints)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8])
def test_bit_sliced_grouping_matches_brute_force_hamming_distance(radius):
    rng = random.Random(radius)
    buckets = [
        generate_clustered_fingerprints(rng, 2, num_samples, 2 * radius + 3)
        for num_samples in (1, 2, 32, 33, 150, 5)
    ]
    fingerprints = np.array(sum(buckets, []), np.uint64)
    offsets = np.cumsum([0, *map(len, buckets)])
    expected = [
        component_id
        for bucket in buckets
        for component_id in brute_force_groups(bucket, radius).values()
    ]
    assert (
        fingerprints[link_within_buckets(fingerprints, offsets, radius)].tolist()
        == expected
    )


def test_splitting_oversized_buckets_preserves_connected_components(spark, as_if_large):
    fingerprints = generate_clustered_fingerprints(random.Random(11), 3, 400, 12)
    signed_df = table(
        spark,
        "fingerprint long",
        [(value - (value >> 63 << 64),) for value in fingerprints],
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in link_fingerprints(signed_df, bucket_rows=60).collect()
    ]
    assert reference_connected_components(fingerprints, edges) == brute_force_groups(
        fingerprints
    )


def generate_near_duplicate_texts():
    rng, texts = random.Random(12), []
    for _ in range(8):
        words = generate_text(rng, 400).split()
        for _ in range(10):
            words[rng.randrange(400)] = "edited"
            texts.append(
                " ".join(words).upper() if rng.random() < 0.3 else "\n".join(words)
            )
    return [
        *zip(rng.sample(range(100, 999), len(texts)), texts),
        *edge_case_texts(),
        (None, "only without an id"),
    ]


def expected_components(texts):
    fingerprints = [reference_fingerprint(text) for _, text in texts]
    groups = brute_force_groups(set(fingerprints))
    ids_by_group = {}
    for (doc_id, _), fingerprint in zip(texts, fingerprints):
        ids_by_group.setdefault(groups[fingerprint], set()).add(doc_id)
    return [
        (
            doc_id,
            fingerprint,
            min(ids_by_group[groups[fingerprint]] - {None}, default=None),
        )
        for (doc_id, _), fingerprint in zip(texts, fingerprints)
    ]


def test_groups_match_brute_force(spark, as_if_large):
    rows = find_near_duplicates(
        with_colliding_columns(make_corpus(spark, generate_near_duplicate_texts()))
    ).collect()
    expected = expected_components(generate_near_duplicate_texts())
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    ) == Counter(expected)
    assert len({component_id for _, _, component_id in expected}) < len(
        {fingerprint for _, fingerprint, _ in expected}
    )


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = with_colliding_columns(
        make_corpus(spark, generate_near_duplicate_texts())
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    rows = deduplicated_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        {row[2] for row in expected_components(generate_near_duplicate_texts())}
    )
    assert deduplicated_df.columns == docs_df.columns
    assert_colliding_columns_preserved(rows)


def test_empty_corpus(spark):
    assert drop_near_duplicates(make_corpus(spark, [])).collect() == []
