"""Test set similarity, clustering and frequent itemsets against brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from reviewloom.operators import similarity
from reviewloom.operators.components import connected_components
from reviewloom.operators.itemsets import (
    frequent_itemsets,
    explode_and_repartition_items,
    explode_items,
)
from reviewloom.operators.similarity import (
    LARGE_BUCKET_SIZE,
    similar_pairs,
    similarity_clusters,
)
from tests.helpers import assert_rows, table

BASKETS_SCHEMA = "id int, items array<string>"


def generate_near_duplicate_sets(count, seed):
    """Generate sets of 1 to about 30 items, mostly by changing a few items of an earlier set."""
    rng = random.Random(seed)
    items = [f"i{i}" for i in range(45)]
    sets = [set(rng.sample(items, size)) for size in (1, 2, 4, 5, 9, 10, 20, 30)]
    while len(sets) < count:
        sets.append(
            rng.choice(sets) ^ set(rng.sample(items, rng.choice([0, 1, 1, 2, 3])))
            or {"i0"}
        )
    return sets


def brute_force_similar_pairs(sets, threshold):
    return [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if Fraction(len(a & b), len(a | b)) >= Fraction(str(threshold))
    ]


def reference_connected_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]


@pytest.mark.parametrize(
    ("threshold", "crowd_size"),
    [
        (0.8, LARGE_BUCKET_SIZE),
        (0.8, 3),
        (0.55, LARGE_BUCKET_SIZE),
        (1, LARGE_BUCKET_SIZE),
    ],
)
def test_similar_pairs_match_brute_force(spark, threshold, crowd_size):
    sets = generate_near_duplicate_sets(200, seed=1)
    df = table(spark, BASKETS_SCHEMA, enumerate(map(list, sets)))
    assert_rows(
        similar_pairs(df, threshold, crowd_size),
        brute_force_similar_pairs(sets, threshold),
    )


@pytest.mark.parametrize("long_size", [0, 9, 20])
def test_long_sets_are_compared_with_long_and_short_sets(spark, monkeypatch, long_size):
    monkeypatch.setattr(similarity, "LONG_SIZE", long_size)
    sets = generate_near_duplicate_sets(200, seed=3)
    assert_rows(
        similar_pairs(table(spark, BASKETS_SCHEMA, enumerate(map(list, sets))), 0.8),
        brute_force_similar_pairs(sets, 0.8),
    )


def test_similar_pairs_rejects_unsupported_threshold(spark):
    with pytest.raises(ValueError, match="above 0.5"):
        similar_pairs(table(spark, BASKETS_SCHEMA, []), 0.5)


@pytest.mark.parametrize(
    "crowd_size", [LARGE_BUCKET_SIZE, 3], ids=["all candidates", "through pivots"]
)
def test_similarity_clusters_match_brute_force(spark, crowd_size):
    sets = generate_near_duplicate_sets(200, seed=2)
    scopes = [{i % 2} if i % 10 else {0, 1} for i in range(len(sets))]
    records = [
        (i, list(items), scope) for i, items in enumerate(sets) for scope in scopes[i]
    ]
    edges = [
        (i, j)
        for i, j, _, _ in brute_force_similar_pairs(sets, 0.8)
        if scopes[i] & scopes[j]
    ]
    clusters_df = similarity_clusters(
        table(spark, f"{BASKETS_SCHEMA}, scope int", records), 0.8, crowd_size
    )
    assert_rows(clusters_df, reference_connected_components(edges))


def test_connected_components_handles_long_chain_star_and_cycles(spark):
    chain = random.Random(4).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((900, leaf) for leaf in range(500, 800))]
    edges += [(1000, 1000), (1002, 1001), (1001, 1002)]
    assert_rows(
        connected_components(table(spark, "a int, b int", edges)),
        reference_connected_components(edges),
    )


def test_large_basket_pairs_are_distributed_across_partitions(spark):
    items = [f"i{i:03d}" for i in range(321)]
    pairs_df = explode_items(
        explode_and_repartition_items(
            table(spark, BASKETS_SCHEMA, [(1, items), (2, ["alone"])]), "a"
        ),
        "b",
    ).select("a", "b")
    assert_rows(pairs_df, combinations(items, 2))
    assert pairs_df.select(F.spark_partition_id()).distinct().count() > 2


def test_frequent_itemsets(spark):
    sets = [
        items for items in generate_near_duplicate_sets(150, seed=5) if len(items) < 16
    ]
    counts = Counter(
        subset
        for items in sets
        for size in (2, 3, 4)
        for subset in combinations(sorted(items), size)
    )
    expected = [(list(subset), count) for subset, count in counts.items() if count >= 6]
    assert {len(subset) for subset, _ in expected} == {2, 3, 4}
    assert_rows(
        frequent_itemsets(
            table(spark, BASKETS_SCHEMA, enumerate(map(list, sets))), 6, 4
        ),
        expected,
    )
