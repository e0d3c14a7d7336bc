"""Test the projection forest's approximate nearest neighbour search against brute-force search."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from reviewloom.llm.neighbours import SearchSettings, find_nearest_neighbours
from reviewloom.llm.projection_forest import ProjectionForest
from reviewloom.llm.reranking import rerank
from tests.helpers import assert_rows, table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def exact_neighbours(vectors, query_id, k):
    scores = {
        vec_id: float((vectors[query_id] * vector).sum())
        for vec_id, vector in vectors.items()
        if vec_id != query_id
    }
    return sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k], scores


def measure_recall(rows, vectors, query_ids, k):
    """Return recall@k against brute-force search, also asserting that ranks and scores are correct."""
    matches_by_query, hits = defaultdict(list), 0
    for row in sorted(rows):
        matches_by_query[row.query_id].append(row)
    assert sorted(matches_by_query) == sorted(query_ids)
    for query_id, matches in matches_by_query.items():
        top_ids, scores = exact_neighbours(vectors, query_id, k)
        assert [row.rank for row in matches] == list(range(1, k + 1))
        assert matches == sorted(matches, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in matches] == pytest.approx(
            [scores[row.vec_id] for row in matches], rel=1e-12
        )
        hits += len(set(top_ids) & {row.vec_id for row in matches})
    return hits / (k * len(query_ids))


def test_traversal_visits_each_leaf_once_starting_with_query_leaves():
    vectors = np.random.default_rng(0).standard_normal((500, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = ProjectionForest.fit(vectors, 1.0, trees=3, depth=4, seed=0)
    visited = list(forest.visit(vectors[0]))
    assert (
        sorted(visited) == list(range(48))
        and visited[:3] == forest.leaves_of(vectors[:1])[0].tolist()
    )
    assert set(np.bincount(forest.leaves_of(vectors).ravel())) == {31, 32}


def test_reranking_is_exact_over_candidates_with_ties_and_duplicate_ids():
    rng = np.random.default_rng(1)
    ids = rng.integers(0, 900, 2000)
    matrix = rng.integers(-2, 3, (2000, 4)).astype(float)
    vectors = pa.table({"vec_id": ids, "embedding": matrix.tolist()})
    candidate_groups = np.split(np.arange(2000), [3, 10, 700, 760, 1500])
    blocks = [
        (np.flatnonzero(rng.random(30) < 0.6), candidates)
        for candidates in candidate_groups
    ]
    expected = []
    for query in range(30):
        candidate_rows = [
            row
            for queries, candidates in blocks
            if query in queries
            for row in candidates
            if ids[row] != ids[query]
        ]
        scores = dict(
            sorted((ids[row], matrix[query] @ matrix[row]) for row in candidate_rows)
        )
        if top_ids := sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:5]:
            expected.append(
                {
                    "query_id": ids[query],
                    "vec_ids": top_ids,
                    "scores": [scores[vec_id] for vec_id in top_ids],
                }
            )
    assert rerank(vectors[:30], vectors, blocks, 4, 5).to_pylist() == expected


@pytest.mark.parametrize("tile_rows", [30, 1000])
def test_recall_with_varied_norms_and_skew_for_tiles_below_and_above_leaf_size(
    spark, as_if_large, tile_rows
):
    rng = np.random.default_rng(14)
    matrix = rng.standard_normal((40, 16))[
        rng.integers(0, 40, 6000)
    ] + 0.3 * rng.standard_normal((6000, 16))
    matrix *= rng.uniform(0.8, 1.2, (6000, 1))
    matrix[::3] = matrix[0]
    vectors_df = table(spark, VECTORS_SCHEMA, list(enumerate(matrix.tolist())))
    settings = SearchSettings(
        trees=4, leaf_rows=64, sample_rows=1500, sample_queries=100, tile_rows=tile_rows
    )
    result = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 20 = 0"), 10, settings
    )
    assert (
        measure_recall(
            result.matches.collect(), dict(enumerate(matrix)), range(0, 6000, 20), 10
        )
        >= 0.9
    )
    assert result.recall >= settings.recall and result.candidates < 2000


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    records = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0]),
        (3, [2.0, 5.0]),
        (4, [-1.0, 0.0]),
        (4, [0.5, 1.0]),
    ]
    vectors_df = table(
        spark,
        VECTORS_SCHEMA,
        [*records, (None, [9.0, 9.0]), *enumerate(invalid_vectors, start=10)],
    )
    vectors_df = vectors_df.selectExpr(
        "*", "'mine' AS rank", "'mine' AS leaf", "'mine' AS score"
    )
    result = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id IS NULL OR vec_id = 1 OR vec_id >= 10"), 20
    )
    assert_rows(result.matches, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, 0.5)])


@pytest.mark.parametrize("records", [[], [(1, [1.0])]])
def test_returns_no_matches_without_candidates(spark, records):
    vectors_df = table(spark, VECTORS_SCHEMA, records)
    assert find_nearest_neighbours(vectors_df, vectors_df, 5).matches.collect() == []
