"""Exact reranking of candidate vectors by inner product within a single task."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from reviewloom.llm.arrays import concat_ranges, find_run_boundaries

_ROWS_PER_PRODUCT = 256


def as_matrix(rows: pa.Table | pa.RecordBatch, dim: int) -> np.ndarray:
    """Return the embeddings as a float64 matrix, zero-padded to `dim` columns."""
    embeddings = pa.chunked_array(rows["embedding"]).combine_chunks()
    matrix = np.zeros((len(embeddings), dim))
    matrix[np.arange(dim) < embeddings.value_lengths().to_numpy()[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix


def top_k_matches(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.Table:
    """Return the top `k` distinct vector ids for each query, ranked by score."""
    order = np.lexsort((vec_ids, query_ids))
    group_starts = find_run_boundaries(query_ids[order], vec_ids[order])[:-1]
    query_ids = query_ids[order[group_starts]]
    vec_ids = vec_ids[order[group_starts]]
    scores = np.fmax.reduceat(scores[order], group_starts)
    order = np.lexsort((-scores, query_ids))
    sizes = np.diff(find_run_boundaries(query_ids))
    ranks = concat_ranges(np.ones_like(sizes), sizes).astype(np.int32)
    order = order[ranks <= k]
    ranks = ranks[ranks <= k]
    return pa.table(
        {
            "query_id": query_ids[order],
            "rank": ranks,
            "vec_id": vec_ids[order],
            "score": scores[order],
        }
    )


class _TopKAccumulator:
    """Tracks the running top-k matches by query index. `floors` holds the minimum score needed to enter each top k."""

    def __init__(self, n_queries: int, k: int) -> None:
        self.floors = np.full(n_queries, -np.inf)
        self._k, self._unmerged = k, 0
        self._found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]

    def add(
        self, query_idx: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Buffer new matches, merging them once the buffer exceeds `k` times the number of queries."""
        self._found.append((query_idx, vec_ids, scores))
        self._unmerged += len(scores)
        if self._unmerged > self._k * len(self.floors):
            self.merged()

    def merged(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge the buffered matches and return the query indices, vector ids and scores of the current top k."""
        top_k = top_k_matches(*map(np.concatenate, zip(*self._found)), self._k)
        query_idx, ranks, vec_ids, scores = (
            column.to_numpy() for column in top_k.columns
        )
        self.floors[query_idx[ranks == self._k]] = scores[ranks == self._k]
        self._found, self._unmerged = [(query_idx, vec_ids, scores)], 0
        return query_idx, vec_ids, scores


def _shortlist_candidates(
    left: np.ndarray,
    right: np.ndarray,
    query_ids: np.ndarray,
    vec_ids: np.ndarray,
    min_scores: np.ndarray,
    k: int,
) -> tuple[np.ndarray, ...]:
    """Return the index pairs that may reach `min_scores` and rank in this block's top `k`. `vec_ids` must be ascending.

    Rounding in a matrix product depends on a pair's position, so it is only used as a prefilter, with a tolerance.
    """
    not_self = query_ids[:, None] != vec_ids
    approx_scores = np.where(not_self, left @ right.T, -np.inf)
    id_starts = find_run_boundaries(vec_ids)[:-1]
    unset = min_scores == -np.inf
    if len(id_starts) > k:
        min_scores = min_scores.copy()
        min_scores[unset] = np.partition(
            np.fmax.reduceat(approx_scores[unset], id_starts, axis=1), -k, axis=1
        )[:, -k]
    tolerance = 1e-9 * np.abs(left).sum(axis=1) * np.abs(right).max()
    return np.nonzero(not_self & ~(approx_scores < (min_scores - tolerance)[:, None]))


def rerank(
    queries: pa.Table,
    candidates: pa.Table | pa.RecordBatch,
    candidate_groups: Iterable[tuple[np.ndarray, np.ndarray]],
    dim: int,
    k: int,
) -> pa.Table:
    """Return each query's top `k` candidates, excluding self-matches, as `query_id`, `vec_ids` and `scores`.

    Each group pairs query indices with the candidate indices to compare them against. Scores are summed one dimension
    at a time, so a pair gets exactly the same score in any group.
    """
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = candidates["vec_id"].to_numpy()
    query_matrix = as_matrix(queries, dim)
    candidate_matrix = as_matrix(candidates, dim)
    top_k = _TopKAccumulator(len(queries), k)
    for query_idx, candidate_idx in candidate_groups:
        candidate_idx = candidate_idx[np.argsort(vec_ids[candidate_idx])]
        for start in range(
            0, len(candidate_idx) if len(query_idx) else 0, _ROWS_PER_PRODUCT
        ):
            block = candidate_idx[start : start + _ROWS_PER_PRODUCT]
            left = query_matrix[query_idx]
            right = candidate_matrix[block]
            i, j = _shortlist_candidates(
                left,
                right,
                query_ids[query_idx],
                vec_ids[block],
                top_k.floors[query_idx],
                k,
            )
            scores = np.zeros(len(i))
            for query_coords, candidate_coords in zip(left.T, right.T):
                scores += query_coords[i] * candidate_coords[j]
            top_k.add(query_idx[i], vec_ids[block[j]], scores)
    positions, matched_ids, scores = top_k.merged()
    bounds = find_run_boundaries(positions).astype(np.int32)
    list_columns = [
        pa.ListArray.from_arrays(bounds, values) for values in (matched_ids, scores)
    ]
    return pa.table(
        [query_ids[positions[bounds[:-1]]], *list_columns],
        ["query_id", "vec_ids", "scores"],
    )
