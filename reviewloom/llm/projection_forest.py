"""A random projection forest for maximum inner product search (Dasgupta and Freund, 2008).

Vectors are augmented with one coordinate that equalises their norms, and queries with a zero, which reduces maximum
inner product search to nearest neighbour search (Bachrach et al., 2014). Each tree level has one random direction, and
each node splits at its median projection. A tree thus stores about one number per node, and routing is a matrix product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from reviewloom.llm.arrays import find_run_boundaries

_MIN_ROWS_FOR_MEDIAN = 8


def _lift_to_unit_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack(
        (scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0)))
    )


@dataclass(frozen=True)
class ProjectionForest:
    """Directions indexed by (tree, level, dim) and thresholds by (tree, node). Node n has children 2n and 2n + 1."""

    radius: float
    directions: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, radius: float, trees: int, depth: int, seed: int
    ) -> ProjectionForest:
        """Fit the forest on a sample of vectors whose norms are at most `radius`.

        Each direction is a random linear combination of the centred vectors, so it follows the variance of the data.
        Nodes with too few sample rows fall back to the median of the whole sample.
        """
        rng = np.random.default_rng(seed)
        lifted = _lift_to_unit_sphere(sample, radius)
        dim = lifted.shape[1]
        directions = np.empty((trees, depth, dim))
        thresholds = np.zeros((trees, 1 << depth))
        for tree_directions, tree_thresholds in zip(directions, thresholds):
            raw_directions = rng.standard_normal((depth, len(lifted))) @ (
                lifted - lifted.mean(axis=0)
            )
            for start in range(0, depth, dim):
                tree_directions[start : start + dim] = np.linalg.qr(
                    raw_directions[start : start + dim].T
                ).Q.T
            nodes = np.ones(len(lifted), np.int64)
            for level, projections in enumerate(tree_directions @ lifted.T):
                tree_thresholds[1 << level : 2 << level] = np.median(projections)
                order = np.lexsort((projections, nodes))
                bounds = find_run_boundaries(nodes[order])
                mids = ((bounds[:-1] + bounds[1:]) // 2)[
                    np.diff(bounds) >= _MIN_ROWS_FOR_MEDIAN
                ]
                tree_thresholds[nodes[order[mids]]] = (
                    projections[order[mids - 1]] + projections[order[mids]]
                ) / 2
                nodes = 2 * nodes + (projections > tree_thresholds[nodes])
        return cls(radius, directions, thresholds)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id in each tree. Leaf ids are unique across the forest."""
        n_trees, n_leaves = self.thresholds.shape
        lifted = _lift_to_unit_sphere(vectors, self.radius)
        nodes = np.ones((len(vectors), n_trees), np.int64)
        for level_directions in self.directions.transpose(1, 2, 0):
            nodes = 2 * nodes + (
                lifted @ level_directions > self.thresholds[np.arange(n_trees), nodes]
            )
        return nodes + n_leaves * np.arange(-1, n_trees - 1)

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-first order for the query.

        The trees share one priority queue of unexplored branches. A branch's cost is the sum of squared distances from
        the query to the hyperplanes crossed to reach it, so the search favours the trees that best fit the query.
        """
        n_trees, n_leaves = self.thresholds.shape
        projections = (
            self.directions[:, :, :-1] @ (query / np.hypot.reduce(query, initial=0.0))
        ).tolist()
        queue = [(0.0, tree, 1) for tree in range(n_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < n_leaves:
                margin = projections[tree][
                    node.bit_length() - 1
                ] - self.thresholds.item(tree, node)
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield node + n_leaves * (tree - 1)
