"""Maximum inner product search using branch and bound over a ball tree.

Scores within a node are bounded above by `query . centre + |query| * radius` (Ram and Gray, "Maximum inner-product
search using cone trees", 2012). Vectors hold integers, so scores are exact and only the bounds are floating-point.
"""

import heapq
import itertools
from typing import NamedTuple

import numpy as np

LOWEST_SCORE = np.iinfo(np.int64).min
HIGHEST_SCORE = np.iinfo(np.int64).max
MAX_ID = np.iinfo(np.int64).max

# Radius padding, relative to `radius + |centre|`. It is much larger than the rounding error of a bound.
_TOLERANCE = 1e-9


class BallNode(NamedTuple):
    """A ball tree node. The vectors indexed by `rows` lie within `radius` of `centre`."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    smallest_id: int
    children: tuple


class TopKCandidates:
    """The top `k` candidates per query, best first. The last one is the threshold a new candidate must beat.

    Slots are initialized with the threshold from other shards; `found` marks those since filled by a candidate.
    """

    def __init__(self, threshold_scores: np.ndarray, threshold_ids: np.ndarray, k: int):
        self.scores, self.ids = (
            np.repeat(values[:, None], k, axis=1)
            for values in (threshold_scores, threshold_ids)
        )
        self.found = np.zeros(self.ids.shape, bool)

    def could_enter(
        self, query_indices: np.ndarray, bounds: np.ndarray, smallest_id: int
    ) -> np.ndarray:
        threshold = self.scores[query_indices, -1].astype(float)
        return bounds >= np.where(
            smallest_id < self.ids[query_indices, -1], threshold, threshold + 1
        )

    def offer(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge candidates into the top k, given one row of scores per query. `LOWEST_SCORE` means no candidate."""
        can_improve = (scores >= self.scores[query_indices, -1:]).any(axis=1)
        query_indices, scores = query_indices[can_improve], scores[can_improve]
        candidates = scores, np.broadcast_to(ids, scores.shape), scores > LOWEST_SCORE
        state_arrays = self.scores, self.ids, self.found
        merged = [
            np.hstack([array[query_indices], new])
            for array, new in zip(state_arrays, candidates)
        ]
        top_indices = np.lexsort((merged[1], ~merged[0]))[:, : self.ids.shape[1]]
        for array, values in zip(state_arrays, merged):
            array[query_indices] = np.take_along_axis(values, top_indices, axis=1)


class BallTree:
    """An index over one shard's `vectors`, which are the rows of an integer matrix."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = 128):
        self._ids = ids
        self._vectors = vectors
        self._points = vectors.astype(float)
        self._leaf_size = leaf_size
        self._root = self._build(np.arange(len(ids)))

    def search(
        self,
        queries: np.ndarray,
        top_k: TopKCandidates,
        query_ids: np.ndarray | None = None,
    ) -> int:
        """Update `top_k` with this shard's vectors and return the number of inner products computed.

        Nodes are visited best-first from a priority queue ordered by upper bound, each with its active queries. When a
        node is popped, queries whose threshold it can no longer beat are pruned. Pass `query_ids` to exclude
        self-matches.
        """
        points = queries.astype(float)
        norms = np.linalg.norm(points, axis=1)
        tie_breaker = itertools.count()
        n_products = 0
        heap = [
            (
                0.0,
                next(tie_breaker),
                self._root,
                np.arange(len(queries)),
                np.full(len(queries), np.inf),
            )
        ]
        while heap:
            _, _, node, query_indices, bounds = heapq.heappop(heap)
            query_indices = query_indices[
                top_k.could_enter(query_indices, bounds, node.smallest_id)
            ]
            if not len(query_indices):
                continue
            for child in node.children:
                bounds = (
                    points[query_indices] @ child.centre
                    + norms[query_indices] * child.radius
                )
                heapq.heappush(
                    heap,
                    (-bounds.max(), next(tie_breaker), child, query_indices, bounds),
                )
            if not node.children:
                scores = inner_products(
                    queries[query_indices], self._vectors[node.rows]
                )
                ids = self._ids[node.rows]
                if query_ids is not None:
                    scores[query_ids[query_indices, None] == ids] = LOWEST_SCORE
                top_k.offer(query_indices, scores, ids)
                n_products += scores.size
        return n_products

    def _build(self, rows: np.ndarray) -> BallNode:
        """Build a subtree by splitting at the median along the axis between two distant points, breaking ties by id."""
        points = self._points[rows]
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        children = ()
        if len(rows) > self._leaf_size:
            pivot_a = points[distances.argmax()]
            pivot_b = points[np.linalg.norm(points - pivot_a, axis=1).argmax()]
            sorted_rows = rows[
                np.lexsort((self._ids[rows], points @ (pivot_b - pivot_a)))
            ]
            children = tuple(map(self._build, np.array_split(sorted_rows, 2)))
        radius = distances.max() + _TOLERANCE * (
            distances.max() + np.linalg.norm(centre)
        )
        return BallNode(centre, radius, rows, self._ids[rows].min(), children)


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact products of all rows with all rows. One beyond 64 bits counts as plus or minus `HIGHEST_SCORE`."""
    left_points = left.astype(float)
    right_points = right.astype(float)
    if (
        np.abs(left_points).max(initial=0)
        * np.abs(right_points).max(initial=0)
        * left.shape[1]
        < 2**53
    ):
        return (left_points @ right_points.T).astype(np.int64)
    return np.clip(
        left.astype(object) @ right.astype(object).T, -HIGHEST_SCORE, HIGHEST_SCORE
    ).astype(np.int64)
