"""M-tree construction (Ciaccia, Patella and Zezula, 1997) and best-first maximum inner product search.

The inner product is not a metric, so each vector is augmented with an extra component that places it on a sphere, and
queries are padded with zero. Maximising the inner product then minimises Euclidean distance (Bachrach et al., 2014).
"""

from collections import deque
from typing import NamedTuple

import numpy as np

_LEAF = -1
_FAN_OUT = 32
_NO_SCORE = np.iinfo(np.int64).min + 1

# Bounds are widened by this fraction of the largest norm to allow for floating-point error in distances.
_ROUNDING_TOLERANCE = 1e-6


class Page(NamedTuple):
    """An M-tree node. Entry n of an internal page routes to page `first_child + n` and stores its covering radius."""

    first_child: int
    ids: np.ndarray
    vectors: np.ndarray
    lifts: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray


def build_pages(ids: np.ndarray, vectors: np.ndarray, page_capacity: int) -> list[Page]:
    """Bulk-load an M-tree top-down from integer vectors. The first page is the root."""
    squared_norms = np.square(vectors, dtype=float).sum(axis=1)
    points = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    pages = []
    queue = deque([(None, np.arange(len(ids)))])
    while queue:
        parent, members = queue.popleft()
        first_child, entries, radii = _LEAF, members, np.zeros(len(members))
        if len(members) > page_capacity:
            groups = [
                members[group]
                for group in _partition_points(
                    points[members], -(-2 * len(members) // page_capacity)
                )
            ]
            entries = np.array(
                [
                    group[_distances(points[group], points[group].mean(0)).argmin()]
                    for group in groups
                ]
            )
            radii = np.array(
                [
                    _distances(points[group], points[entry]).max()
                    for entry, group in zip(entries, groups)
                ]
            )
            first_child = len(pages) + len(queue) + 1
            queue.extend(zip(entries, groups))
        parent_distances = (
            np.zeros(len(entries))
            if parent is None
            else _distances(points[entries], points[parent])
        )
        pages.append(
            Page(
                first_child,
                ids[entries],
                vectors[entries],
                points[entries, -1],
                parent_distances,
                radii,
            )
        )
    return pages


def _partition_points(points: np.ndarray, num_partitions: int) -> list[np.ndarray]:
    """Partition points around farthest-first pivots. Split evenly if duplicates or outliers cause heavy skew."""
    num_partitions = min(num_partitions, _FAN_OUT, len(points))
    min_distances = _distances(points, points[0])
    assignments = np.zeros(len(points), int)
    for partition_id in range(1, num_partitions):
        distances = _distances(points, points[min_distances.argmax()])
        assignments[distances < min_distances] = partition_id
        min_distances = np.minimum(min_distances, distances)
    if np.bincount(assignments).max() > 0.9 * len(points):
        return np.array_split(np.lexsort((min_distances, assignments)), num_partitions)
    return [
        np.flatnonzero(assignments == partition_id)
        for partition_id in np.unique(assignments)
    ]


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    deltas = points - centre
    return np.sqrt(np.einsum("ij,ij->i", deltas, deltas))


class TopKSearch:
    """Top-`k` search of a tree for a batch of queries, excluding entries with the query's own id.

    Each query has a priority queue of pages, ordered by the distance lower bound from each page's covering radius. In
    each iteration, queries pop their best pages, and reads of the same page are batched.
    """

    def __init__(
        self, pages: list[Page], query_ids: np.ndarray, queries: np.ndarray, k: int
    ):
        self._pages = pages
        self._query_ids = query_ids
        self._k = k
        squared_radius = (
            np.square(pages[0].vectors[0], dtype=float).sum() + pages[0].lifts[0] ** 2
        )
        squared_norms = np.square(queries, dtype=float).sum(axis=1)
        max_score = np.sqrt(squared_norms.max() * squared_radius) * (
            1 + _ROUNDING_TOLERANCE
        )
        if max_score >= 2**63:
            raise OverflowError(
                "The vectors are so long that their inner products may not fit 64 bits"
            )
        self._queries = queries.astype(float if max_score < 2**53 else np.int64)
        self._squares = squared_norms + squared_radius
        self._bounds = np.full((len(queries), len(pages)), np.inf)
        self._to_parent = np.zeros(self._bounds.shape)
        self._reach = np.full(len(queries), np.inf)
        self._scores = np.full((len(queries), k), _NO_SCORE)
        self._ids = np.zeros((len(queries), k), np.int64)
        self.products_computed = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return the query row index, id and score of each result."""
        self._bounds[:, 0], iteration = 0, 0
        while np.isfinite(self._bounds).any():
            pages_per_query = min(int(1.5**iteration), len(self._pages))
            best_pages = np.argpartition(self._bounds, pages_per_query - 1, axis=1)[
                :, :pages_per_query
            ]
            query_rows, slots = np.nonzero(
                np.isfinite(np.take_along_axis(self._bounds, best_pages, axis=1))
            )
            requested_pages = best_pages[query_rows, slots]
            self._bounds[query_rows, requested_pages] = np.inf
            order = np.argsort(requested_pages, kind="stable")
            page_indices, group_starts = np.unique(
                requested_pages[order], return_index=True
            )
            for page_idx, queries in zip(
                page_indices, np.split(query_rows[order], group_starts[1:])
            ):
                self._read(page_idx, queries)
            self._bounds[self._bounds > self._reach[:, None]] = np.inf
            iteration += 1
        query_idx, rank = np.nonzero(self._scores != _NO_SCORE)
        return query_idx, self._ids[query_idx, rank], self._scores[query_idx, rank]

    def _read(self, page_idx: int, queries: np.ndarray) -> None:
        page = self._pages[page_idx]
        # Prune entries with the triangle inequality, reusing the known query-to-parent and entry-to-parent distances.
        lower_bounds = (
            np.abs(self._to_parent[queries, page_idx, None] - page.parent_distances)
            - page.radii
        )
        is_candidate = lower_bounds <= self._reach[queries, None]
        queries = queries[is_candidate.any(axis=1)]
        entries = np.flatnonzero(is_candidate.any(axis=0))
        scores = (self._queries[queries] @ page.vectors[entries].T).astype(np.int64)
        self.products_computed += scores.size
        if page.first_child == _LEAF:
            self._offer(queries, page.ids[entries], scores)
        else:
            children = np.ix_(queries, page.first_child + entries)
            self._to_parent[children] = distances = self._distance(
                queries[:, None], scores
            )
            self._bounds[children] = distances - page.radii[entries]

    def _offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        scores[self._query_ids[queries, None] == ids] = _NO_SCORE
        can_improve = (scores >= self._scores[queries, -1:]).any(axis=1)
        queries = queries[can_improve]
        scores = np.hstack([self._scores[queries], scores[can_improve]])
        ids = np.hstack([self._ids[queries], np.tile(ids, (len(queries), 1))])
        top_k = np.lexsort((ids, -scores))[:, : self._k]
        self._scores[queries], self._ids[queries] = (
            np.take_along_axis(arr, top_k, axis=1) for arr in (scores, ids)
        )
        full_rows = queries[self._scores[queries, -1] != _NO_SCORE]
        self._reach[full_rows] = self._distance(
            full_rows, self._scores[full_rows, -1]
        ) + _ROUNDING_TOLERANCE * np.sqrt(self._squares[full_rows])

    def _distance(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self._squares[queries] - 2.0 * scores, 0))
