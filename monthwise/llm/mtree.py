"""An M-tree (Ciaccia et al., 1997) for maximum inner product search over one shard of integer vectors.

The inner product is not a metric, so each stored vector is augmented with a coordinate that brings its norm to the
maximum norm `R`, and each query `q` with a zero. Their squared distance is then `|q|^2 + R^2 - 2 <q, x>`, so the
nearest neighbours are the vectors with the largest inner products, and the triangle inequality applies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from monthwise.llm.arrays import concat_ranges, run_offsets

NO_CHILD = -1
_NO_SCORE = np.iinfo(np.int64).min
# Distances have rounding error, so bounds are widened by this fraction of the vector norm. Scores are exact.
_EPSILON = 1e-6


class MTreeEntries(NamedTuple):
    """The entries of all pages in an M-tree, as parallel arrays. Page 0 is the root.

    Each entry references a vector by `row` and stores its distance to the page's parent entry. A routing entry
    also has a `child` page, and a `radius` that covers every vector in its subtree.
    """

    page: np.ndarray
    row: np.ndarray
    parent_distance: np.ndarray
    radius: np.ndarray
    child: np.ndarray


def bulk_load(vectors: np.ndarray, page_size: int) -> MTreeEntries:
    """Build a tree top-down by sampling pivots and assigning each vector to the nearest one."""
    squared_norms = (vectors.astype(float) ** 2).sum(axis=1)
    points = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    rng = np.random.default_rng(0)
    pages = []
    queue = [(np.arange(len(points)), None)]
    for page, (rows, parent) in enumerate(queue):
        radii = np.zeros(len(rows))
        children = np.full(len(rows), NO_CHILD)
        if len(rows) > page_size:
            parts = _partition(
                points, rows, min(page_size, 2 * len(rows) // page_size), rng
            )
            rows = np.array(
                [
                    part[_distances(points[part], points[part].mean(axis=0)).argmin()]
                    for part in parts
                ]
            )
            radii = [
                _distances(points[part], points[row]).max()
                for part, row in zip(parts, rows, strict=True)
            ]
            children = len(queue) + np.arange(len(parts))
            queue.extend(zip(parts, rows, strict=True))
        parent_distances = (
            np.zeros(len(rows))
            if parent is None
            else _distances(points[rows], points[parent])
        )
        pages.append(
            (np.full(len(rows), page), rows, parent_distances, radii, children)
        )
    return MTreeEntries(*map(np.concatenate, zip(*pages, strict=True)))


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points - centre, axis=1)


def _partition(
    points: np.ndarray, rows: np.ndarray, n_parts: int, rng: np.random.Generator
) -> list[np.ndarray]:
    # All points have the same norm, so the nearest pivot is the one with the largest inner product.
    assignments = (
        points[rows] @ points[rng.choice(rows, n_parts, replace=False)].T
    ).argmax(axis=1)
    order = np.argsort(assignments, kind="stable")
    parts = np.split(rows[order], run_offsets(assignments[order])[1:-1])
    # Duplicate vectors all map to the same pivot, so fall back to an even split when the result is skewed.
    return (
        parts
        if max(map(len, parts)) <= 0.9 * len(rows)
        else np.array_split(rows[order], n_parts)
    )


class BestFirstSearch:
    """Top-`k` inner product search for a batch of queries. Ties go to the smaller ID, and self-matches are excluded.

    Each query has its own priority queue of pages, ordered by a lower bound on the distance to their vectors. It
    visits its best page, then its best two, four and so on. Queries that visit the same page are batched together.
    """

    def __init__(
        self, tree: MTreeEntries, vectors: np.ndarray, ids: np.ndarray, k: int
    ) -> None:
        self._tree = tree
        self._vectors = vectors[tree.row]
        self._ids = ids[tree.row]
        self._k = k
        self._pages = run_offsets(tree.page)
        self._longest_square = (vectors.astype(float) ** 2).sum(axis=1).max()
        self.products_computed = 0

    def run(
        self, queries: np.ndarray, query_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return the query index, neighbour ID and score of each result."""
        self._queries, self._query_ids = queries, query_ids
        self._squares = (queries.astype(float) ** 2).sum(axis=1) + self._longest_square
        self._best_scores = np.full((len(queries), self._k), _NO_SCORE)
        self._best_ids = np.zeros((len(queries), self._k), np.int64)
        self._reach = np.full(len(queries), np.inf)
        # Per query and page: the lower bound used as queue priority, and the distance to the page's routing vector.
        self._queued = np.full((len(queries), len(self._pages) - 1), np.inf)
        self._to_parent = np.zeros(self._queued.shape)
        self._queued[:, 0] = 0

        pages_per_round = 1
        while candidates := [
            self._open(page, query_idx)
            for page, query_idx in self._take_best(pages_per_round)
        ]:
            self._keep_best(*map(np.concatenate, zip(*candidates, strict=True)))
            pages_per_round = (
                pages_per_round * 2 if np.isfinite(self._reach).any() else 1
            )
        query_idx, ranks = np.nonzero(self._best_scores != _NO_SCORE)
        return (
            query_idx,
            self._best_ids[query_idx, ranks],
            self._best_scores[query_idx, ranks],
        )

    def _take_best(self, n_pages: int) -> Iterator[tuple[int, np.ndarray]]:
        """Dequeue each query's best `n_pages` pages within its search radius, and group the queries by page."""
        self._queued[self._queued > self._reach[:, None]] = np.inf
        best_pages = np.argpartition(
            self._queued, min(n_pages, self._queued.shape[1]) - 1, axis=1
        )[:, :n_pages]
        query_idx, columns = np.nonzero(
            np.isfinite(np.take_along_axis(self._queued, best_pages, axis=1))
        )
        pages = best_pages[query_idx, columns]
        self._queued[query_idx, pages] = np.inf
        order = np.argsort(pages)
        for start, stop in pairwise(run_offsets(pages[order])):
            yield pages[order[start]], query_idx[order[start:stop]]

    def _open(
        self, page: int, query_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Enqueue a routing page's children, or return the leaf entries that improve a query's current top `k`."""
        tree = self._tree
        entries = np.arange(self._pages[page], self._pages[page + 1])
        # Prune entries using the stored distances before computing any inner products.
        bounds = (
            np.abs(
                self._to_parent[query_idx, page, None] - tree.parent_distance[entries]
            )
            - tree.radius[entries]
        )
        in_range = bounds <= self._reach[query_idx, None]
        query_idx = query_idx[in_range.any(axis=1)]
        entries = entries[in_range.any(axis=0)]
        scores = self._products(query_idx, entries)

        if tree.child[self._pages[page]] != NO_CHILD:
            distances = self._distance(query_idx[:, None], scores)
            children = np.ix_(query_idx, tree.child[entries])
            self._queued[children], self._to_parent[children] = (
                distances - tree.radius[entries],
                distances,
            )
            return query_idx[:0], query_idx[:0], query_idx[:0]
        rows, columns = np.nonzero(scores >= self._best_scores[query_idx, -1, None])
        query_idx = query_idx[rows]
        ids = self._ids[entries[columns]]
        scores = scores[rows, columns]
        is_better = (scores > self._best_scores[query_idx, -1]) | (
            ids < self._best_ids[query_idx, -1]
        )
        is_better &= ids != self._query_ids[query_idx]
        return query_idx[is_better], ids[is_better], scores[is_better]

    def _products(self, query_idx: np.ndarray, entries: np.ndarray) -> np.ndarray:
        self.products_computed += len(query_idx) * len(entries)
        # Matrix multiplication is much faster in float64, which represents integers below 2**53 exactly.
        dtype = float if self._squares[query_idx].max(initial=0) < 2**53 else np.int64
        return (
            self._queries[query_idx].astype(dtype)
            @ self._vectors[entries].astype(dtype).T
        ).astype(np.int64)

    def _distance(self, query_idx: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self._squares[query_idx] - 2.0 * scores, 0))

    def _keep_best(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        updated = np.unique(query_idx)
        query_idx = np.append(query_idx, np.repeat(updated, self._k))
        ids = np.append(ids, self._best_ids[updated])
        scores = np.append(scores, self._best_scores[updated])
        order = np.lexsort((ids, ~scores, query_idx))
        top_k = order[
            concat_ranges(
                run_offsets(query_idx[order])[:-1], np.full(len(updated), self._k)
            )
        ].reshape(-1, self._k)
        self._best_ids[updated], self._best_scores[updated] = ids[top_k], scores[top_k]
        full = updated[self._best_scores[updated, -1] != _NO_SCORE]
        self._reach[full] = self._distance(
            full, self._best_scores[full, -1]
        ) + _EPSILON * np.sqrt(self._squares[full])
