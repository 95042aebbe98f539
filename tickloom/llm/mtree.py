"""An M-tree (Ciaccia, Patella and Zezula, 1997) for maximum inner product search over one shard of integer vectors.

The inner product is not a metric, so each vector is augmented with one component that places it on a sphere whose
radius is the largest norm. There, |q - x|^2 = |q|^2 + sphere - 2 q.x, so the nearest vectors have the largest products.
Distances are floats and are only used for pruning, with a tolerance for rounding error. Scores are exact integers.
"""

from __future__ import annotations

import heapq
from itertools import count
from typing import NamedTuple

import numpy as np

LEAF_ENTRIES = 256
FAN_OUT = 16

MIN_SCORE = -(2**63)
# Scores that overflow a long saturate at plus or minus this value.
MAX_SCORE = 2**63 - 1
# Square roots of differences of squares are accurate to about 1e-8 of the vector norm.
_BOUND_TOLERANCE = 1e-6


class Page(NamedTuple):
    """A tree node. `targets` are vector ids in a leaf, or page numbers in an internal node.

    In an internal node, `vectors` are routing objects. Each entry stores the covering radius of its subtree and its
    distance to the page's own routing object.
    """

    leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


class Tree(NamedTuple):
    """The pages indexed by page number, root first, and the squared radius of the sphere."""

    pages: list[Page]
    sphere: float


def build(
    ids: np.ndarray, vectors: np.ndarray, leaf_entries: int = LEAF_ENTRIES
) -> Tree:
    """Bulk-load a tree from one or more vectors, assigning each to the nearest of a few far-apart routing objects."""
    squared_norms = np.square(vectors, dtype=np.float64).sum(axis=1)
    augmented = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    pages: list[Page] = []
    queue = [(np.argsort(ids, kind="stable"), np.zeros(len(ids)))]
    while len(pages) < len(queue):
        members, parent_distances = queue[len(pages)]
        if len(members) <= leaf_entries:
            pages.append(
                Page(
                    True,
                    ids[members],
                    vectors[members],
                    np.zeros(len(members)),
                    parent_distances,
                )
            )
            continue
        routers, labels, distances = _assign_to_routers(
            augmented[members], min(FAN_OUT, 2 * len(members) // leaf_entries)
        )
        children = len(queue) + np.arange(len(routers))
        queue += [
            (members[labels == child], distances[labels == child])
            for child in range(len(routers))
        ]
        radii = np.array([queue[child][1].max() for child in children])
        pages.append(
            Page(
                False,
                children,
                vectors[members[routers]],
                radii,
                parent_distances[routers],
            )
        )
    return Tree(pages, float(squared_norms.max()))


def _assign_to_routers(
    points: np.ndarray, fan_out: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return routing objects chosen by farthest-first traversal, and each point's assignment and distance to it."""
    routers, distances = [], []
    for _ in range(min(fan_out, len(points))):
        routers.append(np.min(distances, axis=0).argmax() if distances else 0)
        distances.append(np.linalg.norm(points - points[routers[-1]], axis=1))
    labels = np.argmin(distances, axis=0)
    used, labels, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    if 10 * sizes.max() > 9 * len(points):
        # Duplicates cannot be separated by distance, so split the dominant cluster in half to keep the tree shallow.
        labels[np.flatnonzero(labels == sizes.argmax())[sizes.max() // 2 :]] = len(used)
        used = np.append(used, used[sizes.argmax()])
    return (
        np.array(routers)[used],
        labels,
        np.array(distances)[used[labels], np.arange(len(points))],
    )


def to_lower_bounds(scores: np.ndarray) -> np.ndarray:
    """Convert scores to lower bounds. Missing scores and those below the range of a long become -inf."""
    return np.where(scores > -MAX_SCORE, scores, -np.inf)


class BestFirstSearch:
    """A best-first search of one tree for a batch of queries that share one priority queue of pages.

    `scores` and `ids` hold each query's current top `k`, and `computed` counts the inner products evaluated.
    Scores below a query's entry in `floors` are discarded.
    """

    def __init__(
        self,
        tree: Tree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        floors: np.ndarray | int = MIN_SCORE,
    ) -> None:
        self.tree = tree
        self.query_ids = query_ids
        self.queries = queries.astype(np.float64)
        self.floors = np.broadcast_to(floors, len(queries))
        self.squares = np.square(queries, dtype=np.float64).sum(axis=1) + tree.sphere
        self.scores = np.full((len(queries), k), MIN_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.computed = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query index, vector id, score) for each query's top `k`, excluding its own id. Lower ids win ties."""
        tiebreaker = count()
        queue = [
            (
                0.0,
                next(tiebreaker),
                0,
                np.inf,
                np.arange(len(self.queries)),
                np.zeros(len(self.queries)),
            )
        ]
        while queue:
            _, _, page_number, radius, active, router_distances = heapq.heappop(queue)
            page = self.tree.pages[page_number]
            in_range = router_distances - radius <= self._reach(active)
            active, entries = self._needed(
                page, active[in_range], router_distances[in_range]
            )
            if not len(active):
                continue
            self.computed += len(active) * len(entries)
            if page.leaf:
                self._offer(
                    active,
                    page.targets[entries],
                    self._exact_products(active, page.vectors[entries]),
                )
                continue
            products = self.queries[active] @ page.vectors[entries].T
            distances = np.sqrt(
                np.maximum(self.squares[active, None] - 2.0 * products, 0)
            )
            nearest = distances.argmin(axis=1)
            for index, (child, radius) in enumerate(
                zip(page.targets[entries], page.radii[entries])
            ):
                # Enqueue the queries nearest to this child separately, so that they visit it sooner.
                for mask in filter(np.any, (nearest == index, nearest != index)):
                    child_distances = distances[mask, index]
                    priority = child_distances.mean() - radius
                    heapq.heappush(
                        queue,
                        (
                            priority,
                            next(tiebreaker),
                            child,
                            radius,
                            active[mask],
                            child_distances,
                        ),
                    )
        found = self.scores != MIN_SCORE
        return np.nonzero(found)[0], self.ids[found], self.scores[found]

    def _reach(self, active: np.ndarray) -> np.ndarray:
        """Return each query's search radius, beyond which no vector can enter its top `k`."""
        cutoff = to_lower_bounds(
            np.maximum(self.scores[active, -1], self.floors[active])
        )
        squares = self.squares[active]
        return np.sqrt(
            np.maximum(squares - 2.0 * cutoff, 0)
        ) + _BOUND_TOLERANCE * np.sqrt(squares)

    def _needed(
        self, page: Page, active: np.ndarray, router_distances: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the queries and entries that cannot be pruned using the stored parent distances."""
        mask = (
            np.abs(router_distances[:, None] - page.parent_distances) - page.radii
            <= self._reach(active)[:, None]
        )
        return active[mask.any(axis=1)], np.flatnonzero(mask.any(axis=0))

    def _exact_products(self, active: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Compute inner products in the fastest dtype that cannot overflow. Each sum is at most half of `squares`."""
        queries = self.queries[active]
        max_square = self.squares[active].max()
        if max_square < 2**53:
            return (queries @ vectors.T).astype(np.int64)
        if max_square < 2**63:
            return queries.astype(np.int64) @ vectors.astype(np.int64).T
        to_python_int = np.frompyfunc(int, 1, 1)
        return (
            (to_python_int(queries) @ to_python_int(vectors).T)
            .clip(-MAX_SCORE, MAX_SCORE)
            .astype(np.int64)
        )

    def _offer(self, active: np.ndarray, ids: np.ndarray, products: np.ndarray) -> None:
        kth_score = self.scores[active, -1:]
        kth_id = self.ids[active, -1:]
        is_better = (products > kth_score) | (products == kth_score) & (ids < kth_id)
        not_self = ids != self.query_ids[active, None]
        rows, entries = np.nonzero(
            is_better & (products >= self.floors[active, None]) & not_self
        )
        changed = np.unique(active[rows])
        k = self.scores.shape[1]
        query_indices = np.concatenate([np.repeat(changed, k), active[rows]])
        scores = np.concatenate([self.scores[changed].ravel(), products[rows, entries]])
        candidates = np.concatenate([self.ids[changed].ravel(), ids[entries]])
        order = np.lexsort((candidates, ~scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], changed)[:, None] + np.arange(k)
        ]
        self.scores[changed], self.ids[changed] = scores[top_k], candidates[top_k]
