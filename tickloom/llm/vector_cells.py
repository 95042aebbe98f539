"""Top level of the vector index: routing objects (centroids) whose covering radii bound the scores of whole shards."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tickloom.llm.arrays import lengths_to_offsets, ranges

_REFINEMENT_ITERATIONS = 3
_POINTS_PER_BATCH = 512
# Widen bounds by this fraction of the maximum possible score to allow for floating-point error.
_BOUND_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Cells:
    """Per-cell metadata: centroid, covering radius, maximum vector norm and shard count."""

    routers: np.ndarray
    radii: np.ndarray
    longest: np.ndarray
    shards: np.ndarray

    def shard_in(self, cell_ids: np.ndarray, salts: np.ndarray) -> np.ndarray:
        return lengths_to_offsets(self.shards)[cell_ids] + salts % self.shards[cell_ids]

    def home_shards(self, queries: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Return, for each query, one shard of the cell whose centroid scores highest."""
        return self.shard_in((queries @ self.routers.T).argmax(axis=1), salts)

    def shards_reaching(
        self, queries: np.ndarray, min_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shards in which each query could reach its minimum score, as (per-query offsets, shard ids)."""
        query_norms = np.linalg.norm(queries, axis=1)[:, None]
        upper_bounds = np.minimum(
            queries @ self.routers.T + query_norms * self.radii,
            query_norms * self.longest,
        )
        is_candidate = (
            upper_bounds + _BOUND_TOLERANCE * query_norms * (self.longest + self.radii)
            >= min_scores[:, None]
        )
        cell_ids = np.nonzero(is_candidate)[1]
        return lengths_to_offsets(is_candidate @ self.shards), ranges(
            lengths_to_offsets(self.shards)[cell_ids], self.shards[cell_ids]
        )


def choose_routers(sample: np.ndarray, num_routers: int) -> np.ndarray:
    """Choose centroids by farthest-point sampling to keep radii small, then refine them with k-means iterations."""
    squared_norms = np.square(sample).sum(axis=1)
    seed_indices = [0]
    distances = np.full(len(sample), np.inf)
    while len(seed_indices) < min(num_routers, len(sample)):
        distances = np.minimum(
            distances,
            squared_norms
            - 2 * (sample @ sample[seed_indices[-1]])
            + squared_norms[seed_indices[-1]],
        )
        seed_indices.append(distances.argmax())
    routers = sample[seed_indices]
    for _ in range(_REFINEMENT_ITERATIONS):
        _, cell_ids, cell_sizes = np.unique(
            find_nearest_routers(sample, routers),
            return_inverse=True,
            return_counts=True,
        )
        routers = np.zeros((len(cell_sizes), sample.shape[1]))
        np.add.at(routers, cell_ids, sample / cell_sizes[cell_ids, None])
    return routers


def find_nearest_routers(points: np.ndarray, routers: np.ndarray) -> np.ndarray:
    half_squared_norms = np.square(routers).sum(axis=1) / 2
    batches = (
        points[start : start + _POINTS_PER_BATCH]
        for start in range(0, len(points), _POINTS_PER_BATCH)
    )
    return np.concatenate(
        [(batch @ routers.T - half_squared_norms).argmax(axis=1) for batch in batches]
    )
