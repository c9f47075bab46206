"""In-memory part of the nearest-neighbour index: balanced unit-length centroids and a proximity graph over them."""

from dataclasses import dataclass

import numpy as np

_SPLIT_STEPS = 8
_GRAPH_DEGREE = 16
_EXPANSION_BATCH_SIZE = 8
_MAX_BLOCK_CELLS = 1 << 21


def split_into_blocks(rows: np.ndarray, num_columns: int) -> list[np.ndarray]:
    """Split ``rows`` into blocks, limiting each ``len(block) x num_columns`` matrix to about two million cells."""
    return np.array_split(
        rows, min(len(rows) * num_columns // _MAX_BLOCK_CELLS + 1, max(len(rows), 1))
    )


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length along the last axis. Zero vectors are unchanged."""
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=-1, keepdims=True), np.finfo(float).tiny
    )


def fit_balanced_centroids(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit centroids for ``num_clusters`` equal-sized clusters using recursive 2-means with fixed-rank splits.

    Centroids are returned in leaf order, so those with nearby indices are also close in space.
    """
    if num_clusters == 1:
        return l2_normalise(points.mean(axis=0, keepdims=True))
    split_index = len(points) * (num_clusters // 2) // num_clusters
    direction = rng.standard_normal(points.shape[1])
    for _ in range(_SPLIT_STEPS):
        left, right = np.split(
            np.argpartition(points @ direction, split_index), [split_index]
        )
        direction = points[right].mean(axis=0) - points[left].mean(axis=0)
    splits = (left, num_clusters // 2), (right, num_clusters - num_clusters // 2)
    return np.vstack(
        [fit_balanced_centroids(points[indices], k, rng) for indices, k in splits]
    )


@dataclass(frozen=True)
class CentroidGraph:
    """A nearest-neighbour graph of centroids, with long-range links at power-of-two index offsets."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray) -> "CentroidGraph":
        """Build the graph. The links at offset 1 form a ring, so every centroid is reachable from any other."""
        num_centroids = len(centroids)
        neighbours = np.vstack(
            [
                _find_nearest_centroids(block, centroids, _GRAPH_DEGREE + 1)[0]
                for block in split_into_blocks(centroids, num_centroids)
            ]
        )
        skip_links = (
            np.arange(num_centroids)[:, None]
            + (1 << np.arange(num_centroids.bit_length()))
        ) % num_centroids
        return cls(centroids, np.hstack([neighbours, skip_links]).astype(np.int32))

    def assign(
        self, points: np.ndarray, replicas: int, ratio: float
    ) -> list[np.ndarray]:
        """Assign each point to its nearest centroid and up to ``replicas - 1`` more within ``ratio`` times as far.

        A centroid that is closer to a selected one than to the point is skipped, as a query would probe both anyway.
        """
        assignments = []
        for block in split_into_blocks(points, len(self.centroids)):
            nearest, distances = _find_nearest_centroids(
                block, self.centroids, 2 * replicas
            )
            selected = distances <= ratio * distances[:, :1]
            for rank in range(1, nearest.shape[1]):
                for prior_rank in range(rank):
                    centroid_distance = _unit_vector_distance(
                        self.centroids[nearest[:, prior_rank]],
                        self.centroids[nearest[:, rank]],
                    )
                    selected[:, rank] &= ~selected[:, prior_rank] | (
                        centroid_distance >= distances[:, rank]
                    )
                selected[:, rank] &= selected[:, :rank].sum(axis=1) < replicas
            assignments += map(np.extract, selected, nearest)
        return assignments

    def search(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's ``beam_width`` approximate nearest centroids and their distances, nearest first."""
        results = [
            self._walk(block, beam_width)
            for block in split_into_blocks(points, max(len(self.centroids), 8192))
        ]
        return np.vstack([beam for beam, _ in results]), np.vstack(
            [distances for _, distances in results]
        )

    def _walk(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(points))[:, None]
        shape = (len(points), min(beam_width, len(self.centroids)))
        visited = np.zeros((len(points), len(self.centroids)), bool)
        beam = np.zeros(shape, np.int32)
        distances = np.full(shape, np.inf)
        pending = np.zeros(shape, bool)
        entry_points = np.linspace(
            0, len(self.centroids) - 1, _EXPANSION_BATCH_SIZE
        ).astype(np.int32)
        candidates = np.tile(entry_points, (len(points), 1))
        while True:
            is_new = ~visited[rows, candidates] & (np.diff(candidates, prepend=-1) > 0)
            visited[rows, candidates] = True
            new_distances = np.full(candidates.shape, np.inf)
            new_distances[is_new] = _unit_vector_distance(
                points[np.nonzero(is_new)[0]], self.centroids[candidates[is_new]]
            )
            merged = (
                np.hstack([beam, candidates]),
                np.hstack([distances, new_distances]),
                np.hstack([pending, is_new]),
            )
            top_k = np.argsort(merged[1], axis=1, kind="stable")[:, : shape[1]]
            beam, distances, pending = (values[rows, top_k] for values in merged)
            if not pending.any():
                return beam, distances
            to_expand = np.argsort(~pending, axis=1, kind="stable")[
                :, :_EXPANSION_BATCH_SIZE
            ]
            pending[rows, to_expand] = False
            candidates = np.sort(
                self.links[beam[rows, to_expand]].reshape(len(points), -1), axis=1
            )


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    k = min(k, len(centroids))
    sq_distances = 2 - 2 * points @ centroids.T
    nearest = np.argpartition(sq_distances, k - 1, axis=1)[:, :k]
    nearest = np.take_along_axis(
        nearest,
        np.argsort(np.take_along_axis(sq_distances, nearest, axis=1), axis=1),
        axis=1,
    )
    return nearest, np.sqrt(np.take_along_axis(sq_distances, nearest, axis=1).clip(0))


def _unit_vector_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt((2 - 2 * np.einsum("nd,nd->n", left, right)).clip(0))
