"""An inverted multi-index over unit vectors (Babenko and Lempitsky, CVPR 2012).

Each half of a vector is quantized with its own codebook, so two codebooks of k centroids form a grid of k * k cells.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from viewtally.llm.arrays import (
    get_list_lengths,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
)

_MAX_ITERATIONS = 25
_CONVERGENCE_THRESHOLD = 0.99


def normalize_vectors(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """L2-normalize finite, non-zero vectors in double precision, then truncate or zero-pad them to ``dimensions``."""
    lengths = get_list_lengths(vectors)
    values = vectors.flatten().to_numpy().astype(np.float64)
    starts = lengths_to_offsets(lengths)[:-1]
    clipped_lengths = np.minimum(lengths, dimensions)
    # Divide by the largest absolute component first so that the squares do not overflow or underflow.
    values /= np.repeat(np.maximum.reduceat(np.abs(values), starts), lengths)
    values /= np.repeat(np.sqrt(np.add.reduceat(values**2, starts)), lengths)
    unit_vectors = np.zeros((len(lengths), dimensions))
    unit_vectors[
        get_parent_indices(clipped_lengths),
        concat_ranges(np.zeros_like(clipped_lengths), clipped_lengths),
    ] = values[concat_ranges(starts, clipped_lengths)]
    return unit_vectors


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks of equal size. The cell id for centroids i and j is ``i * size + j``."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def train(
        cls, sample: np.ndarray, n_centroids: int, rng: np.random.Generator
    ) -> "MultiIndex":
        """Train the codebooks by running k-means on each half of the sample's dimensions."""
        middle = sample.shape[1] // 2
        return cls(
            _k_means(sample[:, :middle], n_centroids, rng),
            _k_means(sample[:, middle:], n_centroids, rng),
        )

    @property
    def size(self) -> int:
        """The number of centroids in a codebook."""
        return len(self.first)

    @property
    def dimensions(self) -> int:
        """The dimensionality of a full vector."""
        return self.first.shape[1] + self.second.shape[1]

    def nearest_cells(self, unit_vectors: np.ndarray, n_cells: int) -> np.ndarray:
        """Return the ``n_cells`` nearest cells of each vector, closest first, using multi-sequence traversal.

        With the centroids of both halves sorted by distance, the next cell always lies on a frontier of one
        candidate per grid row. The frontiers of all vectors advance together.
        """
        first_dists, second_dists = self._distances(unit_vectors)
        rows, columns = (
            np.argsort(dists, axis=1, kind="stable")[:, :n_cells]
            for dists in (first_dists, second_dists)
        )
        first_dists, second_dists = np.take_along_axis(
            first_dists, rows, 1
        ), np.take_along_axis(second_dists, columns, 1)
        second_dists = np.pad(second_dists, ((0, 0), (0, 1)), constant_values=np.inf)
        vector_indices = np.arange(len(unit_vectors))
        next_column = np.zeros_like(rows)
        frontier = first_dists + second_dists[:, :1]
        cells = np.empty((len(unit_vectors), n_cells), np.int32)
        for step in range(n_cells):
            row = frontier.argmin(axis=1)
            column = next_column[vector_indices, row]
            cells[:, step] = (
                rows[vector_indices, row] * self.size + columns[vector_indices, column]
            )
            next_column[vector_indices, row] += 1
            frontier[vector_indices, row] = (
                first_dists[vector_indices, row]
                + second_dists[vector_indices, column + 1]
            )
        return cells

    def steps_to(self, unit_vector: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return an upper bound on the number of probes that ``unit_vector`` needs to reach each of ``cells``."""
        (first_dists,), (second_dists,) = self._distances(unit_vector[None])
        cell_dists = (
            first_dists[cells // self.size] + second_dists[cells % self.size] + 1e-12
        )
        return np.searchsorted(
            np.sort(second_dists), cell_dists[:, None] - first_dists
        ).sum(axis=1)

    def _distances(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        middle = self.first.shape[1]
        return _distances(unit_vectors[:, :middle], self.first), _distances(
            unit_vectors[:, middle:], self.second
        )


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, omitting each point's squared norm as it does not affect the ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _k_means(
    points: np.ndarray, n_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), n_centroids, replace=False)]
    assignments = np.full(len(points), -1)
    for _ in range(_MAX_ITERATIONS):
        previous_assignments = assignments
        assignments = _distances(points, centroids).argmin(axis=1)
        if np.mean(previous_assignments == assignments) >= _CONVERGENCE_THRESHOLD:
            break
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=n_centroids)[:, None]
        np.add.at(sums, assignments, points)
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids
