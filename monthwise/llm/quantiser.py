"""A product quantiser over coarse inverted lists, based on Jégou et al., "Product Quantization for Nearest Neighbor
Search" (2011), with distance bounds that guarantee full recall for radius searches."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SUBSPACE_DIM = 8
NUM_CODEWORDS = 256
KMEANS_ITERATIONS = 6

# Allows for float32 rounding error in distances between unit vectors.
DISTANCE_TOLERANCE = 2e-3

_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class Quantiser:
    """An IVF-PQ quantiser with one centroid per inverted list and one residual codebook per subspace."""

    centres: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_lists: int) -> Quantiser:
        """Fit the centroids and codebooks. The vector dimension must be a multiple of `SUBSPACE_DIM`."""
        centres = fit_kmeans(sample, n_lists)
        residuals = sample - centres[nearest(sample, centres)]
        return cls(
            centres,
            np.stack(
                [
                    fit_kmeans(subspace, NUM_CODEWORDS)
                    for subspace in _split_subspaces(residuals)
                ]
            ),
        )

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's inverted list id, PQ code and Euclidean reconstruction error."""
        list_ids = nearest(vectors, self.centres)
        subspaces = _split_subspaces(vectors - self.centres[list_ids])
        codes = np.stack(
            [
                nearest(subspace, codebook)
                for subspace, codebook in zip(subspaces, self.codebooks, strict=True)
            ]
        )
        errors = subspaces - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return (
            list_ids,
            np.ascontiguousarray(codes.T, np.uint8),
            np.sqrt((errors**2).sum(axis=(0, 2))),
        )

    def probes(
        self, vectors: np.ndarray, list_ids: np.ndarray, radius: float
    ) -> np.ndarray:
        """Return a mask of the inverted lists that each vector must probe.

        For any pair within `radius`, at least one vector probes the other's list: vectors in different lists lie on
        opposite sides of the hyperplane midway between their centroids, so one is within half the radius of it.
        """
        distances = squared_distances(vectors, self.centres)
        margins = distances - np.take_along_axis(distances, list_ids[:, None], axis=1)
        return (
            margins
            <= radius * np.sqrt(squared_distances(self.centres[list_ids], self.centres))
            + DISTANCE_TOLERANCE**2 * 4
        )

    def distances(
        self, vectors: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric distances from exact vectors to a list's PQ codes, with one table lookup per subspace."""
        total = np.zeros((len(codes), len(vectors)), np.float32)
        subspaces = _split_subspaces(vectors - self.centres[list_id])
        for subspace, codebook, subspace_codes in zip(
            subspaces, self.codebooks, codes.T, strict=True
        ):
            total += squared_distances(codebook, subspace)[subspace_codes]
        return np.sqrt(total.T)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of `left` and `right`."""
    return np.maximum(
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T, 0
    )


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each point."""
    half_squared_norms = (centres**2).sum(axis=1) / 2
    block_size = max(_MATRIX_CELLS // len(centres), 1)
    blocks = (
        points[start : start + block_size]
        for start in range(0, len(points), block_size)
    )
    return np.concatenate(
        [(block @ centres.T - half_squared_norms).argmax(axis=1) for block in blocks]
    )


def fit_kmeans(points: np.ndarray, k: int) -> np.ndarray:
    """Fit up to `k` centroids with Lloyd's algorithm, initialised from the first `k` points."""
    centres = points[:k].copy()
    for _ in range(KMEANS_ITERATIONS):
        labels = nearest(points, centres)
        cluster_sizes = np.bincount(labels, minlength=len(centres))
        sums = np.stack(
            [np.bincount(labels, column, len(centres)) for column in points.T], axis=1
        )
        centres[cluster_sizes > 0] = (
            sums[cluster_sizes > 0] / cluster_sizes[cluster_sizes > 0, None]
        )
    return centres


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    return vectors.reshape(len(vectors), -1, SUBSPACE_DIM).swapaxes(0, 1)
