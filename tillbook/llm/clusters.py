"""Residual quantization of unit vectors into millions of overlapping clusters via two codebooks."""

import math
from dataclasses import dataclass

import numpy as np

from tillbook.llm.vectors import fit_centroids, nearest, iter_row_blocks

_SAMPLES_PER_CENTROID = 8
_KMEANS_STEPS = 8


@dataclass(frozen=True)
class Clusters:
    """Each cluster pairs one of the coarse ``centroids`` with one of the residual ``directions``."""

    centroids: np.ndarray
    directions: np.ndarray

    @staticmethod
    def fitted(
        sample: np.ndarray, n_clusters: int, max_centroids: int, merge_from: float
    ) -> "Clusters":
        """Fit approximately ``n_clusters`` clusters, limited by the sample size."""
        max_codebook_size = len(sample) // _SAMPLES_PER_CENTROID + 1
        n_centroids = min(n_clusters, max_centroids, max_codebook_size)
        centroids = fit_centroids(sample, n_centroids, _KMEANS_STEPS, merge_from)
        assigned = centroids[nearest(sample, centroids, 1)[:, 0]]
        residuals = sample - np.einsum("ij,ij->i", sample, assigned)[:, None] * assigned
        n_directions = min(math.ceil(n_clusters / n_centroids), max_codebook_size)
        if n_directions == 1:
            return Clusters(centroids, np.zeros_like(sample[:1]))
        return Clusters(
            centroids, fit_centroids(residuals[::-1], n_directions, _KMEANS_STEPS)
        )

    def __len__(self) -> int:
        return len(self.centroids) * len(self.directions)

    def nearest(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return the top ``k`` cluster IDs per vector by centroid and residual projection."""
        assignments = []
        for block in iter_row_blocks(len(vectors), k * max(self.directions.shape)):
            rows = vectors[block, None, :]
            centroid_ids = nearest(vectors[block], self.centroids, k)
            centroid_proj = (rows * self.centroids[centroid_ids]).sum(
                axis=2, keepdims=True
            )
            residual_proj = (
                rows - centroid_proj * self.centroids[centroid_ids]
            ) @ self.directions.T
            scores = (
                centroid_proj * np.abs(centroid_proj)
                + residual_proj * np.abs(residual_proj)
            ).reshape(len(rows), -1)
            cluster_ids = centroid_ids[..., None] * len(self.directions) + np.arange(
                len(self.directions)
            )
            top_k = np.argpartition(-scores, min(k, len(self)) - 1, axis=1)[:, :k]
            assignments.append(
                np.take_along_axis(cluster_ids.reshape(len(rows), -1), top_k, axis=1)
            )
        return np.vstack(assignments).astype(np.int32)
