"""Cosine similarity operations on matrices of unit vectors, computed in blocks to bound memory."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_BLOCK_ELEMENTS = 1 << 20


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """L2-normalize finite, non-zero vectors in double precision and zero-pad them to ``width``."""
    matrix = np.zeros((len(vectors), width))
    value_mask = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[value_mask] = pc.list_flatten(vectors).to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def iter_row_blocks(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Yield row slices for processing a matrix that is too large to fit in memory."""
    block_size = _MAX_BLOCK_ELEMENTS // max(n_columns, 1) + 1
    return (
        slice(start, min(start + block_size, n_rows))
        for start in range(0, n_rows, block_size)
    )


def paired_cosines(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Return the cosine similarity of each pair of rows in ``left_rows`` and ``right_rows``."""
    cosines = np.empty(len(left_rows), left.dtype)
    for block in iter_row_blocks(len(left_rows), left.shape[1]):
        pairs = left.take(left_rows[block], axis=0), right.take(
            right_rows[block], axis=0
        )
        cosines[block] = np.einsum("ij,ij->i", *pairs)
    return cosines


def nearest(vectors: np.ndarray, targets: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each vector's ``k`` nearest targets, nearest first."""
    indices = np.empty((len(vectors), min(k, len(targets))), np.int32)
    for block in iter_row_blocks(len(vectors), len(targets)):
        cosines = vectors[block] @ targets.T
        for rank in range(indices.shape[1]):
            indices[block, rank] = best = cosines.argmax(axis=1)
            cosines[np.arange(len(best)), best] = -np.inf
    return indices


def fit_centroids(
    vectors: np.ndarray, n_clusters: int, n_steps: int, merge_threshold: float = np.inf
) -> np.ndarray:
    """Fit spherical k-means centroids, initialized from the first ``n_clusters`` vectors.

    Centroids with a cosine similarity of at least ``merge_threshold`` are merged, so that a
    cluster of near-duplicates ends up with a single centroid at its centre.
    """
    centroids = vectors[:n_clusters]
    for _ in range(n_steps):
        duplicate_masks = [
            np.tril(
                centroids[block] @ centroids.T >= merge_threshold, block.start - 1
            ).any(axis=1)
            for block in iter_row_blocks(len(centroids), len(centroids))
        ]
        centroids = centroids[~np.concatenate(duplicate_masks)]
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest(vectors, centroids, 1)[:, 0], vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids, where=norms > 1e-6)
    return centroids
