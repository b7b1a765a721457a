"""NumPy helpers for processing feature vectors in Arrow batches."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_DISTANCES_PER_BATCH = 4_000_000


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid, computed in chunks to bound memory use."""
    sq_norms = (centroids**2).sum(axis=1)
    n_chunks = 1 + len(points) * len(centroids) // _MAX_DISTANCES_PER_BATCH
    return np.concatenate(
        [
            (sq_norms - 2 * x @ centroids.T).argmin(axis=1)
            for x in np.array_split(points, n_chunks)
        ]
    )


def k_means(points: np.ndarray, n_clusters: int, n_iterations: int) -> np.ndarray:
    """Fit up to ``n_clusters`` centroids with Lloyd's algorithm, initialized from the first points."""
    centroids = points[:n_clusters].copy()
    for _ in range(n_iterations):
        labels = find_nearest_centroids(points, centroids)
        cluster_sizes = np.bincount(labels, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(labels, column, len(centroids)) for column in points.T]
        )
        centroids[cluster_sizes > 0] = (
            sums[cluster_sizes > 0] / cluster_sizes[cluster_sizes > 0, None]
        )
    return centroids
