"""Nearest-centre assignment for batches of vectors, and centre initialization from weighted candidates."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from itemlens.functions.vectors import SCORE_SCALE
from itemlens.kernels.rows import DenseRows, Rows, to_list_array, normalize_rows
from itemlens.kernels.scoring import SparseProducts

_SCORES_PER_BATCH = 1 << 21


def squared_distances(
    rows: Rows, squared_norms: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Compute the squared Euclidean distance from each row to each centre."""
    return np.maximum(
        squared_norms[:, None] - 2 * rows.dots(centres) + (centres**2).sum(axis=1), 0
    )


def least(distances: np.ndarray) -> np.ndarray:
    """Return each row's argmin after rounding to nine decimal places; ties go to the lowest index."""
    return np.rint(distances * SCORE_SCALE).argmin(axis=1).astype(np.int32)


def find_nearest_rows(
    rows: Rows,
    squared_norms: np.ndarray,
    targets: Rows,
    target_squared_norms: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's nearest target index and squared distance; distances within rounding error become zero."""
    sparse_products = (
        None if isinstance(rows, DenseRows) else SparseProducts(rows, targets)
    )
    nearest = np.zeros(len(rows), np.intp)
    min_distances = np.zeros(len(rows))
    batch_size = max(1, _SCORES_PER_BATCH // 16 // len(targets))
    for batch in (
        slice(start, min(start + batch_size, len(rows)))
        for start in range(0, len(rows), batch_size)
    ):
        dots = (
            sparse_products.block(batch, len(targets))
            if sparse_products
            else rows.values[batch] @ targets.values.T
        )
        partial_distances = target_squared_norms - 2 * dots
        nearest[batch], min_distances[batch] = least(partial_distances), squared_norms[
            batch
        ] + partial_distances.min(axis=1)
    return nearest, np.where(min_distances > 1e-12 * squared_norms, min_distances, 0)


def update_centres(
    centres: np.ndarray, sums: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Recompute each centre as its cluster's mean; empty clusters keep their previous centre."""
    return np.divide(sums, sizes[:, None], out=centres.copy(), where=sizes[:, None] > 0)


def initialize_centres(
    sample: Rows, squared_norms: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Run k-means on a weighted sample from several k-means++ initializations and return the lowest-cost centres."""
    rng = np.random.default_rng(seed)

    def sample_centre(sampling_weights: np.ndarray) -> np.ndarray:
        sampling_weights = sampling_weights if sampling_weights.sum() > 0 else weights
        return sample.mixtures(
            rng.multinomial(1, sampling_weights / sampling_weights.sum())[:, None]
        )

    def run_kmeans() -> tuple[float, np.ndarray]:
        centres = sample_centre(weights)
        while len(centres) < k:
            min_distances = squared_distances(sample, squared_norms, centres).min(
                axis=1
            )
            centres = np.vstack([centres, sample_centre(weights * min_distances)])
        for _ in range(15):
            distances = squared_distances(sample, squared_norms, centres)
            memberships = np.eye(k)[least(distances)] * weights[:, None]
            centres = update_centres(
                centres, sample.mixtures(memberships), memberships.sum(axis=0)
            )
        return weights @ distances.min(axis=1), centres

    return min((run_kmeans() for _ in range(4)), key=lambda result: result[0])[1]


def _iter_similarity_batches(
    vectors: np.ndarray, centres: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    batch_size = max(1, _SCORES_PER_BATCH // len(centres))
    for start in range(0, len(vectors), batch_size):
        yield slice(start, start + batch_size), vectors[
            start : start + batch_size
        ] @ centres.T


def find_nearest_centres(
    unit_vectors: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each unit vector's nearest centre and its cosine similarity to that centre."""
    labels = np.concatenate(
        [
            cosines.argmax(axis=1)
            for _, cosines in _iter_similarity_batches(unit_vectors, centres)
        ]
    )
    return labels, np.einsum("ij,ij->i", unit_vectors, centres[labels])


def fit_spherical_centres(sample: np.ndarray, max_centres: int) -> np.ndarray:
    """Fit up to ``max_centres`` unit centres with spherical k-means. The sample must already be shuffled."""
    unit_vectors = normalize_rows(sample)
    centres = unit_vectors[:max_centres]
    for _ in range(6):
        labels = np.concatenate(
            [
                cosines.argmax(axis=1)
                for _, cosines in _iter_similarity_batches(unit_vectors, centres)
            ]
        )
        sums = np.array(
            [np.bincount(labels, column, len(centres)) for column in unit_vectors.T]
        ).T
        centres = normalize_rows(sums[sums.any(axis=1)]) if sums.any() else centres
    return centres


def find_nearest_cells(
    batch: pa.RecordBatch, centres: np.ndarray, num_cells: int
) -> pa.Array:
    """Return the indices of each vector's ``num_cells`` nearest centres, nearest first."""
    num_cells = min(num_cells, len(centres))
    cells = []
    for _, cosines in _iter_similarity_batches(DenseRows.of(batch).values, centres):
        nearest = np.argpartition(-cosines, num_cells - 1, axis=1)[:, :num_cells]
        cells.append(
            np.take_along_axis(
                nearest, np.argsort(-np.take_along_axis(cosines, nearest, 1), axis=1), 1
            )
        )
    return to_list_array(np.vstack(cells))


def find_bordering_cells(
    batch: pa.RecordBatch, centres: np.ndarray, max_distance: float
) -> pa.Array:
    """Return each vector's Voronoi cell, followed by the cells whose boundary with it is within ``max_distance``."""
    cells, lengths = [], []
    for _, cosines in _iter_similarity_batches(
        normalize_rows(DenseRows.of(batch).values), centres
    ):
        labels = cosines.argmax(axis=1)
        centre_distances = np.sqrt(np.maximum(2 - 2 * centres[labels] @ centres.T, 0))
        rows, nearby_cells = np.nonzero(
            cosines.max(axis=1, keepdims=True) - cosines
            <= max_distance * centre_distances + 1e-7
        )
        cells.append(nearby_cells[np.lexsort((nearby_cells != labels[rows], rows))])
        lengths.append(np.bincount(rows))
    return to_list_array(np.concatenate(cells), np.concatenate(lengths))
