"""Batches of dense or sparse vectors, represented as matrix rows.

Values are stored in the ``vector`` column. Sparse vectors also have a ``terms`` column with the indices of the values.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa


def flatten_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return list_array.flatten().to_numpy(zero_copy_only=False), np.diff(
        list_array.offsets.to_numpy()
    )


def to_list_array(values: np.ndarray, lengths: np.ndarray | None = None) -> pa.Array:
    """Build a list column from the rows of a matrix, or from flat values and list lengths."""
    if lengths is None:
        lengths = np.full(len(values), values.shape[1])
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values.ravel()
    )


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges with the given starts and sizes."""
    return np.repeat(starts + sizes - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]


@dataclass(frozen=True)
class DenseRows:
    """Dense vectors of equal dimension, stored as a float64 matrix."""

    values: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table, width: int = -1) -> DenseRows:
        return cls(
            flatten_list_array(batch["vector"])[0]
            .astype(np.float64)
            .reshape(len(batch), width)
        )

    def __len__(self) -> int:
        return len(self.values)

    def dots(self, vectors: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with each vector, with shape (rows, vectors)."""
        return self.values @ vectors.T

    def mixtures(self, weights: np.ndarray) -> np.ndarray:
        """Return a weighted sum of the rows for each column of ``weights``."""
        return weights.T @ self.values


@dataclass(frozen=True)
class SparseRows:
    """Sparse vectors in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int
    width: int

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table, width: int = -1) -> SparseRows:
        columns, lengths = flatten_list_array(batch["terms"])
        values = flatten_list_array(batch["vector"])[0].astype(np.float64)
        return cls(
            np.repeat(np.arange(len(batch)), lengths),
            columns,
            values,
            len(batch),
            width,
        )

    def __len__(self) -> int:
        return self.height

    def lengths(self) -> np.ndarray:
        """Return the L2 norm of each row."""
        return np.sqrt(np.bincount(self.rows, self.values**2, self.height))

    def unit(self) -> SparseRows:
        """Return the L2-normalized rows."""
        return replace(self, values=self.values / self.lengths()[self.rows])

    def reordered(self, order: np.ndarray) -> SparseRows:
        """Return the rows permuted by ``order``."""
        rows = np.argsort(order)[self.rows]
        entry_order = np.argsort(rows, kind="stable")
        return replace(
            self,
            rows=rows[entry_order],
            columns=self.columns[entry_order],
            values=self.values[entry_order],
        )

    def dots(self, vectors: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with each vector, with shape (rows, vectors)."""
        products = [
            np.bincount(self.rows, self.values * vector[self.columns], self.height)
            for vector in vectors
        ]
        return np.array(products, dtype=np.float64).T

    def mixtures(self, weights: np.ndarray) -> np.ndarray:
        """Return a weighted sum of the rows for each column of ``weights``."""
        sums = [
            np.bincount(self.columns, self.values * row_weights[self.rows], self.width)
            for row_weights in weights.T
        ]
        return np.array(sums, dtype=np.float64)


Rows = DenseRows | SparseRows
